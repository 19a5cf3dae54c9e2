"""Files that tasks write to and read from a folder all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file and the path in it; a plain path is a local or mounted one."""
    return fs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")


def new_file(folder: str, suffix: str) -> str:
    """A name no other task or attempt uses, so that a repeated task never touches another's file."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def new_stream(uri: str):
    """An output stream for a new file; its folder is made if need be."""
    system, path = file_system(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def write_bytes(uri: str, content: bytes) -> None:
    with new_stream(uri) as out:
        out.write(content)


def read_bytes(uri: str, offset: int = 0, length: int | None = None) -> bytes:
    system, path = file_system(uri)
    with system.open_input_file(path) as f:
        f.seek(offset)
        return f.read(length)
