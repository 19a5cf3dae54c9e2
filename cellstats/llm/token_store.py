"""Token-id files: documents in id order, each file a wavelet matrix over the tokens of a run of documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellstats.llm import files, token_ids
from cellstats.llm.wavelet import WaveletMatrix, pack

FILE_TOKENS = 1 << 20  # a file is closed at this many tokens; a longer document has a file of its own
TASK_TOKENS = 1 << 24  # tokens that a task reads back
_NO_ID = -1 << 63  # stands for a missing id in the files, and so comes first


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``end_id`` after each document's ids."""
    bounds = offsets + np.arange(len(offsets))
    own = np.ones(bounds[-1], bool)
    own[bounds[1:] - 1] = False
    out = np.full(bounds[-1], end_id, np.uint32)
    out[own] = ids
    return out, bounds


def write_tokens(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode all documents in ascending id order into files under ``folder``; returns the list of files.

    The list has one row per file: its place in the order (part, number), file, documents and
    tokens.  Only files on the list count: a task that ran twice leaves a file that no list names.
    So save the list before reading the files.  Ids are integers; rows without an id come first,
    null texts are empty, and rows that repeat an id stand next to each other.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = token_ids.encoder(tokenizer), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, ...]] = []

        def close() -> pa.RecordBatch:
            ids, doc_ids, lengths = (np.concatenate(x) for x in zip(*held))
            file = files.new_file(folder, ".wavelet")
            files.write_bytes(file, pack(ids, doc_ids, np.concatenate([[0], np.cumsum(lengths)])))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in (part, number, file, len(doc_ids), len(ids))],
                                              ["part", "number", "file", "documents", "tokens"])

        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, ids, offsets in encoder.encode(batch.column(1)):
                ids, bounds = with_end(ids, offsets, end_id)
                held.append((ids, doc_ids[row:row + len(bounds) - 1], np.diff(bounds)))
                if sum(len(x[0]) for x in held) >= FILE_TOKENS:
                    yield close()
                    number += 1
        if held:
            yield close()

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        write, "part long, number long, file string, documents long, tokens long")


def read_tokens(listed: DataFrame, id_col: str) -> DataFrame:
    """Per document, read back from the files: id, start (tokens of all documents before it), n_tokens, ids_crc32."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                matrix = WaveletMatrix(files.read_bytes(file))
                raw, starts = matrix.tokens().astype("<u4"), matrix.starts
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(matrix.doc_ids, mask=matrix.doc_ids == _NO_ID), pa.array(starts[:-1] + before), pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                    [id_col, "start", "n_tokens", "ids_crc32"])

    parts = listed.groupBy("part").agg(F.sum("tokens").alias("n"))
    earlier = parts.select("part", F.sum("n").over(Window.orderBy("part")).alias("end"), "n")  # a row per writing task
    own = Window.partitionBy("part").orderBy("number")
    placed = listed.join(earlier, "part").select("file", (F.col("end") - F.col("n") + F.sum("tokens").over(own) - F.col("tokens")).alias("before"))
    tasks = -(-(listed.agg(F.sum("tokens")).first()[0] or 0) // TASK_TOKENS)
    return placed.repartition(max(tasks, listed.sparkSession.sparkContext.defaultParallelism)).mapInArrow(
        read, f"{id_col} long, start long, n_tokens long, ids_crc32 long")
