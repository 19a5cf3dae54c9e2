"""DuckDB SQL stating what some operators return, used to test them."""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``name.sql`` in this folder; ``{other}`` in it stands for the statement ``other``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda other: load(other[1]), text)
