"""Column hygiene jobs: masking phone numbers and validating numeric text.

Both are plain column expressions (regular expressions evaluated in the JVM), so
they run inside whole-stage code generation over any number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstats.functions.columns import mask_last_three, numeric_flag


def mask_value(c: Column, reveal=None) -> Column:
    """Masked text of one value: NULL and empty give NULL, ``reveal`` passes unchanged,
    otherwise each digit among the last three characters becomes ``*``."""
    masked = mask_last_three(c)
    out = F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
    if reveal is not None:
        r = reveal if isinstance(reveal, Column) else F.lit(reveal)
        out = out.when(c == r, c)
    return out.otherwise(masked)


def mask_numbers(df: DataFrame, columns, reveal=None) -> DataFrame:
    """Redact the given phone-number columns of a table (see ``mask_value``)."""
    cols = set(columns)
    return df.select([mask_value(F.col(c), reveal).alias(c) if c in cols else F.col(c) for c in df.columns])


def validate_numeric(df: DataFrame, columns, suffix: str = "_ok") -> DataFrame:
    """Add ``<column>_ok`` = ``'Y'``/``'N'`` for each text column that should hold a number."""
    return df.select("*", *[numeric_flag(F.col(c)).alias(f"{c}{suffix}") for c in columns])


def invalid_rows(flagged: DataFrame, flag_columns) -> DataFrame:
    """Rows with any ``'N'`` flag, with the names of the failing columns as the reason."""
    bad = F.array_compact(F.array(*[F.when(F.col(f) == "N", F.lit(f)) for f in flag_columns]))
    return flagged.withColumn("reason", F.concat_ws(",", bad)).filter(F.size(bad) > 0)


def numeric_column_profile(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per (table, column): rows, empty values (NULL or blank) and invalid values.

    ``tables`` maps a table name to its DataFrame and the text columns to profile.
    Each table is scanned once, all its columns profiled in one aggregation.
    """
    parts = []
    for name, (df, columns) in tables.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in columns:
            t = F.trim(F.col(c))
            empty = F.col(c).isNull() | (t == "")
            aggs.append(F.count_if(empty).alias(f"e_{c}"))
            aggs.append(F.count_if(~empty & (numeric_flag(F.col(c)) == "N")).alias(f"b_{c}"))
        per = df.agg(*aggs)
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"e_{c}").alias("empty"),
                                             F.col(f"b_{c}").alias("bad")) for c in columns]))
        parts.append(per.select(F.lit(name).alias("table_name"), "rows", cells.alias("p"))
                     .select("table_name", "p.column_name", "rows", "p.empty", "p.bad"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
