"""From raw documents to training sequences: quality, near-copies, benchmark leaks, packing.

Each stage takes (spark, docs, root) and returns a DataFrame; ``root`` holds the tables labels and
benchmark.  All but the last return documents with the columns they came with.  Null and empty
texts have no near-copies and no leaks; their quality is judged like any text's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstats.llm import decontamination, near_duplicates, packing, quality
from cellstats.llm.queries import tokenizer_file
from cellstats.session import Stages
from cellstats.sources.tables import Tables


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model scores 0.5 or more; it learns from the labels of ``docs``."""
    model = quality.train(docs, Tables(spark, root).labels, "doc_id", "text", "quality")
    return quality.with_scores(docs, "text", model, "_quality").where("_quality >= 0.5").drop("_quality")


def _numbered(stages: Stages, docs: DataFrame) -> DataFrame:
    """``docs`` with a stored key of each row, _row: ids may be missing or stand for several texts."""
    return stages.save(docs.withColumn("_row", F.monotonically_increasing_id()), "rows", keep=True)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-copies, that with the smallest id; one without an id only if none has one."""
    with Stages(spark, "distinct_documents") as stages:
        rows = _numbered(stages, docs)
    groups = near_duplicates.near_duplicate_groups(rows, "_row", "text").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    with Stages(spark, "clean_documents") as stages:
        rows = _numbered(stages, docs)
    leaks = decontamination.leaks(rows, "_row", "text", Tables(spark, root).benchmark, "item_id", "text")
    return rows.join(leaks.select("_row"), "_row", "left_anti").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document's tokens stand in sequences of 1024."""
    return packing.pack_documents(docs, "doc_id", "text", tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table documents, each one's result stored before the next reads it."""
    docs = Tables(spark, root).documents
    with Stages(spark, "corpus_pipeline") as stages:
        for k, (_, stage) in enumerate(STAGES):
            docs = stages.save(stage(spark, docs, root), f"stage_{k}", keep=k == len(STAGES) - 1)
    return docs
