"""Jobs over whole tables: each reads what it needs under ``root`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstats.llm import (decontamination, fingerprints, near_duplicates, packing, quality, sharding, token_counts, token_store,
                           url_filter, vector_search, warc)
from cellstats.session import Stages
from cellstats.sources.tables import Tables


SHARDS = 16

# The site lists in force: verdict, and host with the start of the path.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near-copies of each other, and the one to keep of each group."""
    return near_duplicates.near_duplicate_groups(Tables(spark, root).documents, "doc_id", "text")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids, read the files back and return each document's place, length and checksum."""
    with Stages(spark, "token_files") as stages:
        listed = token_store.write_tokens(Tables(spark, root).documents, "doc_id", "text", tokenizer_file(), f"{stages.folder}/tokens")
        return token_store.read_tokens(stages.save(listed, "list", keep=True), "doc_id")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, repeated payloads as revisits, and read every record back."""
    pages = Tables(spark, root).pages
    with Stages(spark, "page_archive") as stages:
        index = warc.write_archives(warc.with_originals(pages, "page_id", "url", "html"), f"{stages.folder}/archives")
        records = warc.read_archives(stages.save(index, "index", keep=True), payload=False)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the site lists and by what holds for its aliases."""
    return url_filter.judged_pages(Tables(spark, root).pages, "page_id", "url", "html", URL_RULES)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Put all documents into shards of near-equal bytes through a versioned map of virtual slots."""
    with Stages(spark, "document_shards") as stages:
        rows = stages.save(sharding.slotted_rows(Tables(spark, root).documents, "doc_id", "text"), "rows", keep=True)
        slot_map = sharding.next_map(rows, SHARDS, f"{stages.folder}/slot_map")
    return sharding.placed_rows(rows, slot_map).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def held_out(doc_id: str) -> Column:
    """Documents whose labels are kept for judging a model: a third, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model fitted on the labels that are not held out."""
    t = Tables(spark, root)
    model = quality.train(t.documents, t.labels, "doc_id", "text", "quality", ~held_out("doc_id"))
    scored = quality.with_scores(t.documents.select("doc_id", "text"), "text", model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = Tables(spark, root).embeddings
    with Stages(spark, "nearest_vectors") as stages:
        index = stages.save(vector_search.build_index(vectors, "vec_id", "embedding", f"{stages.folder}/trees"), "index", keep=True)
    return vector_search.search(index, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding", 20)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, with the item and the passage."""
    t = Tables(spark, root)
    return decontamination.leaks(t.documents, "doc_id", "text", t.benchmark, "item_id", "text")


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document has under a unigram model over the public piece vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(Tables(spark, root).documents, "doc_id", "text", vocabulary)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packing.pack_documents(Tables(spark, root).documents, "doc_id", "text", tokenizer_file())


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have fingerprints that differ in three bits at most."""
    return fingerprints.fingerprint_groups(Tables(spark, root).documents, "doc_id", "text")
