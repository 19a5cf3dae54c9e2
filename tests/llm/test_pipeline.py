"""Stages of the corpus pipeline over small rows made up for the tests."""

import corpus_pipeline

TEXT = "doc_id long, text string"
A, B, C, D = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_near_copies_go_and_other_texts_stay_whatever_their_ids(spark):
    docs = spark.createDataFrame([(None, A), (None, B), (None, B), (7, C), (7, D), (9, A), (8, A), (None, None), (None, "")], TEXT)
    assert rows(corpus_pipeline.distinct_documents(spark, docs, "")) == sorted([(None, B), (7, C), (7, D), (8, A), (None, None), (None, "")], key=str)


def test_leaking_documents_go_whatever_their_ids(spark, tmp_path):
    spark.createDataFrame([(1, A)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, A), (None, B), (7, A), (7, C), (None, None)], TEXT)
    assert rows(corpus_pipeline.clean_documents(spark, docs, str(tmp_path))) == sorted([(None, B), (7, C), (None, None)], key=str)
