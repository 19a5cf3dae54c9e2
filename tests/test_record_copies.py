"""How loaders find copies of a record; the rows are made up for the test."""

from cellstats.sources.ingest import VLR_SCHEMA, VOICE_SCHEMA, prepare_vlr, prepare_voice


def test_a_task_does_not_sort_what_it_reads(spark, capsys):
    for schema, prepare in ((VOICE_SCHEMA, prepare_voice), (VLR_SCHEMA, prepare_vlr)):
        prepare(spark.createDataFrame([], schema))[0].explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1
        before_shuffle = plan.split("Exchange")[1]
        assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
