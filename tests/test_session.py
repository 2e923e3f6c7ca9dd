"""How stored tables are dealt out over the cores."""

from __future__ import annotations

from threadmill.session import stored


def test_a_table_with_a_file_for_every_core_is_not_moved(spark, capsys):
    cores = spark.sparkContext.defaultParallelism
    table = stored(spark.range(0, 1000, numPartitions=cores))
    table.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert table.count() == 1000


def test_a_table_in_one_file_is_dealt_over_all_cores(spark):
    table = stored(spark.range(0, 1000, numPartitions=1))
    assert table.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
    assert table.count() == 1000


def test_stored_tables_are_packed_tightly(spark):
    texts = spark.range(2000).selectExpr("id", "concat_ws(' ', 'the same words and', id, 'more of them') AS text")
    table = stored(texts)
    assert table.count() == 2000 and all(".zstd." in name for name in table.inputFiles())
