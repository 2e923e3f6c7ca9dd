"""Filters by key agree with plain joins and move few rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadmill.operators import dedup
from threadmill.operators.key_filter import rows_sharing_keys, rows_with_keys, rows_without_keys

COMMENTS = "dump_file string, line_no long, id long, text string, contains_spoiler boolean"


def test_filters_by_key_agree_with_joins(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 50 > 0, F.col("id")).alias("k"), F.col("id").alias("v"))
    keys = spark.range(0, 9000, 3).select(F.col("id").alias("k"))
    for got, kind in ((rows_with_keys(rows, "k", keys), "left_semi"), (rows_without_keys(rows, "k", keys), "left_anti")):
        assert sorted(map(tuple, got.select("v").collect())) == sorted(map(tuple, rows.join(keys, "k", kind).select("v").collect()))


def test_deduplication_moves_few_whole_rows(spark):
    """Rows whose id is clear of copies take part in no join that deals them out by id."""
    rows = [("f", i, i, f"text {i}" if i > 3 else "same", False) for i in range(1000)]
    kept = dedup.drop_exact_duplicates(spark.createDataFrame(rows, COMMENTS))
    assert kept.count() == 996
    assert "Union" in kept._jdf.queryExecution().optimizedPlan().toString()


def test_rows_sharing_keys_are_those_counted_twice(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 1500).alias("k"), F.col("id").alias("v"))
    got = sorted(r["v"] for r in rows_sharing_keys(rows.where("v < 1600"), "k").collect())
    assert got == [v for v in range(1600) if v % 3 and (v < 100 or v >= 1500)]
