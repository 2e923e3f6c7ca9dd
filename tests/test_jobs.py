"""Whole jobs: what they write, and the laws between their outputs."""

from __future__ import annotations

import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from threadmill.operators import stats
from threadmill.plans import collect, inputs, queries, refresh
from threadmill.session import run_dir
from threadmill.sources import sinks


def test_statistics_job_writes_its_files(spark, compare_dir):
    out = run_dir(spark, "test_statistics")
    totals = collect.statistics_job(spark, inputs.comment_dump(spark, compare_dir), out)
    matrix = spark.read.option("header", True).csv(f"{out}/monthly_matrix")
    assert matrix.columns[0] == "month" and matrix.columns[-1] == "others"
    spoilers = {r["month"].date().isoformat(): r["spoiler_comments"] for r in totals.collect() if r["spoiler_comments"]}
    assert matrix.count() == len(spoilers)
    for r in matrix.collect():
        assert sum(int(r[c]) for c in matrix.columns[1:]) == spoilers[r["month"]]
    assert glob.glob(f"{out}/monthly_counts/*.csv") and glob.glob(f"{out}/duplicate_ids/*.json")


def halves(dump):
    """The dump in two parts by file, the part with the later names first."""
    files = sorted(r["dump_file"] for r in dump.select("dump_file").distinct().collect())
    early = F.col("dump_file").isin(files[: len(files) // 2])
    return dump.where(~early), dump.where(early)


def test_refreshing_deduplicated_comments_in_parts(spark, compare_dir):
    dump, root = inputs.comment_dump(spark, compare_dir), run_dir(spark, "test_refresh")
    for part in halves(dump):
        assert refresh.refresh_deduplicated(part, root).count()
    assert refresh.refresh_deduplicated(dump, root).count() == 0
    assert spark_rows(refresh.deduplicated_comments(spark, root)) == spark_rows(inputs.deduplicated(spark, compare_dir))


def test_export_splits(spark, compare_dir):
    out = run_dir(spark, "test_export")
    ds = queries.export_dataset(spark, compare_dir)
    assert ds.columns == ["text", "spoiler", "permalink", "created", "split"]
    assert {r["split"] for r in ds.select("split").distinct().collect()} <= {"train", "dev", "test"}
    assert not os.path.exists(out)


def test_approximate_pairs_on_the_tables(spark, compare_dir):
    exact = {(r["id_a"], r["id_b"]): r["distance"] for r in queries.near_duplicate_pairs(spark, compare_dir).collect()}
    approx = {(r["id_a"], r["id_b"]): r["distance"] for r in queries.near_duplicate_pairs_approx(spark, compare_dir).collect()}
    assert set(approx) <= set(exact)
    assert all(approx[k] == exact[k] for k in approx)
    assert len(approx) >= 0.99 * len(exact)
    assert {k for k, v in exact.items() if v == 0.0} <= set(approx)


def test_matrix_takes_any_community_name(spark, tmp_path):
    names = ["others", "month", "a.b", "Name", "NAME"]
    counts = spark.createDataFrame([("2018-01-01", n, i + 1) for i, n in enumerate(names)], "m string, subreddit string, count long")
    counts = counts.select(F.to_timestamp("m").alias("month"), "subreddit", "count")
    wide, found = stats.monthly_matrix_wide(counts, counts)
    assert sorted(found) == sorted(names)
    sinks.write_matrix_csv(stats.matrix_lines(wide, found), str(tmp_path / "matrix"))
    lines = [r["value"].split(",") for r in spark.read.text(str(tmp_path / "matrix")).collect()]
    assert lines[0] == ["month", *found, "others"]
    assert lines[1] == ["2018-01-01", *[str(names.index(n) + 1) for n in found], "0"]
    long = {r["subreddit"]: r["count"] for r in stats.monthly_matrix_long(wide, found).collect()}
    assert long == {n: i + 1 for i, n in enumerate(names)} | {None: 0}
