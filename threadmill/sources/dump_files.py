"""Dump files as they are published: JSON lines, plain or compressed.

A dump file is one text file, ``comments-2018-01-000.jsonl`` for example, with
``.gz`` or ``.bz2`` after the name if it is compressed. Only a line feed ends a
line. Reading gives the same rows as a stored dump table: ``dump_file`` (the
name without its compression ending), ``line_no`` (from 1, blank lines counted)
and ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MIN_PARTITIONS = "spark.sql.files.minPartitionNum"


def dump_file_name(path: Column) -> Column:
    """The last part of ``path`` without a compression ending."""
    return F.regexp_extract(path, r"([^/]+?)(?:\.gz|\.bz2)?$", 1)


def read_dump_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of dump files, or of all files in folders of them, with their numbers.

    Spark reads a large file as several splits. Lines are numbered within their
    split, and one small table of lines per split says where each split starts,
    so no file has to pass through a single task (gzip files do, as their format
    can't be split).
    """
    # Two scans must cut files alike, also when executors come or go between them.
    if spark.conf.get(_MIN_PARTITIONS, None) is None:
        spark.conf.set(_MIN_PARTITIONS, str(max(1, spark.sparkContext.defaultParallelism)))
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    lines = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(starts, ["file", "split"]).select(
        dump_file_name(F.col("file")).alias("dump_file"),
        (F.col("place") + F.col("shift") + 1).alias("line_no"),
        "line",
    )
