"""The jobs' inputs, read from a data folder holding one Parquet table per name.

``comment_dump.parquet`` and ``post_dump.parquet`` hold dump lines,
``allowlist_file.parquet`` the allow-list lines, ``ingest_log.parquet`` the dump
files an earlier run ingested, ``pages.parquet`` raw web pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.dedup import drop_exact_duplicates
from threadmill.session import stored
from threadmill.sources.allowlist import read_allowlist
from threadmill.sources.dumps import normalize_comments, normalize_posts, spread_lines


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def comment_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_lines(read_table(spark, data_dir, "comment_dump"))


def post_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_lines(read_table(spark, data_dir, "post_dump"))


def allowlist_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "allowlist_file")


def ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_log")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pages")


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed comments table C."""
    return normalize_comments(comment_dump(spark, data_dir))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed posts table P."""
    return normalize_posts(post_dump(spark, data_dir))


def deduplicated(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The comments without any repeated text, D, with all columns or only ``columns``.

    Deduplication reads C three times (digest counts, the rows with a repeated
    digest, and the anti join), so C is stored once instead of parsing the
    dump three times. ``columns`` need ``id`` and ``text``.
    """
    return drop_exact_duplicates(stored(comments(spark, data_dir).select(*columns or "*")))


def allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_allowlist(allowlist_file(spark, data_dir))
