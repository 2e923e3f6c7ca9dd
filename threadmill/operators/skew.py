"""Joins in which a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1024  # a key that holds more than one row in so many is looked up by broadcast


def hot_keys(rows: DataFrame, key: str, total: int) -> DataFrame:
    """The keys that hold more than one in ``HOT_SHARE`` of ``total`` rows; no more than so many can."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") * HOT_SHARE > total).select(key)


def look_up(rows: DataFrame, key: str, values: DataFrame, hot: DataFrame) -> DataFrame:
    """``rows`` plus the other columns of ``values``, which has one row per ``key``; null without one.

    Rows whose key is ``hot`` take their values from a broadcast of the hot keys'
    rows and are spread over all tasks, so that no key gathers in one.
    """
    names = [c for c in values.columns if c != key]
    few = values.join(F.broadcast(hot), key).select(key, F.struct(*names).alias("_hot"))
    marked = rows.join(F.broadcast(few), key, "left")
    spread = F.when(F.col("_hot").isNotNull(), F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 16)) + 1)
    marked = marked.withColumn("_salt", F.coalesce(spread, F.lit(0)))
    cold = values.select(key, F.lit(0).cast("bigint").alias("_salt"), F.struct(*names).alias("_cold"))
    found = F.coalesce("_hot", "_cold")
    return marked.join(cold, [key, "_salt"], "left").select(*rows.columns, *[found[c].alias(c) for c in names])
