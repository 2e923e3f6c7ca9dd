"""Counts per month and community, rankings and the month-by-community matrix.

All counts are ``groupBy().count()`` with partial aggregation, so a community
holding a tenth of all rows adds one row per map task to the shuffle. Months
are UTC calendar months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.times import month_start
from threadmill.operators.ranking import top_n_per_group, with_position

TOP_N = 5


def monthly_counts(df: DataFrame) -> DataFrame:
    """Rows per UTC month of ``created``; months without rows are absent."""
    return df.groupBy(month_start(F.col("created")).alias("month")).agg(
        F.count(F.lit(1)).alias("count")
    )


def monthly_community_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(month_start(F.col("created")).alias("month"), "subreddit").agg(
        F.count(F.lit(1)).alias("count")
    )


def community_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("subreddit").agg(F.count(F.lit(1)).alias("count"))


def monthly_totals(comments: DataFrame) -> DataFrame:
    """Rows and spoiler rows per month in one aggregation."""
    return comments.groupBy(month_start(F.col("created")).alias("month")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(F.col("contains_spoiler"), F.lit(1))).alias("spoiler_comments"),
    )


def top_communities_per_month(counts: DataFrame, n: int | None = TOP_N) -> DataFrame:
    """The ``n`` largest communities of each month by count, ties by name."""
    return top_n_per_group(
        counts, ["month"], [F.col("count").desc(), F.col("subreddit").asc()], n
    ).select("month", "subreddit", "count", "rank")


def leader_communities(counts: DataFrame, n: int | None = TOP_N) -> DataFrame:
    """Communities among the top ``n`` of any month."""
    return top_communities_per_month(counts, n).select("subreddit").distinct()


def community_ranking(counts: DataFrame) -> DataFrame:
    """All communities ranked by count, ties by name, ranks 1..n without gaps."""
    ranked = with_position(
        counts.select("subreddit", "count"),
        [F.col("count").desc(), F.col("subreddit").asc()],
        name="rank",
    )
    return ranked.select("subreddit", "count", F.col("rank").cast("int").alias("rank"))


def _leader_names(leaders: DataFrame) -> list[str]:
    """The leaders' names, of which there are at most ``n`` for each calendar month."""
    return sorted(r["subreddit"] for r in leaders.select("subreddit").collect())


def monthly_matrix_wide(counts: DataFrame, leaders: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per month: a count column per leader (0 if absent) and ``others``.

    Leader columns are named ``c0``, ``c1``, ... in the order of the returned
    names (sorted), then ``others``; a real community called ``others`` keeps
    its own column. A month's columns sum to its total.
    """
    names = _leader_names(leaders)
    others = F.lit(len(names))
    if names:
        index = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
        slot = F.coalesce(F.try_element_at(index, F.col("subreddit")), others)
    else:
        slot = others
    slots = list(range(len(names) + 1))
    wide = (
        counts.select("month", slot.alias("_slot"), "count")
        .groupBy("month")
        .pivot("_slot", slots)
        .agg(F.sum("count"))
        .fillna(0)
    )
    columns = [F.col(str(i)).cast("bigint").alias(f"c{i}") for i in range(len(names))]
    return wide.select("month", *columns, F.col(str(len(names))).cast("bigint").alias("others")), names


def monthly_matrix_long(wide: DataFrame, names: list[str]) -> DataFrame:
    """The matrix in long form: (month, leader, count) per leader and month, plus
    one row per month with ``subreddit`` NULL for all other communities."""
    entries = [F.struct(F.lit(name).alias("subreddit"), F.col(f"c{i}").alias("count")) for i, name in enumerate(names)]
    entries.append(F.struct(F.lit(None).cast("string").alias("subreddit"), F.col("others").alias("count")))
    return wide.select("month", F.inline(F.array(*entries)))


def matrix_lines(wide: DataFrame, names: list[str]) -> DataFrame:
    """The wide matrix as text columns, ordered by ``line``, with the header as line 0.

    The columns keep their plain names ``c0, c1, ...``, so a community may have
    any name, ``month`` or ``others`` too.
    """
    columns = [f"c{i}" for i in range(len(names))]
    months = F.date_format("month", "yyyy-MM-dd").alias("month")
    rows = wide.select(months.alias("line"), months, *[F.col(c).cast("string") for c in [*columns, "others"]])
    header = wide.sparkSession.createDataFrame([("", "month", *names, "others")], rows.schema)
    return header.unionByName(rows)
