"""Row filters over the comments and posts tables.

Each keeps the columns unchanged and repeats as they are. All comparisons are
exact and case-sensitive. The predicates are plain Column expressions, so on a
stored Parquet table Catalyst pushes them into the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import has_tokens
from threadmill.functions.times import month_bounds
from threadmill.sources.allowlist import filter_allowlist

BOT_AUTHORS = ("AutoModerator",)
TOMBSTONE_AUTHOR = "[deleted]"
TOMBSTONE_TEXTS = ("[deleted]", "[removed]")
MIN_SCORE = 3
# Titles mentioning a spoiler; case-sensitive, so "SPOILER" does not match.
SPOILER_TITLE_WORDS = ("Spoiler", "spoiler")


def spoiler_comments(df: DataFrame) -> DataFrame:
    return df.where(F.col("contains_spoiler"))


def non_spoiler_comments(df: DataFrame) -> DataFrame:
    return df.where(~F.col("contains_spoiler"))


def drop_bot_comments(df: DataFrame, bots=BOT_AUTHORS) -> DataFrame:
    return df.where(~F.col("author").isin(list(bots)))


def is_tombstone() -> Column:
    return (F.col("author") == TOMBSTONE_AUTHOR) & F.col("text").isin(list(TOMBSTONE_TEXTS))


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Drop rows whose author is ``[deleted]`` and text ``[deleted]`` or ``[removed]``."""
    return df.where(~is_tombstone())


def drop_distinguished(df: DataFrame) -> DataFrame:
    """Keep rows without a moderator or admin mark (``distinguished`` NULL)."""
    return df.where(F.col("distinguished").isNull())


def min_score_comments(df: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    return df.where(F.col("score") >= F.lit(min_score))


def is_empty_link_text() -> Column:
    """Text starting with ``()[`` and ending with ``]``, at least four characters."""
    text = F.col("text")
    return F.startswith(text, F.lit("()[")) & F.endswith(text, F.lit("]")) & (F.length(text) >= 4)


def drop_empty_link_text(df: DataFrame) -> DataFrame:
    return df.where(~is_empty_link_text())


def comments_in_month(df: DataFrame, month: str) -> DataFrame:
    """Rows created in the UTC calendar month ``YYYY-MM`` (a half-open range)."""
    start, end = month_bounds(month)
    return created_between(df, start, end)


def created_between(df: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    return df.where((F.col("created") >= F.lit(start)) & (F.col("created") < F.lit(end)))


def comments_with_tokens(df: DataFrame) -> DataFrame:
    """Rows whose text holds at least one non-white-space character."""
    return df.where(has_tokens(F.col("text")))


def allowlisted_comments(df: DataFrame, names: DataFrame) -> DataFrame:
    return filter_allowlist(df, names)


def eligible_posts(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct ids of allow-listed posts not flagged spoiler or adult and whose
    title does not contain ``Spoiler`` or ``spoiler``."""
    title_ok = F.lit(True)
    for word in SPOILER_TITLE_WORDS:
        title_ok = title_ok & ~F.contains(F.col("title"), F.lit(word))
    kept = posts.where(~F.col("spoiler") & ~F.col("over_18") & title_ok)
    return filter_allowlist(kept, names).select("id").distinct()


def comments_in_eligible_posts(comments: DataFrame, post_ids: DataFrame) -> DataFrame:
    """Comments whose post is eligible, each once: a semi join, so a post id
    listed twice does not repeat its comments."""
    return comments.join(
        post_ids.withColumnRenamed("id", "post_id"), "post_id", "left_semi"
    ).select(*comments.columns)


def project_dataset(df: DataFrame) -> DataFrame:
    """The dataset columns: text, label, permalink, creation time."""
    return df.select(
        "text", F.col("contains_spoiler").alias("spoiler"), "permalink", "created"
    )
