"""The collect jobs: statistics, positive examples and matched negatives.

Each job parses the dumps once, writing accepted rows and the quarantine of
rejected lines in a single pass, then works from the written tables. Tables
used more than once (the deduplicated comments) are written and read back
rather than recomputed, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill import schemas
from threadmill.operators import dedup, filters, sampling, stats
from threadmill.sources import dumps, sinks
from threadmill.sources.dump_files import read_dump_files
from threadmill.sources.allowlist import require_names, read_allowlist
from threadmill.sources.exported import reload_exported_comments

def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_comments(dump: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse a comment dump into ``<out_dir>/comment_lines`` (C and its quarantine)."""
    parsed = dumps.parse_comment_dump(dump)
    return _ingest(parsed, f"{out_dir}/comment_lines", schemas.COMMENT_COLUMNS)


def ingest_posts(dump: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse a post dump into ``<out_dir>/post_lines`` (P and its quarantine)."""
    parsed = dumps.parse_post_dump(dump)
    return _ingest(parsed, f"{out_dir}/post_lines", schemas.POST_COLUMNS)


def _ingest(parsed: DataFrame, path: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Write parsed lines once, partitioned by status; return accepted rows and
    rejects read back (partition pruning reads only the one needed)."""
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    parsed.select(
        *columns,
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        status.alias("status"),
    ).write.mode("errorifexists").partitionBy("status").parquet(path)
    lines = parsed.sparkSession.read.parquet(path)
    accepted = lines.where(F.col("status") == "accepted").select(*columns)
    rejected = lines.where(F.col("status") == "rejected").select("dump_file", "line_no", "line", "reason")
    return accepted, rejected


def read_ingested(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Accepted rows of dump lines written by :func:`ingest_comments` or :func:`ingest_posts`."""
    return spark.read.parquet(path).where(F.col("status") == "accepted").select(*columns)


def import_job(spark: SparkSession, comments_dir: str, posts_dir: str, out_dir: str) -> DataFrame:
    """Import folders of JSON-lines dump files into the typed tables and their quarantines.

    Returns what comments and posts have in common, one row per accepted line:
    ``kind, dump_file, line_no, id, author, created, score, subreddit, text``.
    """
    comments, _ = ingest_comments(read_dump_files(spark, comments_dir), out_dir)
    posts, _ = ingest_posts(read_dump_files(spark, posts_dir), out_dir)

    def common(rows: DataFrame, kind: str, text: str) -> DataFrame:
        return rows.select(
            F.lit(kind).alias("kind"), "dump_file", "line_no", "id", "author", "created",
            F.col("score").cast("bigint").alias("score"), "subreddit", F.col(text).alias("text"),
        )

    return common(comments, "comments", "text").unionByName(common(posts, "posts", "selftext"))


def _without_repeats(comments: DataFrame, out_dir: str) -> DataFrame:
    """Write the ids of repeated texts once, and use what was written to drop them."""
    sinks.write_json(dedup.exact_duplicate_ids(comments), f"{out_dir}/duplicate_ids")
    return drop_listed(comments, out_dir)


def drop_listed(comments: DataFrame, out_dir: str) -> DataFrame:
    """``comments`` without the ids an earlier step listed in ``<out_dir>/duplicate_ids``."""
    ids = comments.sparkSession.read.schema("id bigint").json(f"{out_dir}/duplicate_ids")
    return comments.join(ids, "id", "left_anti").select(*comments.columns)


def statistics_job(spark: SparkSession, comment_dump: DataFrame, out_dir: str, top_n: int = stats.TOP_N) -> DataFrame:
    """The statistics job.

    Writes under ``out_dir``: ``comment_lines`` (C and quarantine),
    ``duplicate_ids`` (JSON lines), ``deduplicated`` (D), ``monthly_counts``
    and ``monthly_spoiler_counts`` (CSV, no header) and ``monthly_matrix``
    (CSV with header: month, leaders by name, others). No allow-list, bot or
    post filter applies. Returns per month: comments and spoiler comments.
    """
    comments, _ = ingest_comments(comment_dump, out_dir)
    d = materialize(_without_repeats(comments, out_dir), f"{out_dir}/deduplicated")
    totals = materialize(stats.monthly_totals(d), f"{out_dir}/monthly_totals")
    sinks.write_csv(
        totals.select("month", F.col("comments").alias("count")).orderBy("month"), f"{out_dir}/monthly_counts"
    )
    sinks.write_csv(
        totals.where(F.col("spoiler_comments") > 0)
        .select("month", F.col("spoiler_comments").alias("count"))
        .orderBy("month"),
        f"{out_dir}/monthly_spoiler_counts",
    )
    counts = stats.monthly_community_counts(filters.spoiler_comments(d))
    counts = materialize(counts, f"{out_dir}/monthly_community_counts")
    wide, names = stats.monthly_matrix_wide(counts, stats.leader_communities(counts, top_n))
    sinks.write_matrix_csv(stats.matrix_lines(wide, names), f"{out_dir}/monthly_matrix")
    return totals.select("month", "comments", "spoiler_comments")


def _checked_allowlist(allowlist_file: DataFrame) -> DataFrame:
    names = read_allowlist(allowlist_file)
    require_names(names)  # raises before any output when the list is empty
    return names


def positives_job(
    spark: SparkSession, comment_dump: DataFrame, post_dump: DataFrame, allowlist_file: DataFrame, out_dir: str
) -> DataFrame:
    """The positives job: spoiler comments by non-bots in eligible posts of
    allow-listed communities, after exact deduplication.

    Fails on an empty allow-list before writing anything. Writes
    ``comment_lines``, ``post_lines``, ``duplicate_ids`` and ``positives``
    (JSON lines with C's columns) under ``out_dir``; returns the positives.
    """
    names = _checked_allowlist(allowlist_file)
    comments, _ = ingest_comments(comment_dump, out_dir)
    posts, _ = ingest_posts(post_dump, out_dir)
    d = _without_repeats(comments, out_dir)
    positives = positive_examples(d, posts, names)
    sinks.write_json(positives, f"{out_dir}/positives")
    return reload_exported_comments(spark, f"{out_dir}/positives")


def positive_candidates(d: DataFrame, names: DataFrame) -> DataFrame:
    """Spoiler comments by non-bots in allow-listed communities, whatever their post."""
    kept = filters.drop_bot_comments(filters.spoiler_comments(d))
    return filters.allowlisted_comments(kept, names)


def negative_candidates(d: DataFrame, names: DataFrame, min_score: int = filters.MIN_SCORE) -> DataFrame:
    """Quality-filtered ordinary comments in allow-listed communities, whatever their post."""
    kept = filters.non_spoiler_comments(d)
    kept = filters.drop_empty_link_text(kept)
    kept = filters.drop_distinguished(kept)
    kept = filters.min_score_comments(kept, min_score)
    kept = filters.drop_tombstones(kept)
    kept = filters.drop_bot_comments(kept)
    return filters.allowlisted_comments(kept, names)


def positive_examples(d: DataFrame, posts: DataFrame, names: DataFrame) -> DataFrame:
    return filters.comments_in_eligible_posts(positive_candidates(d, names), filters.eligible_posts(posts, names))


def negative_pool(d: DataFrame, posts: DataFrame, names: DataFrame, min_score: int = filters.MIN_SCORE) -> DataFrame:
    """Quality-filtered ordinary comments in eligible posts of allow-listed communities."""
    kept = negative_candidates(d, names, min_score)
    return filters.comments_in_eligible_posts(kept, filters.eligible_posts(posts, names))


def negatives_job(
    spark: SparkSession,
    comment_dump: DataFrame,
    post_dump: DataFrame,
    allowlist_file: DataFrame,
    positives_path: str,
    out_dir: str,
    seed: int = sampling.SAMPLE_SEED,
    ingested_dir: str | None = None,
) -> DataFrame:
    """The negatives job: the negative pool sampled per community to match the
    positives written at ``positives_path``.

    Writes ``balance_fractions`` (Parquet; communities short of negatives are
    also logged as warnings) and ``negatives`` (JSON lines) under ``out_dir``;
    returns the sampled negatives. With ``ingested_dir`` (the folder of an
    earlier positives job over the same dumps) the parsed comments, posts
    and the repeated ids written there are reused instead of being worked out again.
    """
    names = _checked_allowlist(allowlist_file)
    positives = reload_exported_comments(spark, positives_path)
    if ingested_dir is None:
        comments, _ = ingest_comments(comment_dump, out_dir)
        posts, _ = ingest_posts(post_dump, out_dir)
        d = _without_repeats(comments, out_dir)
    else:
        comments = read_ingested(spark, f"{ingested_dir}/comment_lines", schemas.COMMENT_COLUMNS)
        posts = read_ingested(spark, f"{ingested_dir}/post_lines", schemas.POST_COLUMNS)
        d = drop_listed(comments, ingested_dir)
    pool = materialize(negative_pool(d, posts, names), f"{out_dir}/negative_pool")
    fractions = materialize(
        sampling.balance_fractions(stats.community_counts(positives), stats.community_counts(pool)),
        f"{out_dir}/balance_fractions",
    )
    sampling.report_short(fractions)
    sample = sampling.balanced_sample(pool, fractions, seed)
    sinks.write_json(sample, f"{out_dir}/negatives")
    return reload_exported_comments(spark, f"{out_dir}/negatives")
