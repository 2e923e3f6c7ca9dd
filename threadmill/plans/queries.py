"""One function per named query, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables (see :mod:`threadmill.plans.inputs`). A
query that the data team runs as a job step (writing a table, a quarantine or
a report file) writes under a fresh folder of the shared folder and returns
what it wrote, read back; the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions import markup
from threadmill.operators import communities, dedup, filters, graphs, neardup, passages
from threadmill.operators import stats
from threadmill.plans import collect, export, inputs, near_index, refresh
from threadmill.session import run_dir, stored
from threadmill.sources import dumps, sinks

# The month the month-scoped queries report on when run without arguments.
DEFAULT_MONTH = "2018-01"
SHUFFLE_SEED = 7
LOOSE_MAX_DISTANCE = 0.9


# -- ingest -----------------------------------------------------------------


def normalize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """C, written with its quarantine in one pass; returns C."""
    accepted, _ = collect.ingest_comments(inputs.comment_dump(spark, data_dir), run_dir(spark, "normalize_comments"))
    return accepted


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = collect.ingest_posts(inputs.post_dump(spark, data_dir), run_dir(spark, "normalize_posts"))
    return accepted


def reject_malformed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.reject_malformed_comments(inputs.comment_dump(spark, data_dir))


def reject_malformed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.reject_malformed_posts(inputs.post_dump(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.reject_reason_counts(inputs.comment_dump(spark, data_dir), inputs.post_dump(spark, data_dir))


def read_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.allowlist(spark, data_dir)


def latest_comment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per comment id, merged into a stored table keyed by id."""
    return refresh.refresh_latest_versions(inputs.comment_dump(spark, data_dir), run_dir(spark, "latest_comment_versions"))


# -- exact duplicates ---------------------------------------------------------


def exact_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of rows with a repeated text, written as JSON lines."""
    path = f"{run_dir(spark, 'exact_duplicate_ids')}/duplicate_ids"
    sinks.write_json(dedup.exact_duplicate_ids(stored(inputs.comments(spark, data_dir))), path)
    return spark.read.schema("id bigint").json(path)


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.deduplicated(spark, data_dir)


def refresh_deduplicated_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the files missing from the ingest log change in the deduplicated comments of the logged ones."""
    dump = inputs.comment_dump(spark, data_dir)
    logged = inputs.ingest_log(spark, data_dir).where("kind = 'comments'")
    root = run_dir(spark, "refresh_deduplicated_comments")
    refresh.refresh_deduplicated(dump.join(logged, "dump_file", "left_semi"), root)
    return refresh.refresh_deduplicated(dump, root)


# -- near duplicates ------------------------------------------------------------


def comment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return neardup.comment_tokens(inputs.deduplicated(spark, data_dir))


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return neardup.token_vocabulary(neardup.comment_tokens(inputs.deduplicated(spark, data_dir)))


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return neardup.minhash_signatures(neardup.comment_tokens(inputs.deduplicated(spark, data_dir)))


def _links(d: DataFrame) -> DataFrame:
    return neardup.near_duplicate_links(d.select("id", "text"))


def near_duplicate_pairs(
    spark: SparkSession, data_dir: str, max_distance: float = neardup.DEFAULT_MAX_DISTANCE
) -> DataFrame:
    return neardup.near_duplicate_pairs(inputs.deduplicated(spark, data_dir, "id", "text"), max_distance)


def near_duplicate_pairs_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_pairs(spark, data_dir, LOOSE_MAX_DISTANCE)


def near_duplicate_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return neardup.near_duplicate_pairs_approx(inputs.deduplicated(spark, data_dir, "id", "text"))


def near_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return neardup.near_duplicate_ids(_links(inputs.deduplicated(spark, data_dir, "id", "text")))


def near_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    d = inputs.deduplicated(spark, data_dir)
    return neardup.near_duplicate_members(d, neardup.near_duplicate_ids(_links(d)))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    d = inputs.deduplicated(spark, data_dir)
    return neardup.near_dedup(d, neardup.near_duplicate_ids(_links(d)))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.connected_components(_links(inputs.deduplicated(spark, data_dir, "id", "text")))


def near_duplicates_of_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of the comments in files missing from the ingest log, matched against the stored ones."""
    dump = inputs.comment_dump(spark, data_dir)
    logged = inputs.ingest_log(spark, data_dir).where("kind = 'comments'")
    root = run_dir(spark, "near_duplicates_of_new_files")
    near_index.match_new_files(dump.join(logged, "dump_file", "left_semi"), root)
    return near_index.match_new_files(dump, root)


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments that share long passages, with the comment that had each first."""
    return passages.copied_passages(inputs.deduplicated(spark, data_dir))


# -- filters ------------------------------------------------------------------


def spoiler_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.spoiler_comments(inputs.comments(spark, data_dir))


def non_spoiler_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.non_spoiler_comments(inputs.comments(spark, data_dir))


def allowlisted_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.allowlisted_comments(inputs.comments(spark, data_dir), inputs.allowlist(spark, data_dir))


def eligible_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.eligible_posts(inputs.posts(spark, data_dir), inputs.allowlist(spark, data_dir))


def drop_bot_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.drop_bot_comments(inputs.comments(spark, data_dir))


def drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.drop_tombstones(inputs.comments(spark, data_dir))


def drop_distinguished(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.drop_distinguished(inputs.comments(spark, data_dir))


def min_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.min_score_comments(inputs.comments(spark, data_dir))


def drop_empty_link_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.drop_empty_link_text(inputs.comments(spark, data_dir))


def comments_in_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return filters.comments_in_month(inputs.comments(spark, data_dir), month)


def comments_with_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.comments_with_tokens(inputs.comments(spark, data_dir))


def project_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.project_dataset(inputs.comments(spark, data_dir))


def comments_in_eligible_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = filters.eligible_posts(inputs.posts(spark, data_dir), inputs.allowlist(spark, data_dir))
    return filters.comments_in_eligible_posts(inputs.comments(spark, data_dir), posts)


def negative_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return collect.negative_pool(
        inputs.deduplicated(spark, data_dir), inputs.posts(spark, data_dir), inputs.allowlist(spark, data_dir)
    )


def _positives(spark: SparkSession, data_dir: str) -> DataFrame:
    return collect.positive_examples(
        inputs.deduplicated(spark, data_dir), inputs.posts(spark, data_dir), inputs.allowlist(spark, data_dir)
    )


# -- markup -----------------------------------------------------------------


def render_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    c = inputs.comments(spark, data_dir)
    return c.select("dump_file", "line_no", "id", markup.render_markup(F.col("text")).alias("html"))


def retag_spoilers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = inputs.comments(spark, data_dir)
    html = markup.retag_spoilers(markup.render_markup(F.col("text")))
    return c.select("dump_file", "line_no", "id", html.alias("html"))


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    p = inputs.pages(spark, data_dir)
    return p.select("page_id", markup.strip_tags(F.col("html")).alias("text"))


def convert_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment in the four modes, one column each."""
    c = inputs.comments(spark, data_dir)
    modes = [(m, k) for m in markup.TEXT_MODES for k in markup.CLASSIFY_MODES]
    rendered = c.select("dump_file", "line_no", "id", markup.render_markup(F.col("text")).alias("_html"))
    return rendered.select(
        "dump_file",
        "line_no",
        "id",
        *[markup.convert_rendered(F.col("_html"), m, k).alias(f"{m}_{k}") for m, k in modes],
    )


# -- statistics -----------------------------------------------------------------


def _spoilers_d(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.spoiler_comments(inputs.deduplicated(spark, data_dir))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = stats.monthly_counts(inputs.deduplicated(spark, data_dir))
    return _written_csv(spark, counts, "monthly_counts")


def monthly_spoiler_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = stats.monthly_counts(_spoilers_d(spark, data_dir))
    return _written_csv(spark, counts, "monthly_spoiler_counts")


def _written_csv(spark: SparkSession, counts: DataFrame, job: str) -> DataFrame:
    """Write counts as CSV without header, and return them from a Parquet copy."""
    out = run_dir(spark, job)
    counts = collect.materialize(counts, f"{out}/table")
    sinks.write_csv(counts.orderBy("month"), f"{out}/csv")
    return counts


def monthly_community_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.monthly_community_counts(_spoilers_d(spark, data_dir))


def community_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.community_counts(_positives(spark, data_dir))


def negative_pool_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.community_counts(negative_pool(spark, data_dir))


def top_communities_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_communities_per_month(monthly_community_counts(spark, data_dir))


def leader_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.leader_communities(monthly_community_counts(spark, data_dir))


def monthly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix in long form; the wide CSV with header is written alongside."""
    out = run_dir(spark, "monthly_matrix")
    counts = collect.materialize(monthly_community_counts(spark, data_dir), f"{out}/counts")
    wide, names = stats.monthly_matrix_wide(counts, stats.leader_communities(counts))
    wide = collect.materialize(wide, f"{out}/wide")
    sinks.write_matrix_csv(stats.matrix_lines(wide, names), f"{out}/csv")
    return stats.monthly_matrix_long(wide, names)


def community_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities by spoiler count, written as CSV in rank order."""
    out = run_dir(spark, "community_ranking")
    ranked = collect.materialize(
        stats.community_ranking(stats.community_counts(_spoilers_d(spark, data_dir))), f"{out}/table"
    )
    sinks.write_csv(ranked.orderBy("rank"), f"{out}/csv")
    return ranked


def community_ranking_for_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    in_month = filters.comments_in_month(_spoilers_d(spark, data_dir), month)
    return stats.community_ranking(stats.community_counts(in_month))


def related_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities that share many authors, to suggest names for the allow-list."""
    return communities.related_communities(inputs.deduplicated(spark, data_dir), inputs.allowlist(spark, data_dir))


def thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_comment_versions(spark, data_dir)
    return graphs.reply_depth(latest.select("id", F.col("parent_comment_id").alias("parent_id"), "post_id"))


def thread_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies, all comments and all spoilers below each comment."""
    latest = latest_comment_versions(spark, data_dir)
    spoiler = F.col("contains_spoiler").cast("bigint").alias("spoilers_below")
    nodes = latest.select("id", F.col("parent_comment_id").alias("parent_id"), spoiler)
    totals = graphs.totals_below(nodes, ["spoilers_below"])
    # A comment without replies has no totals; one on a cycle has some, but null.
    found = F.col("children").isNotNull()
    return latest.select("id", "post_id").join(totals, "id", "left").select(
        "id", "post_id", F.coalesce("children", F.lit(0)).cast("bigint").alias("replies"),
        *[F.when(found, F.col(c)).otherwise(0).cast("bigint").alias(c) for c in ("below", "spoilers_below")],
    )


# -- datasets around spoilers ------------------------------------------------------


def _examples_and_comments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Positives, negative pool, all comments and all posts."""
    comments = stored(inputs.comments(spark, data_dir))
    d = dedup.drop_exact_duplicates(comments)
    posts = stored(inputs.posts(spark, data_dir))
    names = inputs.allowlist(spark, data_dir)
    return collect.positive_examples(d, posts, names), collect.negative_pool(d, posts, names), comments, posts


def refresh_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the files missing from the ingest log change in the examples of the logged ones."""
    comment_lines, post_lines = inputs.comment_dump(spark, data_dir), inputs.post_dump(spark, data_dir)
    names, log = inputs.allowlist(spark, data_dir), inputs.ingest_log(spark, data_dir)
    root = run_dir(spark, "refresh_examples")
    old_comments = comment_lines.join(log.where("kind = 'comments'"), "dump_file", "left_semi")
    old_posts = post_lines.join(log.where("kind = 'posts'"), "dump_file", "left_semi")
    refresh.refresh_examples(old_comments, old_posts, names, root)
    return refresh.refresh_examples(comment_lines, post_lines, names, root)


# -- sampling, orders and splits -------------------------------------------------


# -- whole jobs -----------------------------------------------------------------


def collect_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return collect.statistics_job(spark, inputs.comment_dump(spark, data_dir), run_dir(spark, "collect_statistics"))


def _positives_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    return collect.positives_job(
        spark,
        inputs.comment_dump(spark, data_dir),
        inputs.post_dump(spark, data_dir),
        inputs.allowlist_file(spark, data_dir),
        f"{out}/positives_job",
    )


def _negatives_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    return collect.negatives_job(
        spark,
        inputs.comment_dump(spark, data_dir),
        inputs.post_dump(spark, data_dir),
        inputs.allowlist_file(spark, data_dir),
        f"{out}/positives_job/positives",
        f"{out}/negatives_job",
        ingested_dir=f"{out}/positives_job",
    )


def collect_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positives_job(spark, data_dir, run_dir(spark, "collect_positives"))


def collect_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "collect_negatives")
    _positives_job(spark, data_dir, out)
    return _negatives_job(spark, data_dir, out)


def collect_examples(spark: SparkSession, data_dir: str, out: str) -> list[DataFrame]:
    """Positives and sampled negatives, each job run once under ``out``."""
    positives = _positives_job(spark, data_dir, out)
    negatives = _negatives_job(spark, data_dir, out)
    return [positives, negatives]


def export_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "export_dataset")
    return export.export_dataset(collect_examples(spark, data_dir, out), out)


def export_dataset_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "export_dataset_deduplicated")
    return export.export_dataset(collect_examples(spark, data_dir, out), out, deduplicate=True)


def export_dataset_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "export_dataset_temporal")
    return export.export_dataset(collect_examples(spark, data_dir, out), out, temporal=True)


def dataset_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.dataset_split_summary(export_dataset_temporal(spark, data_dir))
