"""Stored comment tables brought up to date as new dump files arrive.

Each refresh takes the dump files that its folder has not seen, writes its
results to a folder of its own and finally adds the files to a log. A refresh
that stops before the log entry leaves a folder that nothing reads, and the next
one takes the same files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill import schemas
from threadmill.functions.text import text_digest
from threadmill.operators.filters import comments_in_eligible_posts, eligible_posts
from threadmill.operators.key_filter import rows_without_keys
from threadmill.operators.versions import merge_latest_versions
from threadmill.plans.collect import materialize, negative_candidates, positive_candidates
from threadmill.session import read_if_present
from threadmill.sources.dumps import normalize_comments, normalize_posts

LOG_SCHEMA = "dump_file string, batch string, number int"
CHANGE_SCHEMA = "dump_file string, line_no bigint, id bigint, change string"
EXAMPLE_LOG_SCHEMA = "batch string, comment_batches int, post_batches int"


class Refresh:
    """The files one refresh takes and the batches that earlier ones committed."""

    def __init__(self, dump: DataFrame, root: str):
        self.spark, self.root = dump.sparkSession, root
        log = read_if_present(self.spark, f"{root}/log", LOG_SCHEMA)
        self.batches = _batches(self.spark, root)
        # One name per new dump file.
        files = dump.select("dump_file").distinct().join(F.broadcast(log), "dump_file", "left_anti")
        self.files = sorted(r["dump_file"] for r in files.collect())
        self.batch = uuid.uuid4().hex
        self.lines = dump.join(F.broadcast(log), "dump_file", "left_anti")

    def in_new_files(self, rows: DataFrame) -> DataFrame:
        """The ``rows`` whose ``dump_file`` this refresh takes."""
        names = self.spark.createDataFrame([(name,) for name in self.files], "dump_file string")
        return rows.join(F.broadcast(names), "dump_file", "left_semi")

    def write(self, rows: DataFrame, name: str) -> DataFrame:
        return materialize(rows, f"{self.root}/{self.batch}/{name}")

    def commit(self) -> None:
        rows = [(name, self.batch, len(self.batches)) for name in self.files]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")


def committed(spark: SparkSession, root: str, batches: list[str], name: str, schema: str) -> DataFrame:
    """``name`` as all ``batches`` wrote it."""
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{batch}/{name}" for batch in batches])


def _columns(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)


def _stored_comments(spark: SparkSession, root: str, batches: list[str]) -> DataFrame:
    return committed(spark, root, batches, "comments", f"{_columns(schemas.COMMENT_SCHEMA)}, digest binary")


def _batches(spark: SparkSession, root: str) -> list[str]:
    """The committed batches under ``root``, oldest first: one name per refresh."""
    log = read_if_present(spark, f"{root}/log", LOG_SCHEMA)
    return [r["batch"] for r in log.select("number", "batch").distinct().orderBy("number").collect()]


def refresh_deduplicated(dump: DataFrame, root: str) -> DataFrame:
    """Add the new files of ``dump`` to the deduplicated comments stored under ``root``.

    Returns the changes, ``dump_file, line_no, id, change``: rows ``added``, and
    stored rows ``removed`` because their text now repeats or they share an id
    with a row whose text does. Only texts that occur in new files are counted
    again. Without new files nothing changes.
    """
    run = Refresh(dump, root)
    spark = run.spark
    if not run.files:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    new = run.write(normalize_comments(run.lines).withColumn("digest", text_digest(F.col("text"))), "comments")
    old = _stored_comments(spark, root, run.batches)
    keys = old.select("id", "digest").unionByName(new.select("id", "digest"))
    repeated = (
        keys.join(new.select("digest").distinct(), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
    )
    before = committed(spark, root, run.batches, "dropped_ids", "id bigint")
    dropped = keys.join(repeated, "digest", "left_semi").select("id").distinct().join(before, "id", "left_anti")
    dropped = run.write(dropped, "dropped_ids")
    removed = old.join(dropped, "id", "left_semi").withColumn("change", F.lit("removed"))
    added = new.join(before.unionByName(dropped), "id", "left_anti").withColumn("change", F.lit("added"))
    changes = removed.unionByName(added).select("dump_file", "line_no", "id", "change")
    changes = run.write(changes, "changes")
    run.commit()
    return changes


def deduplicated_comments(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated comments stored under ``root``, as of the last refresh."""
    comments = _stored_comments(spark, root, _batches(spark, root)).select(*schemas.COMMENT_COLUMNS)
    return rows_without_keys(comments, "id", dropped_ids(spark, root))


def dropped_ids(spark: SparkSession, root: str) -> DataFrame:
    """The ids of all comments stored under ``root`` that are no longer among the deduplicated ones."""
    return committed(spark, root, _batches(spark, root), "dropped_ids", "id bigint")


def refresh_latest_versions(dump: DataFrame, root: str) -> DataFrame:
    """Merge the new files of ``dump`` into the table of current comments under ``root``.

    Returns the table, one row per id. A file counts once, however often it is
    offered.
    """
    run = Refresh(dump, root)
    newest = f"{root}/{run.batches[-1]}/comments_by_id" if run.batches else None
    stored = run.spark.read.parquet(newest) if newest else None
    if stored is not None and not run.files:
        return stored
    merged = run.write(merge_latest_versions(stored, normalize_comments(run.lines)), "comments_by_id")
    run.commit()
    return merged


def refresh_examples(comment_dump: DataFrame, post_dump: DataFrame, names: DataFrame, root: str) -> DataFrame:
    """Bring the positives and candidate negatives stored under ``root`` up to date with new dump files.

    Returns the changes, ``dump_file, line_no, id, spoiler, change``. Comments are ``added``
    when they or their eligible post arrive, and ``removed`` when their text now repeats or they
    share an id with a row whose text does. ``names`` must stay the same between refreshes.

    New comments and posts are stored first, each with a log of its own. The log of the
    examples says how many of those batches they cover, so a refresh that stopped halfway
    is made up for by the next.
    """
    spark = comment_dump.sparkSession
    comments_root, posts_root = f"{root}/comments", f"{root}/posts"
    refresh_deduplicated(comment_dump, comments_root)
    arrived = Refresh(post_dump, posts_root)
    if arrived.files:
        arrived.write(eligible_posts(normalize_posts(arrived.lines), names), "eligible_posts")
        arrived.commit()

    comment_batches, post_batches = _batches(spark, comments_root), _batches(spark, posts_root)
    log = read_if_present(spark, f"{root}/log", EXAMPLE_LOG_SCHEMA)
    done = log.agg(F.max("comment_batches"), F.max("post_batches")).first()
    c, p = done[0] or 0, done[1] or 0

    def candidates(batches: list[str]) -> DataFrame:
        rows = _stored_comments(spark, comments_root, batches).select(*schemas.COMMENT_COLUMNS)
        return positive_candidates(rows, names).unionByName(negative_candidates(rows, names))

    def dropped(batches: list[str]) -> DataFrame:
        return committed(spark, comments_root, batches, "dropped_ids", "id bigint")

    def eligible(batches: list[str]) -> DataFrame:
        return committed(spark, posts_root, batches, "eligible_posts", "id bigint").distinct()

    old, before = candidates(comment_batches[:c]), eligible(post_batches[:p])
    newly_eligible = eligible(post_batches[p:]).join(before, "id", "left_anti")
    new = comments_in_eligible_posts(candidates(comment_batches[c:]), eligible(post_batches))
    added = new.unionByName(comments_in_eligible_posts(old, newly_eligible)).join(dropped(comment_batches), "id", "left_anti")
    removed = comments_in_eligible_posts(old, before).join(dropped(comment_batches[c:]), "id", "left_semi")
    changes = added.withColumn("change", F.lit("added")).unionByName(removed.withColumn("change", F.lit("removed")))

    batch = uuid.uuid4().hex
    changes = materialize(changes, f"{root}/{batch}/changes")
    if (c, p) != (len(comment_batches), len(post_batches)):
        entry = [(batch, len(comment_batches), len(post_batches))]
        spark.createDataFrame(entry, EXAMPLE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")
    return changes.select("dump_file", "line_no", "id", F.col("contains_spoiler").alias("spoiler"), "change")


def stored_examples(spark: SparkSession, root: str) -> DataFrame:
    """The positives and candidate negatives stored under ``root``, as of the last refresh."""
    log = read_if_present(spark, f"{root}/log", EXAMPLE_LOG_SCHEMA)
    batches = [r["batch"] for r in log.select("batch").collect()]
    changes = committed(spark, root, batches, "changes", f"{_columns(schemas.COMMENT_SCHEMA)}, change string")
    # A removed row never comes back, since a repeated text stays repeated.
    removed = changes.where("change = 'removed'").select("dump_file", "line_no")
    return changes.where("change = 'added'").drop("change").join(removed, ["dump_file", "line_no"], "left_anti")
