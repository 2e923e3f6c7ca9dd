"""Near duplicates found as dump files arrive, without comparing stored comments again.

Each run stores, for the comments of its new files, their token sets, the ids that
have them, and an index of min-hash bands. New sets meet stored ones and each other
in the bands, and every candidate is checked exactly. Comments whose text turns out
to repeat leave the stored ones; their pairs no longer count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators import neardup
from threadmill.operators.key_filter import rows_sharing_keys, rows_without_keys
from threadmill.plans.refresh import LOG_SCHEMA, Refresh, committed, deduplicated_comments, dropped_ids, refresh_deduplicated
from threadmill.session import checkpointed, read_if_present

SETS_SCHEMA = "set_id binary, tokens array<string>, size int"
MEMBERS_SCHEMA = "set_id binary, id bigint, dump_file string, line_no bigint"
BANDS_SCHEMA = "set_id binary, band int, key bigint"
PAIRS_SCHEMA = "id_a bigint, id_b bigint, distance double"


def match_new_files(dump: DataFrame, root: str, max_distance: float = neardup.DEFAULT_MAX_DISTANCE) -> DataFrame:
    """Add the new files of ``dump`` to the index under ``root`` and return the pairs they bring.

    Pairs are ``id_a, id_b, distance`` as in
    :func:`~threadmill.operators.neardup.near_duplicate_pairs_approx`, of deduplicated
    rows of which at least one lies in a new file. A file is taken once; without new ones
    there are no pairs. Use one ``max_distance`` per ``root``.
    """
    refresh_deduplicated(dump, f"{root}/deduplicated")
    run = Refresh(dump, f"{root}/index")
    spark = run.spark
    if not run.files:
        return spark.createDataFrame([], PAIRS_SCHEMA)
    current = deduplicated_comments(spark, f"{root}/deduplicated").select("id", "text", "dump_file", "line_no")
    fresh = run.in_new_files(current)
    keyed = neardup.keyed_token_sets(fresh, "dump_file", "line_no")
    sets = neardup.distinct_sets(keyed)
    new = {
        "sets": run.write(sets, "sets"),
        "members": run.write(keyed.select("set_id", "id", "dump_file", "line_no"), "members"),
    }
    new["bands"] = run.write(neardup.min_hash_bands(new["sets"], max_distance), "bands")
    old = {
        name: committed(spark, run.root, run.batches, name, schema)
        for name, schema in (("sets", SETS_SCHEMA), ("members", MEMBERS_SCHEMA), ("bands", BANDS_SCHEMA))
    }
    # Stored comments whose text has since been repeated no longer count.
    left = rows_without_keys(old["members"], "id", dropped_ids(spark, f"{root}/deduplicated"))
    members = left.unionByName(new["members"]).select("set_id", "id").distinct()
    bands = old["bands"].withColumn("new", F.lit(False)).unionByName(new["bands"].withColumn("new", F.lit(True)))
    bands = checkpointed(rows_sharing_keys(bands, "key"))
    candidates = neardup.sharing_bands(bands.where("new"), bands)
    # A set that several runs stored is found once for each.
    pairs = neardup.verified(candidates, new["sets"], old["sets"].unionByName(new["sets"]), max_distance).distinct()
    pairs = run.write(neardup.id_pairs(pairs, new["members"].select("set_id", "id").distinct(), members), "pairs")
    run.commit()
    return pairs


def near_duplicates_found(spark: SparkSession, root: str) -> DataFrame:
    """All pairs found under ``root`` so far whose comments still count."""
    log = read_if_present(spark, f"{root}/index/log", LOG_SCHEMA)
    batches = [r["batch"] for r in log.select("batch").distinct().collect()]
    pairs = committed(spark, f"{root}/index", batches, "pairs", PAIRS_SCHEMA)
    ids = deduplicated_comments(spark, f"{root}/deduplicated").select("id").distinct()
    for side in ("id_a", "id_b"):
        pairs = pairs.join(ids.withColumnRenamed("id", side), side, "left_semi")
    return pairs.groupBy("id_a", "id_b").agg(F.min("distance").alias("distance"))
