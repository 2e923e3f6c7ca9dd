"""Splits that keep related examples together, so that no test row was seen in training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.hashing import keyed_hash
from threadmill.operators.graphs import connected_components
from threadmill.operators.key_filter import rows_with_keys
from threadmill.operators.neardup import DEFAULT_MAX_DISTANCE, near_duplicate_links
from threadmill.operators.ranking import with_running_total
from threadmill.operators.sampling import SPLIT_NAMES, SPLIT_SEED, SPLIT_WEIGHTS
from threadmill.operators.skew import hot_keys, look_up
from threadmill.session import stored

BIG_GROUP = 100  # groups of more than one in so many rows are placed first


def related_groups(rows: DataFrame, texts: DataFrame, max_distance: float = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """``(id, rows, group_id)`` for every id of ``rows``: the smallest id it is related to.

    Ids are related through a common ``post_id`` in ``rows`` or near-duplicate texts in
    ``texts`` (``id, text``), directly or through other ids of ``rows``. Each post links
    its ids to its smallest one, so a busy post costs a link per comment, not per pair.
    """
    keys = stored(rows.select("id", "post_id"), "split_keys")
    first = keys.groupBy("post_id").agg(F.min("id").alias("first"))
    in_post = look_up(keys, "post_id", first, hot_keys(keys, "post_id", keys.count()))
    links = in_post.where("first < id").select(F.col("first").alias("id_a"), F.col("id").alias("id_b"))
    ids = keys.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    near = near_duplicate_links(rows_with_keys(texts.select("id", "text"), "id", keys.select("id")), max_distance)
    groups = connected_components(links.unionByName(near)).select("id", "cluster_id")
    return ids.join(groups, "id", "left").select("id", "rows", F.coalesce("cluster_id", "id").alias("group_id"))


def split_by_group(
    groups: DataFrame, seed: int = SPLIT_SEED, weights=SPLIT_WEIGHTS, names=SPLIT_NAMES
) -> DataFrame:
    """``(id, group_id, split)`` from :func:`related_groups`: whole groups, near the ``weights``.

    Groups are laid end to end in an order set by a hash of their id, and each belongs to
    the split in which it begins. No split is off by more than the largest group. Big groups
    come first, so that only small ones lie across a border where possible.
    """
    groups = stored(groups, "related_groups")
    sizes = groups.groupBy("group_id").agg(F.sum("rows").alias("size"))
    total = groups.agg(F.sum("rows")).first()[0] or 0
    order = [F.col("size") * BIG_GROUP <= total, keyed_hash(seed, F.col("group_id")), F.col("group_id")]
    placed = with_running_total(sizes, order, "size", "before")
    split, bound = F.lit(names[-1]), 1.0
    for weight, name in zip(reversed(weights[1:]), reversed(names[:-1])):
        bound -= weight / sum(weights)
        split = F.when(F.col("before") < bound * total, F.lit(name)).otherwise(split)
    splits = placed.select("group_id", split.alias("split"))
    hot = hot_keys(groups, "group_id", groups.count())
    return look_up(groups.select("id", "group_id"), "group_id", splits, hot)
