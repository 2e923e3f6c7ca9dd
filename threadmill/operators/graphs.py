"""Iterative graph jobs on DataFrames: connected components and reply depth.

Both follow pointers with joins, doubling the distance covered each round, so
they finish in a number of rounds logarithmic in the longest chain. Each
round's state is stored in the shared folder, which cuts the lineage and
lets a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.skew import hot_keys, look_up
from threadmill.session import run_dir


def _kept(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder and read back.

    Unlike a checkpoint this also forgets what the optimiser had inferred about the
    columns, which would grow from round to round.
    """
    path = run_dir(df.sparkSession, "graph_rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, cluster_id, size)`` for every id in an edge ``(id_a, id_b)``.

    ``cluster_id`` is the smallest id reachable through edges. Each round, a
    vertex takes the smallest label among itself and its neighbours, then
    jumps to its label's label; rounds stop when no label changes. Vertices with
    very many neighbours and labels of very large groups do not gather in one task.
    """
    ways = [F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a, b in (("id_a", "id_b"), ("id_b", "id_a"))]
    both = _kept(edges.select(F.inline(F.array(*ways))).distinct())
    hubs = _kept(hot_keys(both, "dst", both.count()))
    labels = both.groupBy("src").agg(F.min("dst").alias("label"))
    labels = _kept(labels.select(F.col("src").alias("id"), F.least("src", "label").alias("label")))
    vertices = labels.count()
    while True:
        own = labels.select(F.col("id").alias("dst"), "label")
        neighbour = look_up(both, "dst", own, hubs).select(F.col("src").alias("id"), "label")
        near = _kept(neighbour.unionByName(labels).groupBy("id").agg(F.min("label").alias("label")))
        up = near.select(F.col("id").alias("label"), F.col("label").alias("up"))
        jumped = look_up(near, "label", up, hot_keys(near, "label", vertices))
        jumped = _kept(jumped.select("id", F.col("up").alias("label")))
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "id").where("label != old").limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    sized = look_up(labels, "label", sizes, hot_keys(labels, "label", vertices))
    return sized.select("id", F.col("label").alias("cluster_id"), "size")


def reply_depth(nodes: DataFrame) -> DataFrame:
    """Depth and thread root of every node ``(id, parent_id, post_id)``.

    Depth is 0 for a node without a parent, else one more than its parent's.
    When a parent id has no node the chain stops there: that node and its
    descendants get depth NULL and ``broken`` true, and their root is the node
    whose parent is missing. Nodes on a cycle, and their descendants, get
    depth and root NULL and ``broken`` true.

    Each unresolved node keeps a pointer ``anc`` at distance ``dist``; a round
    joins it to its pointer's state and either resolves (when the pointer is
    resolved) or doubles its pointer.
    """
    nodes = nodes.select("id", "parent_id", "post_id")
    # Top-level nodes, which share the null parent, need no join.
    ids = nodes.select(F.col("id").alias("parent_id"), F.lit(True).alias("_known"))
    replies = nodes.where(F.col("parent_id").isNotNull()).join(ids, "parent_id", "left")
    tops = nodes.where(F.col("parent_id").isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    start = replies.unionByName(tops).select(
        "id",
        "post_id",
        F.when(F.col("parent_id").isNull(), F.lit(0).cast("bigint")).alias("depth"),
        F.when(F.col("parent_id").isNull() | F.col("_known").isNull(), F.col("id")).alias("root_id"),
        (F.col("parent_id").isNotNull() & F.col("_known").isNull()).alias("broken"),
        (F.col("parent_id").isNull() | F.col("_known").isNull()).alias("done"),
        F.when(F.col("_known").isNotNull(), F.col("parent_id")).alias("anc"),
        F.when(F.col("_known").isNotNull(), F.lit(1).cast("bigint")).alias("dist"),
    )
    state = _kept(start)
    left = state.where(~F.col("done")).count()
    while left:
        up = state.select(
            F.col("id").alias("anc"),
            F.col("depth").alias("u_depth"),
            F.col("root_id").alias("u_root"),
            F.col("broken").alias("u_broken"),
            F.col("done").alias("u_done"),
            F.col("anc").alias("u_anc"),
            F.col("dist").alias("u_dist"),
        )
        todo = state.where(~F.col("done")).join(up, "anc")
        resolved = F.col("u_done")
        advanced = todo.select(
            "id",
            "post_id",
            F.when(resolved, F.col("u_depth") + F.col("dist")).alias("depth"),
            F.when(resolved, F.col("u_root")).alias("root_id"),
            F.when(resolved, F.col("u_broken")).otherwise(F.lit(False)).alias("broken"),
            resolved.alias("done"),
            F.when(~resolved, F.col("u_anc")).alias("anc"),
            F.when(~resolved, F.col("dist") + F.col("u_dist")).alias("dist"),
        )
        state = _kept(state.where(F.col("done")).unionByName(advanced))
        before, left = left, state.where(~F.col("done")).count()
        if left == before:  # every round resolves the nodes nearest to a root, so only cycles are left
            break
    # Whatever is still unresolved sits on a cycle or below one.
    return state.select(
        "id",
        "post_id",
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("root_id")).alias("root_id"),
        F.when(F.col("done"), F.col("broken")).otherwise(F.lit(True)).alias("broken"),
    )


def totals_below(nodes: DataFrame, weights: list[str]) -> DataFrame:
    """Per node, its children and the sums of ``weights`` over all nodes below it.

    ``nodes`` has ``id`` (unique), ``parent_id`` and the weight columns. Returns
    ``id, children, below`` (the number of nodes below) and a column per weight, for
    every id that something points at; ``below`` and the weights are null on a cycle.

    In round k every node points at its ancestor 2**k steps up and carries the totals
    of the 2**k levels that start with itself. Passing them up and doubling the pointers
    takes as many rounds as the longest chain has binary digits. Ancestors that are
    still pointed at when their number stops falling lie on cycles.
    """
    sums = ["below", *weights]
    start = nodes.where(F.col("parent_id").isNotNull())
    state = _kept(start.select("id", F.col("parent_id").alias("up"), F.lit(1).cast("bigint").alias("below"), *weights))
    gains: list[DataFrame] = []
    before = None
    while True:
        gain = _kept(state.groupBy("up").agg(*[F.sum(c).cast("bigint").alias(c) for c in sums]))
        reached = gain.count()
        if not reached or reached == before:
            break
        gains.append(gain)
        before = reached
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"))
        moved = look_up(state, "up", above, hot_keys(state, "up", state.count())).where(F.col("next").isNotNull())
        own = gain.select(F.col("up").alias("id"), *[F.col(c).alias(f"_{c}") for c in sums])
        state = _kept(
            moved.join(own, "id", "left").select(
                "id", F.col("next").alias("up"), *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums]
            )
        )
    if not gains:
        return gain.select(F.col("up").alias("id"), F.col("below").alias("children"), *sums)
    total = gains[0].withColumn("children", F.col("below"))
    for more in gains[1:]:
        total = total.unionByName(more, allowMissingColumns=True)
    total = total.groupBy("up").agg(F.max("children").alias("children"), *[F.sum(c).alias(c) for c in sums])
    on_cycle = gain.select("up", F.lit(True).alias("_cycle"))
    return total.join(on_cycle, "up", "left").select(
        F.col("up").alias("id"), "children", *[F.when(F.col("_cycle").isNull(), F.col(c)).alias(c) for c in sums]
    )
