"""Positions in a global order, and top-N within groups.

``row_number()`` over a window with no ``partitionBy`` moves every row into one
task. :func:`with_position` numbers rows 1..n in a total order without that:
rows are range-partitioned on the order keys and sorted inside each partition;
each row's position is the number of rows in the partitions before its own plus
its index inside it. Only one count per partition reaches a single task, and
that small table is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.session import checkpointed, shuffle_partitions


def with_position(
    df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """``df`` plus ``name``: 1..n in the order ``order``, which must be total.

    A total order (ending in a unique key) makes the positions the same on
    every run. The range shuffle has an explicit partition count, so adaptive
    execution does not coalesce it and the per-partition counts stay aligned
    with the partitions they describe.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    columns = df.columns
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # Counts and rows must come from the same partitioning: a re-evaluation may
    # sample other range bounds (the input's own plan can change at run time),
    # so the tagged rows are written once to the shared folder and read twice.
    tagged = checkpointed(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    index_in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *columns, (F.col("_offset") + index_in_partition + 1).alias(name)
    )


def with_running_total(df: DataFrame, order: list[Column], amount: str, name: str = "before") -> DataFrame:
    """``df`` plus ``name``: the sum of ``amount`` over all rows before each in the total order ``order``.

    As with positions, rows are summed within range partitions and only one sum per
    partition reaches a single task.
    """
    keys = {f"_o{i}": c for i, c in enumerate(order)}
    ranged = df.withColumns(keys).repartitionByRange(shuffle_partitions(df.sparkSession), *keys)
    tagged = checkpointed(ranged.withColumn("_pid", F.spark_partition_id()))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = tagged.groupBy("_pid").agg(F.sum(amount).alias("_sum"))
    offsets = sums.select("_pid", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_within", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return within.join(F.broadcast(offsets), "_pid").select(*df.columns, (F.col("_offset") + F.col("_within")).alias(name))


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int | None, name: str = "rank"
) -> DataFrame:
    """Rows ranked 1, 2, ... within each group by ``order`` (no shared ranks),
    keeping ranks up to ``n``; ``n=None`` keeps all.

    The filter on ``row_number`` lets Spark cut each group to ``n`` rows before
    the shuffle (a window group limit).
    """
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    if n is None:
        return ranked
    return ranked.where(F.col(name) <= n)
