"""Reproducible pseudo-randomness keyed by row content.

``rand()``, ``sample`` and ``randomSplit`` depend on how rows are partitioned,
so a rerun on another cluster draws differently. Here a row's draw is a hash of
a seed and the row's key columns: the same on every run and partitioning, and
independent across seeds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def keyed_hash(seed: int, *cols: Column) -> Column:
    """A 64-bit hash of ``seed`` and ``cols``."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def unit_draw(seed: int, *cols: Column) -> Column:
    """A uniform draw in [0, 1) from ``seed`` and ``cols``: the top 53 bits of the hash."""
    return F.shiftrightunsigned(keyed_hash(seed, *cols), 11).cast("double") / F.lit(_TWO_POW_53)
