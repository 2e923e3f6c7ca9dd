"""Semi and anti joins that leave most wide rows where they are.

A join by key moves every row to the task of its key. Here a bitmap of fixed size,
known to every task, first tells which rows cannot have one of the keys; only the
others are moved and joined exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.session import checkpointed

WORDS = 1 << 19  # of 64 bits each


def _place(key: str) -> tuple[Column, Column]:
    """The word and the bit of a key."""
    hashed = F.xxhash64(key)
    return hashed.bitwiseAND(F.lit(WORDS - 1)), F.shiftrightunsigned(hashed, 58).cast("int")


def _marked(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` plus ``_likely``: false only where ``keys`` lack the row's key."""
    word, bit = _place(key)
    bits = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word")
    bits = bits.agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    return marked.withColumn("_likely", F.coalesce(F.bit_get("_bits", bit) == 1, F.lit(False)))


def _repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    return checkpointed(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(key))


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One of the ``rows`` with each ``key``; ``rows`` is read three times.

    Only rows whose key may occur again are moved.
    """
    marked = _marked(rows, key, _repeated_keys(rows, key))
    clear = marked.where("NOT _likely").select(*rows.columns)
    return clear.unionByName(marked.where("_likely").select(*rows.columns).dropDuplicates([key]))


def rows_with_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys``, which is read twice."""
    return _marked(rows, key, keys).where("_likely").join(keys, key, "left_semi").select(*rows.columns)


def rows_sharing_keys(rows: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` other rows have too; ``rows`` is read twice.

    Of the others only the key is moved, to be counted.
    """
    return rows_with_keys(rows, key, _repeated_keys(rows, key))


def rows_without_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is not in ``keys``; both are read twice."""
    marked = _marked(rows, key, keys)
    clear = marked.where("NOT _likely").select(*rows.columns)
    return clear.unionByName(marked.where("_likely").join(keys, key, "left_anti").select(*rows.columns))
