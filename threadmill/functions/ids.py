"""Forum ids: base-36 strings with an optional type prefix such as ``t3_``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1 to 12 ASCII letters or digits; 36**12 - 1 still fits in a signed 64-bit long.
ID_TOKEN_PATTERN = r"^[0-9A-Za-z]{1,12}\z"


def after_last_underscore(s: Column) -> Column:
    """The part of ``s`` after its last ``_`` (all of ``s`` if it has none)."""
    return F.substring_index(s, "_", -1)


def is_base36_token(s: Column) -> Column:
    return s.rlike(ID_TOKEN_PATTERN)


def decode_base36(s: Column) -> Column:
    """Base-36 text to a long, or NULL when ``s`` is not 1 to 12 letters or digits.

    ``conv`` does not validate its input (``a!b`` decodes to 10), so the pattern
    guard comes first.
    """
    return F.when(is_base36_token(s), F.conv(s, 36, 10).cast("bigint"))


def decode_prefixed_id(s: Column) -> Column:
    """Decode an id such as ``t1_abc`` after its last underscore."""
    return decode_base36(after_last_underscore(s))


def encode_base36(n: Column) -> Column:
    """A long to lower-case base-36 text, the inverse of :func:`decode_base36`."""
    return F.lower(F.conv(n.cast("string"), 10, 36))
