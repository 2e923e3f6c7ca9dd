"""The community allow-list: one case-sensitive name per line of a text file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


class EmptyAllowlist(ValueError):
    """The allow-list holds no name; filtering by it would drop everything."""


def read_allowlist(allowlist_file: DataFrame) -> DataFrame:
    """Distinct names: each line without surrounding white space, blank lines dropped.

    Case is kept: ``Name`` and ``NAME`` are two names.
    """
    name = F.regexp_replace(F.col("line"), _EDGE_SPACE, "")
    return allowlist_file.select(name.alias("name")).where(F.col("name") != "").distinct()


def require_names(names: DataFrame) -> None:
    """Raise :class:`EmptyAllowlist` when there is no name at all."""
    if not names.limit(1).count():
        raise EmptyAllowlist("the allow-list is empty")


def filter_allowlist(df: DataFrame, names: DataFrame, column: str = "subreddit") -> DataFrame:
    """Rows whose ``column`` equals a name exactly; NULL never matches.

    An empty allow-list raises :class:`EmptyAllowlist` instead of returning
    nothing.
    """
    require_names(names)
    return df.join(names.withColumnRenamed("name", column), column, "left_semi")
