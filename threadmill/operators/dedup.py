"""Exact duplicate removal: every copy of a repeated text goes, none survives.

Texts are grouped by a 16-byte MD5 digest instead of the text itself, so the
shuffle carries 16 bytes per row rather than up to 55,000 characters. The count
per digest is a partial aggregation: a text repeated a billion times costs one
row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import text_digest
from threadmill.operators.key_filter import rows_without_keys
from threadmill.session import checkpointed


def repeated_digests(comments: DataFrame) -> DataFrame:
    """Digests of texts that occur in more than one row."""
    return (
        comments.select(text_digest(F.col("text")).alias("digest"))
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select("digest")
    )


def exact_duplicate_ids(comments: DataFrame) -> DataFrame:
    """Distinct ids of rows whose text equals, byte for byte, another row's text.

    No case, white-space or Unicode folding; a repeated dump line counts twice.
    """
    keyed = comments.select("id", text_digest(F.col("text")).alias("digest"))
    return keyed.join(repeated_digests(comments), "digest", "left_semi").select("id").distinct()


def drop_exact_duplicates(comments: DataFrame) -> DataFrame:
    """Every row whose id is not among :func:`exact_duplicate_ids`, columns unchanged.

    This also drops any other row sharing an id with a copy. No two rows of the
    result have the same text.
    """
    return rows_without_keys(comments, "id", checkpointed(exact_duplicate_ids(comments)))
