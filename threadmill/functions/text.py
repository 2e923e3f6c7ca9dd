"""Text expressions: NUL removal, digests and tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def strip_nul(s: Column) -> Column:
    """Remove every U+0000."""
    return F.replace(s, F.lit("\x00"), F.lit(""))


def text_digest(s: Column) -> Column:
    """16-byte MD5 of the UTF-8 text: a narrow, exact-enough grouping key."""
    return F.unhex(F.md5(s))


def tokens(s: Column) -> Column:
    """Lower-cased text split on white-space runs, empty pieces dropped.

    Punctuation stays part of the tokens; order and repeats are kept.
    """
    return F.array_remove(F.split(F.lower(s), WHITESPACE_RUN), "")


def token_set(s: Column) -> Column:
    """The distinct tokens of ``s``, sorted, so equal sets compare equal."""
    return F.array_sort(F.array_distinct(tokens(s)))


def has_tokens(s: Column) -> Column:
    return F.regexp_like(s, F.lit(r"[^ \t\n\x0B\f\r]"))
