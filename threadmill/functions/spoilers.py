"""Spoiler markup: the span grammar, the flag and span extraction.

A span is one of

* ``>!hidden!<`` on one line,
* ``[hidden](/spoiler)`` or ``[hidden](#spoiler)``,
* ``[topic](/s hidden)`` with the markers ``/s``, ``#s``, ``/spoiler`` or
  ``#spoiler``, the hidden text optionally in double quotes.

Matches are found left to right without overlap, alternatives tried in order.
The pattern relies on Java regex semantics: ``.`` stops at line terminators and
``\\s`` is space, tab, line feed, vertical tab, form feed or carriage return.
Ordinary links, ``(a)[b]``, a bare ``/s``, an unclosed ``>!`` and a ``>!`` span
broken by a line break are not spans, and marker case matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The span pattern. Group 1: inline hidden text; group 2: link-form hidden text;
# group 3: topic; group 4: quoted hidden text; group 5: unquoted hidden text.
SPAN_PATTERN = (
    r'>!(.+?)!<|\[([^\[\]]*)\]\([/#]spoiler\)|\[([^\[\]]*)\]\([/#](?:spoiler|s)\s+(?:"([^"]*)"|([^)]*))\)'
)


def has_spoiler(text: Column) -> Column:
    """True when ``text`` contains at least one span."""
    return F.coalesce(text.rlike(SPAN_PATTERN), F.lit(False))


def spans(text: Column) -> Column:
    """Array of ``struct(text, topic)`` for every span of ``text``, in text order.

    ``regexp_extract_all`` returns one entry per match for each group, with an
    empty string for a group that took no part, so the five arrays line up.
    """
    pattern = F.lit(SPAN_PATTERN)
    groups = [F.regexp_extract_all(text, pattern, F.lit(i)) for i in range(1, 6)]
    zipped = F.arrays_zip(*[g.alias(f"g{i}") for i, g in enumerate(groups, start=1)])
    return F.transform(
        zipped,
        lambda m: F.struct(
            F.concat(m["g1"], m["g2"], m["g4"], m["g5"]).alias("text"),
            F.when(m["g3"] != "", m["g3"]).alias("topic"),
        ),
    )
