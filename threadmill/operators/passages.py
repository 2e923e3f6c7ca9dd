"""Long passages that otherwise different comments share.

Tokens are hashed once, and every run of tokens gets its hash from sums over
them. Three steps narrow the work:

1. Of each text, only the smallest hash of every few short runs is compared.
   Any passage holds such a mark in both texts, so texts without a shared mark
   are done.
2. Of the others, all runs of the least length are compared. The shared ones
   cover the copied tokens.
3. A passage can be longest only where some of the texts that share its first
   run go on differently to the left. From there the runs of all lengths are
   compared, as far as shared runs follow each other.

Runs are counted per hash, so a passage in a million comments costs a row or so
for each comment and never a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import tokens
from threadmill.operators.key_filter import rows_with_keys
from threadmill.operators.skew import hot_keys, look_up
from threadmill.session import checkpointed, stored

MIN_TOKENS = 20
SENT_TEXTS = 1000  # texts whose runs a task sends on together,
SENT_ROWS = 1 << 16  # or fewer once their runs are this many

_U64 = np.uint64
# Odd factors, which have an inverse modulo 2**64; two of them make 128-bit hashes.
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class RunHashes:
    """Hashes of any runs of one text's tokens, equal for equal runs of any texts."""

    def __init__(self, words: np.ndarray):
        self.sums, self.inverse = [], []
        for factor in _FACTORS:
            powers, inverse = (np.full(len(words) + 1, f, _U64) for f in (factor, pow(factor, -1, 2**64)))
            powers[0] = inverse[0] = 1
            sums = np.zeros(len(words) + 1, _U64)
            np.cumsum(words.astype(_U64) * np.cumprod(powers)[:-1], out=sums[1:])
            self.sums.append(sums)
            self.inverse.append(np.cumprod(inverse))

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """One row of two numbers per run."""
        columns = [(s[start + length] - s[start]) * i[start] for s, i in zip(self.sums, self.inverse)]
        return np.stack([c ^ (c >> _U64(29)) for c in columns], 1) + np.asarray(length, _U64).reshape(-1, 1)


def marks(words: np.ndarray, min_tokens: int) -> np.ndarray:
    """The smallest of every few neighbouring hashes of short runs.

    Texts that share ``min_tokens`` tokens in a row share one of these.
    """
    width = max(1, min_tokens // 2)
    hashes = RunHashes(words)(np.arange(len(words) - width + 1), width)[:, 0]
    return np.unique(np.lib.stride_tricks.sliding_window_view(hashes, min_tokens - width + 1).min(1))


def longest_candidates(shared: np.ndarray, turns: np.ndarray, grams: np.ndarray, min_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs that may be a text's longest passage.

    ``shared`` marks the starts of shared runs of ``min_tokens`` tokens with the hashes
    ``grams``, ``turns`` those that other texts reach from different tokens. Runs that
    repeat an earlier one of the same text are left out, so repetitive texts stay cheap.
    """
    n = len(shared)
    ends = np.append(np.flatnonzero(~shared), n)
    reach = ends[np.searchsorted(ends, np.arange(n))]  # the next start that is not shared
    order = np.argsort(grams, kind="stable")
    earlier = np.full(n, -n - 1)
    again = np.flatnonzero(grams[order][1:] == grams[order][:-1]) + 1
    earlier[order[again]] = order[again - 1]
    # How many starts in a row repeat earlier ones at the same distance.
    distance = np.where(earlier >= 0, np.arange(n) - earlier, -np.arange(n) - 1)
    change = np.append(np.flatnonzero(distance[1:] != distance[:-1]), n - 1)
    repeated = np.where(earlier >= 0, change[np.searchsorted(change, np.arange(n))] - np.arange(n) + 1, 0)
    starts = np.flatnonzero(shared & turns)
    counts = np.maximum(0, reach[starts] - starts - repeated[starts])
    start = np.repeat(starts, counts)
    step = np.arange(len(start)) - np.repeat(np.cumsum(counts) - counts, counts)
    return start, min_tokens + repeated[start] + step


def _map_rows(rows: DataFrame, work: Callable[[dict], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                waiting.append(work(row))
                size += waiting[-1].num_rows
                if size > SENT_ROWS or len(waiting) == SENT_TEXTS:
                    yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                    waiting, size = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return rows.mapInArrow(run, schema)


def _repeat(value: int, n: int) -> pa.Array:
    return pa.array(np.full(n, value, np.int64))


def _binary(hashes: np.ndarray) -> pa.Array:
    values = pa.Array.from_buffers(pa.binary(16), len(hashes), [None, pa.py_buffer(hashes.tobytes())])
    return values.cast(pa.binary())


def _shared(rows: DataFrame, key: str, *more) -> DataFrame:
    """``rows`` whose ``key`` occurs under more than one id, with the aggregates ``more``."""
    groups = rows.groupBy(key).agg(F.min("id").alias("_lo"), F.max("id").alias("_hi"), *more)
    groups = groups.where("_lo != _hi").drop("_hi")
    found = look_up(rows, key, groups, hot_keys(rows, key, rows.count()))
    return found.where(F.col("_lo").isNotNull()).drop("_lo")


def copied_passages(comments: DataFrame, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """Comments that share at least ``min_tokens`` tokens in a row with a comment of another id.

    ``comments`` needs ``dump_file, line_no, id, created`` and ``text``. Returns, per such
    comment, how many of its tokens are ``copied``, the length of its ``longest`` passage
    and the number of the token where it (or the first of several) has its ``start``, and
    ``first_id``, the id of the earliest comment with that passage.
    """
    words = F.transform(tokens(F.col("text")), lambda t: F.xxhash64(t))
    texts = comments.select("dump_file", "line_no", "id", F.unix_micros("created").alias("created"), words.alias("words"))
    texts = texts.where(F.size("words") >= min_tokens).withColumn("row", F.monotonically_increasing_id())
    texts = stored(texts, "passage_texts")

    def mark(row: dict) -> pa.RecordBatch:
        found = marks(np.array(row["words"], np.int64), min_tokens).astype(np.int64)
        columns = [_repeat(row[c], len(found)) for c in ("row", "id")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(found)], ["row", "id", "mark"])

    marked = stored(_map_rows(texts.select("row", "id", "words"), mark, "row bigint, id bigint, mark bigint"), "passage_marks")
    likely = rows_with_keys(texts, "row", checkpointed(_shared(marked, "mark").select("row").distinct()))

    def grams(row: dict) -> pa.RecordBatch:
        text = np.array(row["words"], np.int64)
        starts = np.arange(len(text) - min_tokens + 1)
        # What comes before the first token differs from text to text.
        before = np.append(row["row"], text[: len(starts) - 1])
        columns = [_repeat(row["row"], len(starts)), _repeat(row["id"], len(starts)), pa.array(starts)]
        columns += [pa.array(before), _binary(RunHashes(text)(starts, min_tokens))]
        return pa.RecordBatch.from_arrays(columns, ["row", "id", "at", "before", "gram"])

    runs = _map_rows(likely.select("row", "id", "words"), grams, "row bigint, id bigint, at bigint, before bigint, gram binary")
    runs = stored(runs, "passage_runs")
    turns = (F.min("before") != F.max("before")).alias("turns")
    found = _shared(runs, "gram", turns).groupBy("row").agg(F.collect_list(F.struct("at", "turns")).alias("found"))

    def longer(row: dict) -> pa.RecordBatch:
        text = np.array(row["words"], np.int64)
        shared, turns = np.zeros((2, len(text) - min_tokens + 1), bool)
        at = np.array([f["at"] for f in row["found"]])
        shared[at], turns[at] = True, [f["turns"] for f in row["found"]]
        covered = np.zeros(len(text) + 1, np.int64)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + min_tokens, -1)
        hashes = RunHashes(text)
        start, length = longest_candidates(shared, turns, hashes(np.arange(len(shared)), min_tokens)[:, 0], min_tokens)
        columns = [_repeat(x, len(start)) for x in (row["row"], row["id"], row["created"], (covered.cumsum() > 0).sum())]
        columns += [pa.array(start), pa.array(length), _binary(hashes(start, length))]
        return pa.RecordBatch.from_arrays(columns, ["row", "id", "created", "copied", "start", "length", "passage"])

    schema = "row bigint, id bigint, created bigint, copied bigint, start bigint, length bigint, passage binary"
    passages = stored(_map_rows(texts.select("row", "id", "created", "words").join(found, "row"), longer, schema), "passages")
    first = F.min(F.struct("created", "id")).alias("first")
    best = F.struct(F.col("length"), -F.col("start"))
    longest = (
        _shared(passages, "passage", first)
        .groupBy("row")
        .agg(F.max_by(F.struct("copied", "length", "start", F.col("first.id").alias("first_id")), best).alias("best"))
    )
    return texts.join(longest, "row").select(
        "dump_file", "line_no", "id", F.col("best.copied").cast("int").alias("copied"),
        F.col("best.length").cast("int").alias("longest"), F.col("best.start").cast("int").alias("start"), "best.first_id",
    )
