"""Packing tokenised documents into fixed-length training sequences.

How pieces combine depends only on how many there are of each length, a table
no longer than a sequence. The plan is made on that table: an index of sums of
one, two and three lengths names combinations that fill a sequence's gap
exactly, as many times as pieces last; what no exact combination takes is
placed by best fit. Every piece then finds its place from its length and its
rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.pieces import lowered, piece_splitter, text_pieces
from threadmill.llm.texts import written

CAPACITY = 2048
KNOWN_PIECES = 1 << 18
END_ID = np.uint32(0).tobytes()
PIECE_FIELDS = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, earlier bigint"


class TokenIds:
    """The ids of whole texts as little-endian 32-bit numbers, by one tokenizer file."""

    def __init__(self, path: str):
        self._splitter = piece_splitter(path)
        self._pieces: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._id_bytes = [i.to_bytes(4, "little") for i in range(max(self._splitter.tokenizer.get_vocab().values()) + 1)]

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            if len(self._words) > KNOWN_PIECES:
                self._words.clear()
            tokens = self._splitter.tokenizer.model.tokenize(word)
            ids = self._words[word] = b"".join([self._id_bytes[t.id] for t in tokens])
        return ids

    def _piece(self, piece: str) -> bytes:
        parts = self._splitter.parts(piece)
        return b"".join([self._id_bytes[part] if isinstance(part, int) else self._word(part) for part in parts])

    def encode(self, text: str | None) -> bytes:
        pieces = text_pieces(lowered(text or ""))
        if len(self._pieces) > KNOWN_PIECES:  # frequent pieces come back from the older half
            self._older, self._pieces = self._pieces, {}
        known = self._pieces
        for piece in set(pieces).difference(known):
            known[piece] = self._older.get(piece) or self._piece(piece)
        return b"".join(map(known.__getitem__, pieces))


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's ids and a closing 0, cut into pieces of at most ``capacity`` ids.

    ``earlier`` counts the pieces of the same length before this one in ``part``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = token_ids(tokenizer_path), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + END_ID
                for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[first : first + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, first // 4, length, zlib.crc32(part), seen[length]))
                    seen[length] += 1
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [field.split()[0] for field in PIECE_FIELDS.split(", ")]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
    return docs.select("doc_id", "text").mapInArrow(run, PIECE_FIELDS).withColumn("part", F.spark_partition_id())


class Slot(NamedTuple):
    """Consecutive ranks of one length placed at one offset of consecutive sequences."""

    length: int
    rank: int
    sequence: int
    offset: int


class _Stock:
    """How many pieces of each length are left; pairs and triples are looked up by length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count

    def _single(self, gap: int) -> tuple[int, ...] | None:
        return (gap,) if gap > 0 and self.left[gap] else None

    def _pair(self, gap: int) -> tuple[int, ...] | None:
        """The pair of lengths with sum ``gap`` whose longer part is longest."""
        longer = np.flatnonzero(self.left[(gap + 1) // 2 : gap]) + (gap + 1) // 2
        fits = longer[self.left[gap - longer] > (2 * longer == gap)]  # two equal parts need two pieces
        return (int(fits[-1]), gap - int(fits[-1])) if len(fits) else None

    def _triple(self, gap: int) -> tuple[int, ...] | None:
        for longest in np.flatnonzero(self.left[-(-gap // 3) : gap - 1])[::-1] + -(-gap // 3):
            self.left[longest] -= 1
            rest = self._pair(gap - int(longest))
            self.left[longest] += 1
            if rest:
                return (int(longest), *rest)
        return None

    def exact(self, length: int, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths that fill ``gap`` and are in stock beside ``length``."""
        self.left[length] -= 1
        found = self._single(gap) or self._pair(gap) or self._triple(gap)
        self.left[length] += 1
        return found

    def times(self, lengths: tuple[int, ...]) -> int:
        return min(int(self.left[x]) // n for x, n in Counter(lengths).items())

    def best_fit(self, length: int, gap: int) -> tuple[int, ...]:
        """The longest pieces in stock that still fit, one after another."""
        taken = Counter([length])
        found = []
        while gap > 0:
            fits = [x for x in np.flatnonzero(self.left[: gap + 1])[::-1] if self.left[x] > taken[int(x)]][:1]
            if not fits:
                break
            found.append(int(fits[0]))
            taken[found[-1]] += 1
            gap -= found[-1]
        return tuple(found)


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Slot]:
    """Slots for ``counts`` pieces of each length, in as few sequences as found."""
    stock = _Stock(counts, capacity)
    used: Counter = Counter()
    slots: list[Slot] = []
    sequence = 0
    for length in range(capacity, 0, -1):
        while stock.left[length]:
            gap = capacity - length
            others = () if not gap else stock.exact(length, gap) or stock.best_fit(length, gap)
            combination = (length, *others)
            times = stock.times(combination)
            offset = 0
            for part in combination:
                slots.append(Slot(part, used[part], sequence, offset))
                used[part] += times
                stock.left[part] -= times
                offset += part
            sequence += times
    return slots


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Only documents longer than a sequence are cut. Null
    and empty texts are one closing id; repeated rows are packed as often as
    they occur; other columns are ignored; an empty table gives no rows.
    """
    pieces = written(token_pieces(docs, tokenizer_path, capacity), "token-pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per length up to the capacity reaches the driver.
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = sorted(packing_plan(counts, capacity))
    keys = np.array([(s.length << 48) + s.rank for s in slots], np.int64)
    places = np.array([(s.rank, s.sequence, s.offset) for s in slots], np.int64).reshape(-1, 3)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["part", "length"]).withColumn("rank", F.col("first") + F.col("earlier"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            found = places[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            columns = [*batch.columns[:-1], pa.array(found[:, 1] + rank - found[:, 0]), pa.array(found[:, 2])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = PIECE_FIELDS.removesuffix(", earlier bigint")
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, fields + ", sequence_id bigint, offset bigint"
    )
