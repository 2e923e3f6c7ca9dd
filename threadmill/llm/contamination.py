"""Benchmark passages in documents, found by pieces and checked by edit distance.

A test item may differ from its copy by a number of edits. Cut into one piece
more than that number, at least one piece must survive unchanged, so exact hits
of the pieces lead to every copy. Myers' bit-parallel algorithm then measures
the true distance around the hits. Short items allow no edits and must stand
between characters that are no part of a word.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.texts import map_texts

ERROR_SHARE = 0.05  # edits allowed per character of an item
SHORT_ITEM = 20  # shorter items must match exactly, as whole words
BLOCK_BYTES = 16 << 20  # items searched for in one pass over the documents


def plain(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join((text or "").lower().split())


class Item:
    """A test item prepared for approximate search."""

    def __init__(self, text: str, share: float = ERROR_SHARE):
        self.text = text
        self.errors = int(len(text) * share)
        self._masks: dict[str, int] = defaultdict(int)
        for i, letter in enumerate(text):
            self._masks[letter] |= 1 << i

    def pieces(self) -> list[tuple[int, str]]:
        """``errors + 1`` pieces of about equal length with their offsets."""
        count = self.errors + 1
        cuts = [len(self.text) * i // count for i in range(count + 1)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]

    def best_end(self, text: str) -> tuple[int, int]:
        """The smallest edit distance of the item to any part of ``text``, and where that part ends."""
        size = len(self.text)
        full, top = (1 << size) - 1, 1 << (size - 1)
        more, less, distance = full, 0, size
        best = (size, 0)
        for position, letter in enumerate(text, 1):
            match = self._masks.get(letter, 0)
            across = match | less
            down = (((match & more) + more) ^ more) | match
            rises = less | ~(down | more) & full
            falls = more & down
            if rises & top:
                distance += 1
            elif falls & top:
                distance -= 1
            rises, falls = rises << 1 & full, falls << 1 & full
            more = falls | ~(across | rises) & full
            less = rises & across
            best = min(best, (distance, position))
        return best


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no letter, digit or underscore touches ``text[start:end]``."""
    return not any(c.isalnum() or c == "_" for c in text[max(0, start - 1) : start] + text[end : end + 1])


@dataclass
class Match:
    """Where an item was found in a document's plain text."""

    item: int
    distance: int
    end: int


class ItemSearch:
    """Finds copies of a bounded set of items in whole texts."""

    def __init__(self, items: list[str], share: float = ERROR_SHARE):
        self._items = [Item(text, share) for text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, item in enumerate(self._items):
            if len(item.text) < SHORT_ITEM:
                item.errors = 0
            for offset, piece in item.pieces() if item.text else ():
                pieces[piece].append((number, offset))
        self._automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._automaton.add_word(piece, (len(piece), places))
        self._automaton.make_automaton()

    def find(self, text: str | None) -> list[Match]:
        """The first copy of every item that the text holds."""
        text = plain(text)
        found: dict[int, Match] = {}
        starts = defaultdict(set)
        if len(self._automaton):
            for end, (length, places) in self._automaton.iter(text):
                for number, offset in places:
                    start = end + 1 - length - offset
                    if len(self._items[number].text) >= SHORT_ITEM:
                        starts[number].add(start)
                    elif number not in found and _stands_alone(text, start, end + 1):
                        found[number] = Match(number, 0, end + 1)
        for number, diagonals in starts.items():
            match = self._verify(number, sorted(diagonals), text)
            if match:
                found[number] = match
        return list(found.values())

    def _verify(self, number: int, diagonals: list[int], text: str) -> Match | None:
        item = self._items[number]
        reach = len(item.text) + item.errors
        first = 0
        for i, diagonal in enumerate(diagonals):
            if i + 1 < len(diagonals) and diagonals[i + 1] - diagonal <= item.errors:
                continue  # one window serves neighbouring hits
            begin = max(0, diagonals[first] - item.errors)
            distance, end = item.best_end(text[begin : diagonal + reach])
            if distance <= item.errors:
                return Match(number, distance, begin + end)
            first = i + 1
        return None


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, share: float = ERROR_SHARE) -> DataFrame:
    """``(doc_id, item_id, distance, end)`` for every benchmark item found in a whole document.

    Case and white space are ignored; ``end`` counts characters of the text so
    simplified. Items under ``SHORT_ITEM`` characters are found anywhere in a
    text, but only unchanged and with no letter, digit or underscore next to
    them; longer ones may differ by ``share`` edits a character. Items are searched in blocks of bounded size, one pass over the
    documents per block. Null or blank items and documents match nothing; other
    columns are ignored.
    """
    items = benchmark.select("item_id", "text").where(F.trim("text") != "")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _search(docs, [plain(r["text"]) for r in rows], share)
        ids = docs.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {dict(items.dtypes)['item_id']}"
        )
        part = part.join(F.broadcast(ids), "item").select("doc_id", "item_id", "distance", "end")
        found = part if found is None else found.unionByName(part)
    return found


def _search(docs: DataFrame, items: list[str], share: float) -> DataFrame:
    def work(texts: list[str | None]) -> list:
        if not prepared:
            prepared.append(ItemSearch(items, share))
        return [[[vars(m) for m in prepared[0].find(text)] for text in texts]]

    prepared: list[ItemSearch] = []
    matches = map_texts(docs, "text", ["doc_id"], "found array<struct<item:int,distance:int,end:int>>", work)
    return matches.where(F.size("found") > 0).select("doc_id", F.inline("found"))
