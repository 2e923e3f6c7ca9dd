"""Language identification by cross-parsing with suffix automata.

For each language, labelled text is indexed in a suffix automaton. A document
is parsed from left to right into the longest phrases that occur in that text;
the language that needs the fewest phrases for the document's length wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from threadmill.llm.texts import labelled_sample, map_texts

UNKNOWN = "und"
SYMBOLS = 64  # 0 is a gap, then common letters, 16 digits that spell all other letters, and 63 pads
PAD = SYMBOLS - 1
DIGITS = PAD - 16
SPELLED = 5  # digits of a letter's code point
RESTART = np.int32(1 << 30)
LANE = 512  # letters parsed side by side; a longer text takes several lanes
SHARPNESS = 0.02  # difference in phrases per letter that counts as clear


class LanguageModel:
    """Labelled text per language, all of about the same length."""

    def __init__(self, texts: dict[str, str]):
        self.texts = dict(sorted(texts.items()))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and confidence of every whole text."""
        languages = list(self.texts)
        if not languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        symbols, tables = _compiled(tuple(self.texts.values()))
        coded = [_letters(t, symbols) for t in texts]
        phrases = _phrases(coded, tables)
        rates = phrases / np.maximum(1, [len(c) for c in coded])[:, None]
        lead = np.exp((rates.min(1, keepdims=True) - rates) / SHARPNESS)
        best = rates.argmin(1)
        shares = lead.max(1) / lead.sum(1)
        named = [c.any() for c in coded]
        return (
            [languages[b] if known else UNKNOWN for b, known in zip(best, named)],
            [float(s) if known else 0.0 for s, known in zip(shares, named)],
        )


@lru_cache(maxsize=1)
def _alphabetic() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letters(text: str | None, symbols: np.ndarray) -> np.ndarray:
    """``text`` as symbol numbers in lower case, each run of other characters as one gap.

    A letter that is not among the common ones takes several symbols, so that no
    script is lost, however many letters it has.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    values = symbols[codes]
    codes, values = (x[(values > 0) | (np.append(True, values[:-1] > 0))] for x in (codes, values)) if len(values) else (codes, values)
    rare = values == DIGITS
    if not rare.any():
        return values
    sizes = np.where(rare, SPELLED, 1)
    first = np.cumsum(sizes) - sizes
    out = np.repeat(values, sizes)
    for digit in range(SPELLED):
        out[first[rare] + digit] = DIGITS + (codes[rare] >> np.uint32(4 * (SPELLED - 1 - digit)) & np.uint32(15))
    return out


@lru_cache(maxsize=2)
def _compiled(texts: tuple[str, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The alphabet of all languages and one dense automaton per language."""
    found, counts = np.unique(np.array([c for t in texts for c in t.lower() if c.isalpha()] or ["a"]), return_counts=True)
    usual = found[np.argsort(-counts, kind="stable")][: DIGITS - 1]
    symbols = np.where(_alphabetic(), DIGITS, 0).astype(np.uint8)
    for number, letter in enumerate(usual, 1):
        symbols[ord(letter)] = number
    return symbols, [_automaton(_letters(t, symbols).tolist()) for t in texts]


def _automaton(symbols: list[int]) -> np.ndarray:
    """Suffix automaton as a table ``state * SYMBOLS + symbol`` to the next state's row.

    Where the automaton has no way on, the entry restarts from the root with
    that symbol and carries the ``RESTART`` bit: a new phrase begins.
    """
    arcs: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(arcs)
        arcs.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in arcs[at]:
            arcs[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = arcs[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(arcs)
                arcs.append(dict(arcs[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and arcs[at].get(symbol) == target:
                    arcs[at][symbol] = copy
                    at = link[at]
        last = new
    root = np.zeros(SYMBOLS, np.int32)
    for symbol, target in arcs[0].items():
        root[symbol] = target * SYMBOLS
    table = np.tile(root | RESTART, (len(arcs), 1))
    for state, row in enumerate(arcs):
        table[state, list(row)] = np.fromiter(row.values(), np.int32, len(row)) * SYMBOLS
    table[:, PAD] = np.arange(len(arcs)) * SYMBOLS
    return table.ravel()


def _phrases(coded: list[np.ndarray], tables: list[np.ndarray]) -> np.ndarray:
    """Phrases that each text takes in each language, all lanes stepping together."""
    lanes = [-(-len(c) // LANE) for c in coded]
    grid = np.full((sum(lanes), LANE), PAD, np.uint8)
    owner = np.repeat(np.arange(len(coded)), lanes)
    row = 0
    for codes, count in zip(coded, lanes):
        grid[row : row + count].reshape(-1)[: len(codes)] = codes
        row += count
    filled = (grid != PAD).sum(1)
    order = np.argsort(-filled, kind="stable")
    steps = np.ascontiguousarray(grid[order].T)
    active = np.searchsorted(-filled[order], -np.arange(LANE), side="left")
    result = np.zeros((len(coded), len(tables)))
    for language, table in enumerate(tables):
        place = np.zeros(len(grid), np.int32)
        count = np.ones(len(grid), np.int32)
        for step, lanes_left in zip(steps, active):
            if not lanes_left:
                break
            after = table[place[:lanes_left] + step[:lanes_left]]
            count[:lanes_left] += after >> 30
            place[:lanes_left] = after & (RESTART - 1)
        result[:, language] = np.bincount(owner[order], count, len(coded))
    return result


def fit_language(docs: DataFrame, letters: int = 40_000, rows: int = 500) -> LanguageModel:
    """Index whole texts of up to ``letters`` characters per language, from at most ``rows`` training texts each.

    Languages are the non-null values of ``lang`` in the training folds. Texts are taken in
    random order while they fit; a language with none that fits is known by its shortest.
    """
    texts: dict[str, list[str]] = {}
    for text, language in labelled_sample(docs, docs.select("doc_id", "lang"), "lang", rows):
        texts.setdefault(language, []).append(text)
    return LanguageModel({language: sampled_text(found, letters) for language, found in texts.items()})


def sampled_text(texts: list[str], letters: int) -> str:
    """Whole texts in random order, joined while they fit into ``letters`` characters."""
    taken, size = [], 0
    for i in np.random.default_rng(3).permutation(len(texts)):
        if size + len(texts[i]) < letters:
            taken.append(texts[i])
            size += len(texts[i]) + 1
    return " ".join(taken or [min(texts, key=len)])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every whole text.

    Null texts and texts without a letter are ``und`` with score 0. Repeated
    rows keep their own rows; other columns, ``lang`` too, are ignored.
    """
    return map_texts(docs, "text", ["doc_id"], "lang_pred string, score double", lambda texts: list(model.predict(texts)))
