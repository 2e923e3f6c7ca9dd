"""Word shingles of whole texts as 64-bit hashes, computed with numpy.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A
text's set holds its distinct five-word shingles; a shorter text has its whole
word sequence as one, and a text without words has none.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = _U64(0xD1B54A32D192ED03)
_MAX_BLOCK = 1 << 20  # bytes hashed at once

_BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for factor in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data`` and the offset of its first byte."""
    codes = np.frombuffer(data, np.uint8)
    gap = _SEPARATORS[codes]
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * power[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), starts


def _sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words."""
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = total * _STEP + words[k : k + count]
    return mixed(total)


def shingle_sets(texts: list[str | None], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    Texts are hashed together in blocks of a megabyte; a longer text is a
    block of its own. A null or blank text has an empty set.
    """
    out: list[np.ndarray] = []
    block: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if block and size + len(data) > _MAX_BLOCK:
            out += _block_sets(block, width)
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    return out + (_block_sets(block, width) if block else [])


def _block_sets(block: list[bytes], width: int) -> list[np.ndarray]:
    words, starts = word_hashes(b"\n".join(block))
    bounds = np.cumsum([0] + [len(b) + 1 for b in block])
    cuts = np.searchsorted(starts, bounds)
    runs = _sequence_hashes(words, width) if len(words) >= width else words[:0]
    sets = []
    for first, last in zip(cuts[:-1], cuts[1:]):
        count = last - first
        if count >= width:
            sets.append(np.unique(runs[first : last - width + 1]))
        elif count:
            sets.append(_sequence_hashes(words[first:last], count))
        else:
            sets.append(words[:0])
    return sets
