"""Splitting text as a word-level BPE tokenizer file does, with fast common cases.

The tokenizer drops white space, so a text is the sequence of its pieces
between white space and each distinct piece needs splitting only once. Pieces
of plain Latin letters are split here; all others by the tokenizer's own
normaliser and pre-tokenizer.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

from tokenizers import Tokenizer

# Python's str.split() also cuts at these four, which are no white space to the tokenizer.
_SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")

# Letters up to U+024F without the dotted capital I, whose lower case is two characters.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-įı-ɏ"
_LATIN = re.compile(f"[!-~{_LETTERS}]+")
_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")


_UNUSUAL = re.compile("[İɐ-\U0010ffff]|<\\|")


def lowered(text: str) -> str:
    """``text`` in lower case, as the tokenizer will make it, so that fewer pieces differ.

    Texts with special tokens, or with letters whose lower case depends on what
    stands around them, are left to the tokenizer's own rules.
    """
    return text if _UNUSUAL.search(text) else text.lower()


def text_pieces(text: str) -> list[str]:
    """The runs of anything but white space in ``text``."""
    if _SEPARATOR_CONTROLS.search(text):
        return [p for p in _WHITE_SPACE.split(text) if p]
    return text.split()


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    kept = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(rest)}


def tokenizer_file(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class PieceSplitter:
    """Splits pieces into the words that BPE works on, in byte letters."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = tokenizer_file(path)["added_tokens"]
        self.special = {t["content"]: t["id"] for t in added}
        self._special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self._letters = byte_letters()
        self._words_can_be_special = any(token.isalpha() for token in self.special)

    def parts(self, piece: str) -> list[str | int]:
        """Words as strings of byte letters, and special tokens as their ids, in order."""
        if piece.isascii() and piece.isalpha() and not self._words_can_be_special:
            return [piece.lower()]
        out: list[str | int] = []
        end = 0
        for match in self._special.finditer(piece):
            out += self._words(piece[end : match.start()])
            out.append(self.special[match[0]])
            end = match.end()
        return out + self._words(piece[end:])

    def _words(self, piece: str) -> list[str]:
        if not piece:
            return []
        if _LATIN.fullmatch(piece):
            words = _WORDS.findall(piece.lower())
            if piece.isascii():
                return words
            return [w.encode().decode("latin-1").translate(self._letters) for w in words]
        text = self.tokenizer.normalizer.normalize_str(piece)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]


@lru_cache(maxsize=2)
def piece_splitter(path: str) -> PieceSplitter:
    return PieceSplitter(path)
