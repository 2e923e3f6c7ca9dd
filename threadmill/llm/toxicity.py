"""Toxicity from a learned lexicon, matched with misspellings and in context.

The lexicon (words and word stems that mark toxic texts) is a trie. A
Levenshtein automaton of one edit runs through it: the pair is compiled, state
by state as words need it, into one deterministic automaton. A window of text
around every hit tells quotation from abuse, and a document's weighted hits
become one probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from threadmill.llm.texts import labelled_sample, map_texts

WORD = re.compile(r"\w(?:[\w@$*]*\w)?")
# Words that report somebody's speech rather than address a person.
REPORTING = re.compile(r"\b(?:said|says|quote|quoted|called|wrote|word|term|phrase|means|definition)\b")
OPENING, CLOSING = "\"'«“„‘‹", "\"'»”“’›"
WINDOW = 48  # characters looked at on each side of a hit
FUZZY_SHARE = 0.7
QUOTED_SHARE = 0.15
STEM_LENGTH, STEM_LIMIT = 4, 12
STEM_FORMS = 5  # different words that must continue a stem
SURPRISE = 10.0  # log-likelihood ratio an entry needs
KNOWN_WORDS = 1 << 18  # words a worker remembers before it starts afresh


class LexiconMatcher:
    """Finds the lexicon entry within one edit of a word.

    Entries ending in ``*`` are stems, which match every longer word. An edit
    inserts, drops or replaces any letter, or swaps two neighbours. ``usual``
    may hold beginnings of words, also ending in ``*``, that are no misspelt stems.
    """

    def __init__(self, lexicon: dict[str, float], usual: frozenset[str] = frozenset()):
        self._usual = usual
        self._children: list[dict[str, int]] = [{}]
        self._weights: dict[int, float] = {}
        self._stems: set[int] = set()
        for entry, weight in lexicon.items():
            node = 0
            for letter in entry.removesuffix("*"):
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                node = self._children[node][letter]
            self._weights[node] = max(weight, self._weights.get(node, 0.0))
            if entry.endswith("*"):
                self._stems.add(node)
        self._forget()

    def _forget(self) -> None:
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._arcs: list[dict[str, int]] = []
        self._found: list[tuple[float, float, float]] = []  # best weight: word ends here, stem, misspelt stem
        self._start = self._state({(0, 0)})

    def _state(self, places: set) -> int:
        """The number of the automaton state for trie places ``(node, edits or awaited letter)``."""
        places |= {(child, 1) for node, edits in places if edits == 0 for child in self._children[node].values()}
        key = frozenset(places)
        if key not in self._states:
            self._states[key] = len(self._sets)
            self._sets.append(key)
            self._arcs.append({})
            ended = stemmed = misspelt = 0.0
            for node, edits in key:
                if node in self._weights and edits in (0, 1):
                    weight = self._weights[node] * (FUZZY_SHARE if edits else 1)
                    ended = max(ended, weight)
                    if node in self._stems and edits:
                        misspelt = max(misspelt, weight)
                    elif node in self._stems:
                        stemmed = max(stemmed, weight)
            self._found.append((ended, stemmed, misspelt))
        return self._states[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self._sets[state]:
            children = self._children[node]
            if isinstance(edits, str):  # the second of two swapped letters
                if edits == letter:
                    after.add((node, 1))
                continue
            if letter in children:
                after.add((children[letter], edits))
            if edits == 0:
                after.add((node, 1))
                for other, child in children.items():
                    after.add((child, 1))
                    if letter in self._children[child]:
                        after.add((self._children[child][letter], other))
        self._arcs[state][letter] = target = self._state(after)
        return target

    def _walk(self, word: str) -> Iterator[tuple[float, float, float]]:
        """What is found after each letter of ``word``, as long as an entry may still match."""
        if len(self._sets) > KNOWN_WORDS:
            self._forget()
        state = self._start
        for letter in word:
            target = self._arcs[state].get(letter)
            state = self._step(state, letter) if target is None else target
            if not self._sets[state]:
                return
            yield self._found[state]

    def weight(self, word: str) -> float:
        """The weight of the best entry that matches ``word``, 0 if none does."""
        best = 0.0
        for size, (ended, stemmed, misspelt) in enumerate(self._walk(word), 1):
            best = max(best, stemmed, ended if size == len(word) else 0.0)
            if misspelt > best and word[:size] + "*" not in self._usual:
                best = misspelt
        return best

    def misspelt_stems(self, word: str) -> set[str]:
        """The beginnings of ``word`` that are one edit from a stem, each with a ``*``."""
        return {word[:size] + "*" for size, found in enumerate(self._walk(word), 1) if found[2]}


class ToxicityModel:
    """A lexicon of weights and the curve from a document's evidence to a probability."""

    def __init__(
        self, lexicon: dict[str, float], slope: float = 1.0, offset: float = -4.0, usual: frozenset[str] = frozenset()
    ):
        # usual: words, and beginnings of words, close to an entry that clean texts use, so they are no misspellings
        self.lexicon, self.slope, self.offset, self.usual = lexicon, slope, offset, usual
        self._reset()

    def _reset(self) -> None:
        self._matcher = LexiconMatcher(self.lexicon, self.usual)
        self._clean: set[str] = set(self.usual)
        self._toxic: dict[str, float] = {}

    def __getstate__(self) -> tuple:
        return self.lexicon, self.slope, self.offset, self.usual

    def __setstate__(self, state: tuple) -> None:
        self.lexicon, self.slope, self.offset, self.usual = state
        self._reset()

    def hits(self, text: str | None) -> list[tuple[str, float, bool]]:
        """``(word, weight, quoted)`` for every toxic word of the whole text, in order."""
        lowered = (text or "").lower()
        words = set(WORD.findall(lowered))
        for word in words - self._clean - self._toxic.keys():
            weight = self._matcher.weight(word)
            if weight:
                self._toxic[word] = weight
            else:
                self._clean.add(word)
        found = not words.isdisjoint(self._toxic)
        result = []
        if found:
            for match in WORD.finditer(lowered):
                weight = self._toxic.get(match[0])
                if weight:
                    result.append((match[0], weight, _quoted(lowered, match.start(), match.end())))
        if len(self._clean) > KNOWN_WORDS:
            self._clean = set(self.usual)
        return result

    def evidence(self, text: str | None) -> float:
        return math.log1p(sum(w * (QUOTED_SHARE if quoted else 1) for _, w, quoted in self.hits(text)))

    def score(self, text: str | None) -> float:
        """The probability that the whole text is toxic."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.evidence(text) + self.offset))))


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether the word stands in quotation marks or next to a word of reporting."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    opened = max(before.rfind(mark) for mark in OPENING)
    if opened >= 0 and (opened == 0 or not before[opened - 1].isalnum()):
        if any(mark in after for mark in CLOSING):
            return True
    return REPORTING.search(before) is not None


def _words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def _varied(sample: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """The sample with one text for all near copies, which share their longest words."""
    kept = {}
    for text, label in sample:
        longest = sorted(_words(text), key=lambda w: (-len(w), w))[:3]
        kept.setdefault((label, *longest), (text, label))
    return list(kept.values())


def learn_lexicon(sample: list[tuple[str, int]]) -> dict[str, float]:
    """Words and stems that occur in toxic texts far more often than chance allows."""
    texts = _varied(sample)
    forms = defaultdict(set)
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for label in (1, 0):
        for words in (_words(text) for text, y in texts if y == label):
            entries = set()
            for word in words:
                for size in range(STEM_LENGTH, min(len(word), STEM_LIMIT)):
                    stem = word[:size] + "*"
                    if label or stem in forms:
                        entries.add(stem)
                        if label:
                            forms[stem].add(word)
            counts[label].update(entries | (words if label else words & counts[1].keys()))
    toxic = sum(label for _, label in texts)
    share = toxic / max(1, len(texts))
    lexicon: dict[str, float] = {}
    for entry, hits in counts[1].items():
        misses = counts[0][entry]
        rate = hits / (hits + misses)
        if len(entry) < 3 or rate <= 0.5 or share in (0, 1):
            continue
        if entry.endswith("*") and len(forms[entry]) < STEM_FORMS:
            continue
        surprise = hits * math.log(rate / share) + (misses and misses * math.log((1 - rate) / (1 - share)))
        if surprise >= SURPRISE:
            odds = (hits + 0.5) / (misses + 0.5) * (len(texts) - toxic + 1) / (toxic + 1)
            lexicon[entry] = min(8.0, math.log(odds))
    return {e: w for e, w in lexicon.items() if w > 0}


def train(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Learn the lexicon, then fit the curve by Newton steps of logistic regression."""
    lexicon = learn_lexicon(sample)
    model = ToxicityModel(lexicon)
    if not lexicon:
        return model
    near = {word for text, label in sample if not label for word, _, _ in model.hits(text)}
    matcher = LexiconMatcher(lexicon)
    near |= {stem for word in near for stem in matcher.misspelt_stems(word)}
    model = ToxicityModel(lexicon, usual=frozenset(near - lexicon.keys()))
    x = np.array([[model.evidence(text), 1.0] for text, _ in sample])
    y = np.array([label for _, label in sample], float)
    w = np.array([1.0, -2.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.05 * w
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.05 * np.eye(2), slope)
    model.slope, model.offset = float(w[0]), float(w[1])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic: int = 1500, clean: int = 4000) -> ToxicityModel:
    """Train on at most ``toxic`` and ``clean`` labelled texts from the training folds."""
    return train(labelled_sample(docs, labels, "toxic", {1: toxic, 0: clean}))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)``: the probability that each whole text is toxic.

    Null and empty texts are scored as texts without hits; repeated rows keep
    their own rows; other columns are ignored. An empty table gives no rows.
    """
    return map_texts(docs, "text", ["doc_id"], "score double", lambda texts: [[model.score(t) for t in texts]])
