"""Token counts from a BPE vocabulary compiled to a finite-state transducer.

A state is all that the rest of a word can depend on: for every place before
the current letter from which a vocabulary entry may still be growing, the last
token up to that place and how many tokens fewer it stood at. Each transition
carries the change in the number of tokens, so running a word through the
transducer adds up its token count without building any token. States are
compiled as texts need them and shared by all words.

A long text is read in chunks. Each gives the count of its closed pieces and the
open piece at either edge; neighbours are joined one after another, from left to
right. A piece that no white space cuts is put together again before it is
counted, however many chunks it spans.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.pieces import lowered, piece_splitter, text_pieces, tokenizer_file
from threadmill.llm.texts import map_texts

CHUNK_CHARS = 1 << 16
KNOWN_PIECES = 1 << 18  # counts a worker remembers before it drops the older ones
KNOWN_STATES = 1 << 17

END = "</w>"


class BytePairRules:
    """The merges of a vocabulary and which tokens may stand side by side."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable):
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges)
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.vocabulary = vocabulary
        self._beside: dict[tuple, bool] = {}

    def split(self, letters: list[str]) -> list[str]:
        """Merge ``letters`` by rank, leftmost first, until no merge applies."""
        tokens = list(letters)
        while len(tokens) > 1:
            ranked = [self.ranks.get(pair, len(self.ranks)) for pair in zip(tokens, tokens[1:])]
            best = min(ranked)
            if best == len(self.ranks):
                break
            merged, i = [], 0
            while i < len(tokens):
                if i < len(ranked) and ranked[i] == best:
                    merged.append(tokens[i] + tokens[i + 1])
                    i += 2
                else:
                    merged.append(tokens[i])
                    i += 1
            tokens = merged
        return tokens

    def beside(self, left: str | None, right: str) -> bool:
        """Whether ``right`` follows ``left`` (or starts a word) when their letters are split."""
        key = (left, right)
        if key not in self._beside:
            if len(self._beside) > KNOWN_PIECES:
                self._beside.clear()
            body = right.removesuffix(END) if len(right) > len(END) else right
            letters = list(body)
            if body != right:
                letters[-1] += END
            expected = [right] if left is None else [left, right]
            self._beside[key] = self.split([*(left or ""), *letters]) == expected
        return self._beside[key]


class TokenTransducer:
    """Counts a word's tokens by walking a deterministic, lazily compiled automaton."""

    def __init__(self, rules: BytePairRules):
        self._rules = rules
        self._children: list[dict[str, int]] = [{}]
        self._tokens: dict[int, str] = {}
        self._last: dict[tuple[int, str], str] = {}  # tokens that end a word: node before, last letter
        for token in rules.vocabulary:
            closing = token.endswith(END) and len(token) > len(END)
            node = 0
            for letter in token[: -len(END) - 1] if closing else token:
                node = self._children[node].setdefault(letter, len(self._children))
                if node == len(self._children):
                    self._children.append({})
            if closing:
                self._last[node, token[-len(END) - 1]] = token
            else:
                self._tokens[node] = token
        self._forget()

    def _forget(self) -> None:
        self._states: dict[tuple, int] = {}
        self._places: list[tuple] = []
        self._arcs: list[dict[str, tuple[int, int]]] = []
        self._exits: list[dict[str, int]] = []
        self._start = self._state(((0, None, 0),))

    def _state(self, places: tuple) -> int:
        """The number of the state for places ``(trie node, last token before, tokens fewer)``."""
        if places not in self._states:
            self._states[places] = len(self._places)
            self._places.append(places)
            self._arcs.append({})
            self._exits.append({})
        return self._states[places]

    def _step(self, state: int, letter: str) -> tuple[int, int]:
        """Compile the transition on a letter inside a word: next state and change in count."""
        grown = [
            (self._children[node][letter], token, fewer)
            for node, token, fewer in self._places[state]
            if letter in self._children[node]
        ]
        for node, token, fewer in grown:  # the earliest place that fits holds the longest token
            last = self._tokens.get(node)
            if last is not None and self._rules.beside(token, last):
                change = fewer + 1
                break
        else:
            raise ValueError(f"the vocabulary has no token for {letter!r}")
        kept = [(n, t, f - change) for n, t, f in grown if self._children[n] or self._closes(n)]
        arc = self._state((*kept, (0, last, 0))), change
        self._arcs[state][letter] = arc
        return arc

    @lru_cache(maxsize=None)
    def _closing_nodes(self) -> frozenset[int]:
        return frozenset(node for node, _ in self._last)

    def _closes(self, node: int) -> bool:
        return node in self._closing_nodes()

    def _exit(self, state: int, letter: str) -> int:
        """Compile the change in count on a word's last letter."""
        for node, token, fewer in self._places[state]:
            last = self._last.get((node, letter))
            if last is not None and self._rules.beside(token, last):
                self._exits[state][letter] = fewer + 1
                return fewer + 1
        raise ValueError(f"the vocabulary has no closing token for {letter!r}")

    def count(self, word: str) -> int:
        """The number of tokens of ``word``, given in byte letters."""
        if len(self._places) > KNOWN_STATES:
            self._forget()
        state, total = self._start, 0
        for letter in word[:-1]:
            arc = self._arcs[state].get(letter) or self._step(state, letter)
            state = arc[0]
            total += arc[1]
        change = self._exits[state].get(word[-1])
        return total + (self._exit(state, word[-1]) if change is None else change)


class ChunkMap(NamedTuple):
    """What a chunk does: open pieces at its edges and the tokens between them.

    ``tokens`` is None while the chunk holds no white space, so that ``head``
    is all of it.
    """

    head: str
    tokens: int | None
    tail: str


class TokenCounter:
    """Counts the tokens of whole texts with one tokenizer file."""

    def __init__(self, path: str):
        self._splitter = piece_splitter(path)
        model = tokenizer_file(path)["model"]
        self._transducer = TokenTransducer(BytePairRules(model["vocab"], model["merges"]))
        self._known: dict[str, int] = {}
        self._older: dict[str, int] = {}
        self._words: dict[str, int] = {}

    def _piece(self, piece: str) -> int:
        return sum(1 if isinstance(part, int) else self._word(part) for part in self._splitter.parts(piece))

    def _word(self, word: str) -> int:
        count = self._words.get(word)
        if count is None:
            if len(self._words) > KNOWN_PIECES:
                self._words.clear()
            count = self._words[word] = self._transducer.count(word)
        return count

    def _sum(self, pieces: list[str]) -> int:
        if len(self._known) > KNOWN_PIECES:  # frequent pieces come back from the older half
            self._older, self._known = self._known, {}
        known = self._known
        for piece in set(pieces).difference(known):
            count = self._older.get(piece)
            known[piece] = self._piece(piece) if count is None else count
        return sum(map(known.__getitem__, pieces))

    def chunk_map(self, chunk: str) -> ChunkMap:
        pieces = text_pieces(chunk)
        open_left = bool(pieces) and chunk.startswith(pieces[0])
        open_right = bool(pieces) and chunk.endswith(pieces[-1])
        if open_left and len(pieces) == 1 and len(pieces[0]) == len(chunk):
            return ChunkMap(chunk, None, "")
        head = pieces.pop(0) if open_left else ""
        tail = pieces.pop() if open_right and pieces else ""
        return ChunkMap(head, self._sum(pieces), tail)

    def composed(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks as one."""
        if left.tokens is None:
            return right._replace(head=left.head + right.head)
        if right.tokens is None:
            return left._replace(tail=left.tail + right.head)
        joint = left.tail + right.head
        between = self._piece(joint) if joint else 0
        return ChunkMap(left.head, left.tokens + between + right.tokens, right.tail)

    def count(self, text: str | None) -> int:
        """The number of tokens of the whole text; 0 for null."""
        text = lowered(text or "")  # before it is cut, as a special token may lie across a cut
        if len(text) <= CHUNK_CHARS:
            return self._sum(text_pieces(text))
        chunks = (text[i : i + CHUNK_CHARS] for i in range(0, len(text), CHUNK_CHARS))
        whole = reduce(self.composed, map(self.chunk_map, chunks))
        return (whole.tokens or 0) + sum(self._piece(p) for p in (whole.head, whole.tail) if p)


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every whole text.

    Counts are those of the tokenizer file without added begin or end tokens;
    special tokens spelled out in a text count as one each. Null and empty
    texts have no bytes and no tokens. ``tokenizer_path`` must be readable on
    every worker. An empty table gives no rows.
    """

    def work(texts: list[str | None]) -> list:
        counter = token_counter(tokenizer_path)
        return [[len((t or "").encode("utf-8", "surrogatepass")) for t in texts], [counter.count(t) for t in texts]]

    counted = map_texts(docs, "text", ["doc_id"], "n_bytes bigint, n_tokens bigint", work)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
