"""How two tokenizers cut the same texts, and how common each pairing of their tokens is.

Both token sequences of a text cover the same bytes. Where two tokens overlap
they are linked, and where tokens of both end together the sequences fall into
groups. An inverted index keeps, for every linked pair of token ids, the
documents that hold it:

* documents are numbered within blocks, and a pair has one compressed bitmap per
  block, an array of numbers where few documents hold the pair, else one bit per
  document;
* further bitmaps, the multiplicity planes, hold the binary digits of how often
  beyond once a document links the pair.

A pair's count is the number of bits of all its bitmaps together. The postings
then carry the counts back to the documents, block by block, so that no pair,
however common, is gathered in one place.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.pieces import byte_letters
from threadmill.llm.texts import text_slices, written

BLOCK_BYTES = 8 << 20  # text of one block; a longer text is a block of its own
BLOCK_DOCS = 1 << 16  # documents of one block, so that their numbers take two bytes
BUCKETS = 32  # parts of the index, by the first tokenizer's id
RETURN_BYTES = 32 << 20  # postings of a bucket that return their scores in one task

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_DOC_FIELDS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
_DOCS = "array<struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string>>"
_INDEX = (
    f"block string, docs {_DOCS}, bucket int, n_docs int, pairs array<bigint>, sizes array<bigint>, "
    "rows binary, planes binary, lengths binary, places binary, bits binary"
)


class ByteLevelTokenizer:
    """A byte-level BPE file; special tokens' strings are ordinary text to it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        vocabulary = model["vocab"]
        first = len(vocabulary) - len(merges)
        if any(vocabulary[a + b] != first + i for i, (a, b) in enumerate(merges)):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")
        value = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {bytes(value[c] for c in token): i for token, i in vocabulary.items()}
        self._encoding = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.size = len(vocabulary)
        self.lengths = np.zeros(self.size, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; their bytes are always those of ``text``."""
        return self._encoding.encode_ordinary(text)


class PieceTokenizer:
    """A SentencePiece file, which puts a space before each text."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self._model.get_piece_size()
        self.bytes = [self._piece(i) for i in range(self.size)]
        self.lengths = np.array([len(b) for b in self.bytes], np.int64)

    def _piece(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def _tokenizers(byte_level: str, pieces: str) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    return ByteLevelTokenizer(byte_level), PieceTokenizer(pieces)


@lru_cache(maxsize=2)
def _id_strings(ids: int) -> np.ndarray:
    """Every id in decimal after nothing, a semicolon, a bar and a comma, padded with zero bytes."""
    return np.array([[f"{mark}{i}".encode() for i in range(ids)] for mark in ("", ";", "|", ",")])


def _flat(ids: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))


class Aligned:
    """The links and groups of several texts, laid end to end."""

    def __init__(self, texts: list[str | None], a: ByteLevelTokenizer, b: PieceTokenizer):
        found = [i for i, text in enumerate(texts) if text]
        spaced = [" " + texts[i] for i in found]
        b_ids = b.encode([texts[i] for i in found]) if found else []
        whole = [b"".join([b.bytes[i] for i in ids]) == text.encode() for ids, text in zip(b_ids, spaced)]
        found = np.array([i for i, ok in zip(found, whole) if ok], np.int64)
        a_ids = [a.encode(text) for text, ok in zip(spaced, whole) if ok]
        b_ids = [ids for ids, ok in zip(b_ids, whole) if ok]
        n = len(texts)
        self.n_a, self.n_b, self.n_groups, self.n_links = (np.zeros(n, np.int64) for _ in range(4))
        self.digests = [""] * n
        self.doc = self.a = self.b = np.zeros(0, np.int64)
        if not len(found):
            return
        self.n_a[found], self.n_b[found] = [len(x) for x in a_ids], [len(x) for x in b_ids]
        a_flat, b_flat = _flat(a_ids), _flat(b_ids)
        a_ends, b_ends = np.cumsum(a.lengths[a_flat]), np.cumsum(b.lengths[b_flat])
        # Every stretch between two ends lies in one token of each side: a link.
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")  # merges the two sorted runs
        ends = ends[np.append(True, ends[1:] != ends[:-1])]
        at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        common = ends[(a_ends[at_a] == ends) & (b_ends[at_b] == ends)]
        doc_ends = a_ends[np.cumsum(self.n_a[found]) - 1]
        self.doc = found[np.searchsorted(doc_ends, ends)]
        self.a, self.b = a_flat[at_a], b_flat[at_b]
        self.n_links = np.bincount(self.doc, minlength=n)
        self.n_groups = np.bincount(found[np.searchsorted(doc_ends, common)], minlength=n)
        # The ids of each group, the first tokenizer's before the second's.
        groups = [np.searchsorted(common, x) for x in (a_ends, b_ends)]
        opens = [np.append(True, g[1:] != g[:-1]) for g in groups]
        marks = [np.where(opens[0], 1, 3), np.where(opens[1], 2, 3)]
        marks[0][np.cumsum(np.append(0, self.n_a[found][:-1]))] = 0
        order = np.argsort(np.concatenate([groups[0] * 2, groups[1] * 2 + 1]), kind="stable")
        strings = _id_strings(max(a.size, b.size))[np.concatenate(marks)[order], np.concatenate([a_flat, b_flat])[order]]
        first = 0
        for i, last in zip(found, np.cumsum(self.n_a[found] + self.n_b[found])):
            self.digests[i] = hashlib.sha256(strings[first:last].tobytes().replace(b"\0", b"")).hexdigest()
            first = last


def pair_codes(a: np.ndarray, b: np.ndarray, a_size: int, b_size: int) -> np.ndarray:
    """One number per pair of ids; the pairs of a bucket are neighbours."""
    return ((a % BUCKETS) * (a_size // BUCKETS + 1) + a // BUCKETS) * b_size + b


def encode_postings(pairs: np.ndarray, docs: np.ndarray, times: np.ndarray, n_docs: int) -> dict[str, np.ndarray]:
    """Bitmaps of pairs over documents, from entries sorted by pair and document.

    Row by row: plane 0 marks the documents of a pair; plane k > 0 those whose
    further links have the binary digit k - 1. Rows of at most a sixteenth of the
    documents keep their numbers, the others one bit per document.
    """
    rows, planes, lengths, places = [], [], [], []
    more = times - 1
    for plane in range(1 + int(more.max(initial=0)).bit_length()):
        chosen = slice(None) if plane == 0 else np.flatnonzero(more >> (plane - 1) & 1)
        own = pairs[chosen]
        starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, np.int64)
        rows.append(own[starts])
        planes.append(np.full(len(starts), plane, np.uint8))
        lengths.append(np.diff(np.append(starts, len(own))))
        places.append(docs[chosen])
    rows, planes, lengths, places = (np.concatenate(x) for x in (rows, planes, lengths, places))
    dense = lengths * 16 > n_docs
    in_dense = np.repeat(dense, lengths)
    grid = np.zeros((int(dense.sum()), n_docs), bool)
    grid[np.repeat(np.arange(len(grid)), lengths[dense]), places[in_dense]] = True
    return {
        "rows": rows.astype(np.int64),
        "planes": planes,
        "lengths": lengths.astype(np.uint32),
        "places": places[~in_dense].astype(np.uint16),
        "bits": np.packbits(grid, axis=1),
    }


def returned_scores(postings: dict[str, bytes], n_docs: int, values: np.ndarray) -> np.ndarray:
    """The sum over each document's links of the columns of ``values``, which has one row per posting row."""
    planes = np.frombuffer(postings["planes"], np.uint8).astype(np.int64)
    lengths = np.frombuffer(postings["lengths"], np.uint32).astype(np.int64)
    places = np.frombuffer(postings["places"], np.uint16)
    weights = values * np.where(planes == 0, 1, 1 << np.maximum(planes - 1, 0))[:, None].astype(np.float64)
    dense = lengths * 16 > n_docs
    grid = np.frombuffer(postings["bits"], np.uint8).reshape(int(dense.sum()), -(-n_docs // 8))
    out = weights[dense].T @ np.unpackbits(grid, axis=1, count=n_docs).astype(np.float64)
    for column, each in zip(out, weights[~dense].T):
        column += np.bincount(places, np.repeat(each, lengths[~dense]), n_docs)
    return out


def _list_of(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, pa.int64()))


class _Block:
    """Documents gathered until they are many enough to index together."""

    def __init__(self, a_size: int, b_size: int):
        self.sizes = a_size, b_size
        self.docs: list[list] = [[] for _ in _DOC_FIELDS]
        self.links: list[np.ndarray] = []
        self.bytes = 0

    def add(self, ids: list[int | None], aligned: Aligned, size: int) -> None:
        first = len(self.docs[0])
        columns = [ids, aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links, aligned.digests]
        for column, more in zip(self.docs, columns):
            column += list(more)
        self.links.append(pair_codes(aligned.a, aligned.b, *self.sizes) << 16 | (aligned.doc + first))
        self.bytes += size

    def record_batches(self) -> Iterator[pa.RecordBatch]:
        """One row with the documents, and one per bucket with its postings."""
        name, n_docs = uuid.uuid4().hex, len(self.docs[0])
        schema = {
            "docs": pa.list_(pa.struct([(f, pa.string() if "sha" in f else pa.int64()) for f in _DOC_FIELDS])),
            "pairs": pa.list_(pa.int64()),
            "sizes": pa.list_(pa.int64()),
            **{c: pa.binary() for c in ("rows", "planes", "lengths", "places", "bits")},
        }

        def row(bucket: int | None, **columns: pa.Array) -> pa.RecordBatch:
            filled = [columns.get(c, pa.nulls(1, t)) for c, t in schema.items()]
            keys = [pa.array([name]), filled[0], pa.array([bucket], pa.int32()), pa.array([n_docs], pa.int32())]
            return pa.RecordBatch.from_arrays(
                keys + filled[1:], ["block", "docs", "bucket", "n_docs", *list(schema)[1:]]
            )

        fields = [pa.array(c, pa.string() if "sha" in f else pa.int64()) for c, f in zip(self.docs, _DOC_FIELDS)]
        docs = pa.StructArray.from_arrays(fields, list(_DOC_FIELDS))
        yield row(None, docs=pa.ListArray.from_arrays(pa.array([0, n_docs], pa.int32()), docs))
        codes, times = np.unique(np.concatenate(self.links), return_counts=True)
        pairs, places = codes >> 16, codes & 0xFFFF
        of_bucket = (self.sizes[0] // BUCKETS + 1) * self.sizes[1]
        cuts = np.searchsorted(pairs, np.arange(BUCKETS + 1) * of_bucket)
        for bucket, (first, last) in enumerate(zip(cuts[:-1], cuts[1:])):
            if first == last:
                continue
            encoded = encode_postings(pairs[first:last], places[first:last], times[first:last], n_docs)
            held = encoded["planes"] == 0
            yield row(
                bucket,
                pairs=_list_of(encoded["rows"][held]),
                sizes=_list_of(encoded["lengths"][held]),
                **{c: pa.array([v.tobytes()], pa.binary()) for c, v in encoded.items()},
            )


def pair_index(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The inverted index, stored: rows without a bucket hold documents, the others postings."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(byte_level, pieces)
        block = _Block(a.size, b.size)
        for batch in batches:
            for part in text_slices(batch, "text"):
                size = pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
                if block.docs[0] and (
                    block.bytes + size > BLOCK_BYTES or len(block.docs[0]) + part.num_rows > BLOCK_DOCS
                ):
                    yield from block.record_batches()
                    block = _Block(a.size, b.size)
                block.add(part.column("doc_id").to_pylist(), Aligned(part.column("text").to_pylist(), a, b), size)
        if block.docs[0]:
            yield from block.record_batches()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return written(rows.mapInArrow(index, _INDEX), "token-pairs")


def pair_counts(index: DataFrame, b_size: int) -> DataFrame:
    """``(bucket, pair, documents, best)``: how many documents link each pair, and whether
    no other pair with the same first id is linked by more."""
    held = index.where("bucket IS NOT NULL").select("bucket", F.inline(F.arrays_zip("pairs", "sizes")))
    counts = written(held.groupBy("bucket", F.col("pairs").alias("pair")).agg(F.sum("sizes").alias("documents")), "pair-counts")
    first_id = F.expr(f"pair div {int(b_size)}").alias("first_id")
    highest = counts.groupBy(first_id).agg(F.max("documents").alias("highest"))
    return counts.withColumn("first_id", first_id).join(highest, "first_id").select(
        "bucket", "pair", "documents", (F.col("documents") == F.col("highest")).alias("best")
    )


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per document, how its tokens under two tokenizers line up.

    ``byte_level`` is a byte-level BPE file, applied to a space and the text, and
    ``pieces`` a SentencePiece file that adds the space itself. Returns ``doc_id``,
    the numbers of tokens ``n_a`` and ``n_b``, of ``n_groups`` and of ``n_links``;
    ``n_best``, the links whose pair is linked in as many documents as any pair of
    its first id; ``count_sum``, the documents of each link's pair added up; and
    ``groups_sha256``, the digest of all groups' ids.

    Null and empty texts, and texts that SentencePiece changes, have no tokens:
    zeros and an empty digest. Repeated rows count as documents of their own, rows
    without ``doc_id`` are kept, other columns are ignored and an empty table gives
    no rows.
    """
    index = pair_index(docs, byte_level, pieces)
    counts = pair_counts(index, _tokenizers(byte_level, pieces)[1].size)
    stored = ["rows", "planes", "lengths", "places", "bits"]
    postings = index.where("bucket IS NOT NULL").select("bucket", "block", "n_docs", *stored)
    # A bucket's postings grow with the corpus, so they return their scores in parts of bounded size.
    size = sum((F.length(c) for c in stored), F.lit(0))
    largest = postings.groupBy("bucket").agg(F.sum(size).alias("n")).agg(F.max("n")).first()[0] or 0
    parts = -(-largest // RETURN_BYTES) or 1
    postings = postings.withColumn("part", F.pmod(F.hash("block"), F.lit(parts)))
    counts = counts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        pairs = right.column("pair").to_numpy()
        order = np.argsort(pairs)
        values = np.stack([right.column(c).to_numpy().astype(np.float64) for c in ("documents", "best")], 1)[order]
        blocks, scores = [], []
        for row in left.to_pylist():
            found = np.searchsorted(pairs, np.frombuffer(row["rows"], np.int64), sorter=order)
            blocks.append(row["block"])
            scores.append(returned_scores(row, row["n_docs"], values[found]).tobytes())
        return pa.table({"block": pa.array(blocks, pa.string()), "scores": pa.array(scores, pa.binary())})

    scored = (
        postings.groupBy("bucket", "part")
        .cogroup(counts.groupBy("bucket", "part"))
        .applyInArrow(score, "block string, scores binary")
    )

    def total(left: pa.Table, right: pa.Table) -> pa.Table:
        docs = pa.chunked_array([pc.list_flatten(c) for c in left.column("docs").chunks]).combine_chunks()
        sums = np.zeros(2 * len(docs))
        for scores in right.column("scores"):
            sums += np.frombuffer(scores.as_py())
        count_sum, n_best = sums.astype(np.int64).reshape(2, -1)
        columns = {f: docs.field(f) for f in _DOC_FIELDS[:-1]}
        return pa.table({**columns, "n_best": n_best, "count_sum": count_sum, "groups_sha256": docs.field("groups_sha256")})

    out = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    documents = index.where("bucket IS NULL").select("block", "docs")
    return documents.groupBy("block").cogroup(scored.groupBy("block")).applyInArrow(total, out)
