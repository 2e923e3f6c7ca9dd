"""Exact near-duplicate groups under the Jaccard distance of word shingles.

Nearly all documents are at distance 1 from each other, so the space falls
into small regions. Pivots of a single shingle make the first ones: a document
belongs to the pivots that lie within reach of any partner, which the bound on
the distance limits to its rarest fifth of shingles (one more than a partner
may lack). Documents that meet at a pivot and whose parity signatures allow the
distance end up in the same region.

Each region is then joined exactly. A document serves as pivot, all distances
to it are computed, and by the triangle inequality only documents whose
distances differ by no more than the threshold can still be partners, so gaps
cut the region into parts that are joined recursively.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.shingles import mixed, shingle_sets
from threadmill.llm.texts import map_texts, written
from threadmill.operators.graphs import connected_components
from threadmill.session import shuffle_partitions

# Documents link when 5 * shared >= 4 * all, a similarity of 0.8.
COMMON = 64  # documents that make a shingle common
COMMON_KEPT = 1 << 20  # commonest shingles known to every task: 16 MB at most
FLUSH = 1 << 20  # values a task gathers before it sends them on
SIZE_STEPS = 1000  # per unit of the natural logarithm
SIZE_REACH = 225  # ln(1 / 0.8) in steps, rounded up for the rounding of both sizes
FILTER_BITS = 1 << 24
REGION_SHINGLES = 1 << 22  # joined in one task; larger regions are joined in pairs of blocks

_U64 = np.uint64


def _codes(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """A shingle's bucket and its low 32 bits, which tell it apart within the bucket."""
    bucket = (shingles >> _U64(32)) % _U64(buckets)
    return (bucket << _U64(32)) | (shingles & _U64(0xFFFFFFFF))


def _dealt(buckets: np.ndarray, *values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Values sorted by bucket and sent as one binary row per bucket."""
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    columns = [pa.array(found.astype(np.int32))]
    for value in values:
        value = value[order]
        columns.append(pa.array([value[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()))
    yield pa.RecordBatch.from_arrays(columns, ["bucket", *"ab"[: len(values)]])


def common_shingles(docs: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the shingles of at least ``COMMON`` documents, sorted, and their counts.

    All shingles of all documents are counted. The result only orders shingles,
    so keeping the ``COMMON_KEPT`` commonest changes no link.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column("text").to_pylist()):
                gathered.append(shingles)
                size += len(shingles)
            if size >= FLUSH:
                yield from _flush(gathered)
                gathered, size = [], 0
        if size:
            yield from _flush(gathered)

    def _flush(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        codes = _codes(np.concatenate(gathered), buckets)
        return _dealt(codes >> _U64(32), codes.astype(np.uint32))

    def count(table: pa.Table) -> pa.Table:
        values = np.concatenate([np.frombuffer(v.as_py(), np.uint32) for v in table.column("a")])
        found, counts = np.unique(values, return_counts=True)
        often = counts >= COMMON
        bucket = _U64(table.column("bucket")[0].as_py()) << _U64(32)
        return pa.table({"code": (found[often].astype(np.uint64) | bucket).astype(np.int64), "n": counts[often]})

    sent = docs.select("text").mapInArrow(deal, "bucket int, a binary")
    counted = sent.groupBy("bucket").applyInArrow(count, "code bigint, n bigint")
    rows = counted.orderBy(F.desc("n"), "code").limit(COMMON_KEPT).toPandas().sort_values("code")
    return rows["code"].to_numpy(np.uint64), rows["n"].to_numpy(np.int64)


def pivot_shingles(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray], buckets: int) -> np.ndarray:
    """The rarest shingles of a set, one more than a linked set may lack.

    Rare shingles come first in the order of their hashes, then common ones by
    count. The order is the same for all documents, so the first shingle that
    two linked sets share is among these in both.
    """
    size = len(shingles)
    wanted = size - (4 * size + 4) // 5 + 1
    codes, counts = common
    if not size or not len(codes):
        return shingles[:wanted]
    own = _codes(shingles, buckets)
    place = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
    rank = np.where(codes[place] == own, counts[place], 0)
    return shingles[np.argsort(rank, kind="stable")[:wanted]]


def signature(shingles: np.ndarray) -> bytes:
    """Parity of the shingles in each of as many cells as there are shingles, rounded up.

    The cells in which two signatures differ are never more than the shingles
    in which the sets differ.
    """
    cells = 1 << max(6, int(len(shingles) - 1).bit_length())
    parity = np.bincount((mixed(shingles) & _U64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(parity.astype(np.uint8), bitorder="little").tobytes()


def may_link(left: bytes, left_size: int, right: bytes, right_size: int) -> bool:
    """Whether two signatures allow a similarity of 0.8; the larger one is folded to the smaller."""
    if 5 * min(left_size, right_size) < 4 * max(left_size, right_size):
        return False
    a, b = (int.from_bytes(x, "little") for x in sorted((left, right), key=len))
    small, large = sorted((len(left), len(right)))
    while large > small:
        large //= 2
        b = (b >> 8 * large) ^ (b & ((1 << 8 * large) - 1))
    return 9 * (a ^ b).bit_count() <= left_size + right_size


def _cards(docs: DataFrame, common: Broadcast, buckets: int) -> DataFrame:
    """Per document: set size, digest, vertex (part of the digest and the size), signature and pivots."""

    def work(texts: list[str | None]) -> list:
        sizes, digests, vertices, signatures, pivots = [], [], [], [], []
        for shingles in shingle_sets(texts):
            digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
            step = int(np.log(max(1, len(shingles))) * SIZE_STEPS)
            sizes.append(len(shingles))
            digests.append(digest)
            vertices.append(int.from_bytes(digest[:6], "little") << 15 | step)
            signatures.append(signature(shingles) if len(shingles) else b"")
            pivots.append(pivot_shingles(shingles, common.value, buckets).tobytes())
        return [sizes, digests, vertices, signatures, pivots]

    added = "n_shingles bigint, digest binary, vertex bigint, signature binary, pivots binary"
    return written(map_texts(docs, "text", ["doc_id"], added, work), "shingle-cards")


def _meetings(cards: DataFrame, buckets: int) -> DataFrame:
    """``(id_a, id_b, sure)``: vertices that meet at a pivot.

    A pivot with few vertices gives their pairs of possible sizes. One with many
    lies among common shingles only; it ties its vertices to the smallest.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for vertex, pivots in zip(*batch.columns):
                keys = np.frombuffer(pivots.as_py(), np.uint64)
                gathered.append((keys, np.full(len(keys), vertex.as_py(), np.int64)))
                size += len(keys)
                if size >= FLUSH:
                    yield from _flush(gathered)
                    gathered, size = [], 0
        if size:
            yield from _flush(gathered)

    def _flush(gathered: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, vertices = (np.concatenate(x) for x in zip(*gathered))
        return _dealt((keys >> _U64(32)) % _U64(buckets), keys, vertices)

    def meet(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(v.as_py(), np.uint64) for v in table.column("a")])
        vertices = np.concatenate([np.frombuffer(v.as_py(), np.int64) for v in table.column("b")])
        order = np.lexsort((vertices, keys))
        keys, vertices = keys[order], vertices[order]
        fresh = np.append(True, (keys[1:] != keys[:-1]) | (vertices[1:] != vertices[:-1]))
        keys, vertices = keys[fresh], vertices[fresh]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        pairs, sure = [np.empty((0, 2), np.int64)], [np.empty((0, 2), np.int64)]
        for size in np.unique(sizes[(sizes > 1) & (sizes <= COMMON)]):
            members = vertices[starts[sizes == size][:, None] + np.arange(size)]
            a, b = np.triu_indices(size, 1)
            both = np.stack([members[:, a].ravel(), members[:, b].ravel()], 1)
            steps = both & 0x7FFF
            pairs.append(both[np.abs(steps[:, 0] - steps[:, 1]) <= SIZE_REACH])
        for start, size in zip(starts[sizes > COMMON], sizes[sizes > COMMON]):
            rest = vertices[start + 1 : start + size]
            sure.append(np.stack([np.full(len(rest), vertices[start]), rest], 1))
        doubtful, certain = (np.unique(np.concatenate(x), axis=0) for x in (pairs, sure))
        both = np.concatenate([doubtful, certain])
        return pa.table(
            {"id_a": both[:, 0], "id_b": both[:, 1], "sure": np.arange(len(both)) >= len(doubtful)}
        )

    sent = cards.where("n_shingles > 0").select("vertex", "pivots").mapInArrow(deal, "bucket int, a binary, b binary")
    met = sent.groupBy("bucket").applyInArrow(meet, "id_a bigint, id_b bigint, sure boolean")
    return met.groupBy("id_a", "id_b").agg(F.max("sure").alias("sure"))


def _possible(meetings: DataFrame, cards: DataFrame) -> DataFrame:
    """The meetings whose signatures allow a link."""
    known = cards.groupBy("vertex").agg(F.first("signature").alias("s"), F.first("n_shingles").alias("n"))
    left = known.select(F.col("vertex").alias("id_a"), F.col("s").alias("sa"), F.col("n").alias("na"))
    right = known.select(F.col("vertex").alias("id_b"), F.col("s").alias("sb"), F.col("n").alias("nb"))
    rows = meetings.where("NOT sure").join(left, "id_a").join(right, "id_b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("sa", "na", "sb", "nb")]
            yield batch.filter(pa.array([may_link(*x) for x in zip(*columns)], pa.bool_())).select(["id_a", "id_b"])

    checked = rows.select("id_a", "id_b", "sa", "na", "sb", "nb").mapInArrow(check, "id_a bigint, id_b bigint")
    return checked.unionByName(meetings.where("sure").select("id_a", "id_b"))


def join_region(sets: list[np.ndarray]) -> list[int]:
    """For each set the first position that it is linked to, directly or through others.

    Exact: a part is left only when all its sets are in one group already or
    have served as pivots, and parts are cut only where no link can cross.
    """
    group = np.arange(len(sets))
    if not sets:
        return []
    sizes = np.array([len(s) for s in sets])
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.append(0, np.cumsum(sizes))
    seen = np.zeros(len(values), bool)
    # The set with the most widely shared shingles is nearest to the middle.
    middle = np.add.reduceat(np.append(counts[codes], 0), starts[:-1]) / np.maximum(1, sizes)
    parts = [np.flatnonzero(sizes)]
    while parts:
        part = parts.pop()
        if len(part) < 2 or (group[part] == group[part[0]]).all():
            continue
        labels, members = np.unique(group[part], return_counts=True)
        outside = part[group[part] != labels[members.argmax()]] if members.max() > 1 else part
        pivot = outside[middle[outside].argmax()]
        own = codes[starts[pivot] : starts[pivot + 1]]
        seen[own] = True
        rest = part[part != pivot]
        spans = np.concatenate([codes[starts[i] : starts[i + 1]] for i in rest])
        shared = np.add.reduceat(seen[spans].astype(np.int64), np.append(0, np.cumsum(sizes[rest])[:-1]))
        seen[own] = False
        union = sizes[rest] + sizes[pivot] - shared
        linked = rest[5 * shared >= 4 * union]
        if len(linked):
            touched = np.unique(group[np.append(linked, pivot)])
            group[np.isin(group, touched)] = touched[0]
        distance = 1 - shared / union
        order = np.argsort(distance, kind="stable")
        cuts = np.flatnonzero(np.diff(distance[order]) > 0.2 + 1e-9) + 1
        parts += np.split(rest[order], cuts)
    return group.tolist()


def _likely_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` without most of those that are not among ``members``.

    Ids are hashed onto a bitmap of fixed size, which travels to the texts as a
    table of ``FILTER_BITS / 64`` rows, so that only texts of likely members are
    moved to join them.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, shift = F.shiftright(bit, 6).alias("word"), bit.bitwiseAND(F.lit(63)).cast("int").alias("shift")
    marks = members.select(word, shift).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, shift))").alias("bits"))
    marked = docs.withColumns({"word": word, "shift": shift}).join(F.broadcast(marks), "word")
    return marked.where("shiftrightunsigned(bits, shift) & 1 = 1").select(*docs.columns)


def _region_groups(members: DataFrame) -> DataFrame:
    """``(doc_id, root)`` for every document of every region or pair of blocks."""

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table.column("doc_id").to_pylist(), table.column("text").to_pylist()))
        roots = join_region(shingle_sets([text for _, text in rows]))
        return pa.table({"doc_id": [i for i, _ in rows], "root": [rows[r][0] for r in roots]})

    return members.groupBy("region", "cell").applyInArrow(join, "doc_id bigint, root bigint")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable through links of
    similarity 0.8 or more, itself included. Null and blank texts have no
    shingles and link with nothing, not even each other. Rows without a
    ``doc_id`` are left out; other columns are ignored; an empty table gives no
    rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    buckets = 4 * shuffle_partitions(docs.sparkSession)
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, buckets))
    cards = _cards(docs, common, buckets)
    edges = written(_possible(written(_meetings(cards, buckets), "meetings"), cards), "possible-links")
    regions = connected_components(edges).select(F.col("id").alias("vertex"), F.col("cluster_id").alias("region"))

    # Equal sets are one member of their region, stood for by the smallest id.
    same = cards.where("n_shingles > 0").groupBy("digest", "vertex", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")
    )
    members = written(same.join(regions, "vertex").select("doc_id", "region", "n_shingles"), "region-members")
    blocks = members.groupBy("region").agg(
        F.ceil(F.sum("n_shingles") / REGION_SHINGLES).cast("int").alias("blocks")
    )
    placed = members.join(blocks, "region").withColumn("block", F.pmod(F.hash("doc_id"), F.col("blocks")))
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least("block", other) * F.col("blocks") + F.greatest("block", other),
    )
    placed = placed.select("doc_id", "region", F.explode(cells).alias("cell"))
    roots = written(_region_groups(_likely_members(docs, members).join(placed, "doc_id")).distinct(), "region-roots")
    crossing = roots.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if crossing.limit(1).count():  # groups of different blocks meet in the documents they share
        links = roots.select(F.col("doc_id").alias("id_a"), F.col("root").alias("id_b"))
        roots = connected_components(links).select(F.col("id").alias("doc_id"), F.col("cluster_id").alias("root"))

    first = same.join(roots, "doc_id", "left").withColumn("component", F.coalesce("root", "doc_id"))
    # A digest may belong to a large share of all documents, so they meet its component under a salt.
    salts = F.explode(F.sequence(F.lit(0), F.lit(15))).alias("salt")
    moved = first.where("copies > 1 OR component < doc_id").select("digest", "component", salts)
    own = cards.select("doc_id", "n_shingles", "digest", F.pmod(F.hash("doc_id"), F.lit(16)).alias("salt"))
    return own.join(moved, ["digest", "salt"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
