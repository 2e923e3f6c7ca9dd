"""Hard negatives: vectors of other labels that score close to an anchor's own kind.

Candidates lie in blocks along a Hilbert curve, so the rows of a block are near
each other, and every block carries the least and the greatest value of each
dimension. From these, interval arithmetic bounds the scores that an anchor can
reach in a block, and only blocks that may hold one of its positives, or a score
in the window of one of them, are read. Scores are integers, so they are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.near_vectors import finite_vectors
from threadmill.llm.texts import written

SCALE = 256  # components are scores' units in so many parts
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)  # a hard negative's score in percent of its positive's
BLOCK_ROWS = 512
CURVE_BITS = 4
WAVE = 1 << 14  # anchors scored together, known to every task: 8 MB at 64 dimensions
PENDING = 1 << 18  # candidates a task gathers before it keeps the best

_I64, _I32 = np.int64, np.int32


def curve_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place of each row of ``cells`` (one number of ``bits`` bits per dimension) on a Hilbert curve."""
    x = cells.T.astype(_I64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            swapped = np.where(x[i] >> level & 1, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] >> level & 1, low, swapped)
            if i:
                x[i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], _I64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    digits = np.stack([x >> level & 1 for level in range(bits - 1, -1, -1)]).reshape(bits * len(x), -1)
    return [row.tobytes() for row in np.packbits(digits.T.astype(np.uint8), axis=1)]


def _padded(rows: list[np.ndarray]) -> np.ndarray:
    """Rows of any sizes as a matrix; shorter ones end in zeros."""
    out = np.zeros((len(rows), max(map(len, rows), default=1) or 1), rows[0].dtype if rows else _I32)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _candidates(vectors: DataFrame, anchor: str, scale: int) -> DataFrame:
    """Usable rows with integer components and their place on the curve."""
    limit = 2.0**31 - 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None if v is None else np.floor(scale * v) for v in finite_vectors(batch.column("embedding"))]
            usable = [i for i, v in enumerate(found) if v is not None and np.abs(v).max(initial=0) <= limit]
            rows = [found[i].astype(_I32) for i in usable]
            half = 1 << (CURVE_BITS - 1)
            cells = np.clip(_padded(rows).astype(_I64) * half // scale + half, 0, 2 * half - 1)
            kept = batch.take(pa.array(usable, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    *[kept.column(c) for c in ("vec_id", "label", "anchor")],
                    pa.array(curve_keys(cells, CURVE_BITS) if rows else [], pa.binary()),
                    pa.array([row.tobytes() for row in rows], pa.binary()),
                ],
                ["vec_id", "label", "anchor", "key", "vector"],
            )

    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        F.coalesce(F.expr(anchor), F.lit(False)).alias("anchor"), "embedding",
    ).where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    return rows.mapInArrow(work, "vec_id bigint, label bigint, anchor boolean, key binary, vector binary")


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, through floating point where that is exact."""
    dims = min(a.shape[1], b.shape[1])
    a, b = a[:, :dims], b[:, :dims]
    if dims * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2**53:
        return a.astype(np.float64) @ b.astype(np.float64).T
    return a.astype(_I64) @ b.astype(_I64).T


def score_bounds(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score of each anchor with any row between ``lows`` and ``highs``."""
    plus, minus = np.maximum(anchors, 0), np.minimum(anchors, 0)
    low, high = lows[None], highs[None]
    return (scores(plus, low) + scores(minus, high))[:, 0], (scores(plus, high) + scores(minus, low))[:, 0]


def _blocks(candidates: DataFrame) -> DataFrame:
    """The candidates in blocks along the curve, each a row with its bounds."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[dict] = []

        def block(rows: list[dict]) -> pa.RecordBatch:
            vectors = _padded([np.frombuffer(r["vector"], _I32) for r in rows])
            ids, labels = (np.array([r[c] for r in rows], _I64) for c in ("vec_id", "label"))
            content = [vectors.min(0), vectors.max(0), ids, labels, vectors]
            columns = [pa.array([number], pa.int64()), pa.array([vectors.shape[1]], pa.int32())]
            return pa.RecordBatch.from_arrays(
                columns + [pa.array([c.tobytes()], pa.binary()) for c in content],
                ["block", "dims", "lows", "highs", "ids", "labels", "vectors"],
            )

        for batch in batches:
            waiting += batch.to_pylist()
            while len(waiting) >= BLOCK_ROWS:
                yield block(waiting[:BLOCK_ROWS])
                waiting, number = waiting[BLOCK_ROWS:], number + 1
        if waiting:
            yield block(waiting)

    ordered = candidates.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id")
    schema = "block bigint, dims int, lows binary, highs binary, ids binary, labels binary, vectors binary"
    return written(ordered.select("vec_id", "label", "vector").mapInArrow(make, schema), "vector-blocks")


class Best:
    """The highest scores of many groups, ties by smaller id, over any number of additions."""

    def __init__(self, groups: int, most: int, least: np.ndarray | float = -np.inf):
        self.most = most
        self.least = np.full(groups, least, np.float64)  # lower scores of a group no longer count
        self.rows = [np.zeros(0, _I64)] * 3
        self.pending: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.pending.append((group, score.astype(_I64), ids))
        self.waiting += len(group)
        if self.waiting >= max(PENDING, len(self.rows[0])):
            self.settle()

    def settle(self) -> list[np.ndarray]:
        group, score, ids = (np.concatenate(x) for x in zip(self.rows, *self.pending))
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = place < self.most
        self.rows, self.pending, self.waiting = [group[kept], score[kept], ids[kept]], [], 0
        last = place == self.most - 1
        self.least[group[last]] = np.maximum(self.least[group[last]], score[last])
        return self.rows


def _read_blocks(blocks: DataFrame, wave: dict, groups: int, most: int) -> DataFrame:
    """``(group, score, id)``: the best scores within the windows of a wave of anchors.

    ``wave`` has the anchors' ``ids``, ``labels`` and ``vectors``, whether ``same`` labels
    are wanted, and per window of each anchor its ``lows`` and ``highs``; a group is an
    anchor's window. Each block is first judged by its bounds alone.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(wave)

    def wanted(row: dict, lows: np.ndarray) -> np.ndarray:
        """The anchors with a window above ``lows`` that the block may reach."""
        known = shared.value
        least, greatest = score_bounds(known["vectors"], *(np.frombuffer(row[c], _I32) for c in ("lows", "highs")))
        return np.flatnonzero(((least[:, None] <= known["highs"]) & (greatest[:, None] >= lows)).any(1))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [len(wanted(row, shared.value["lows"])) > 0 for row in batch.to_pylist()]
            yield batch.filter(pa.array(found, pa.bool_())).select(["block"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        windows = known["lows"].shape[1]
        best = Best(groups, most)
        best.least = np.maximum(best.least, known["lows"].ravel())
        for row in (row for batch in batches for row in batch.to_pylist()):
            anchors = wanted(row, best.least.reshape(-1, windows))  # what is found already raises the bar
            vectors = np.frombuffer(row["vectors"], _I32).reshape(-1, row["dims"])
            ids, labels = (np.frombuffer(row[c], _I64) for c in ("ids", "labels"))
            for part in np.array_split(anchors, -(-len(anchors) // 1024) or 1):
                found = scores(known["vectors"][part], vectors)
                allowed = (known["labels"][part, None] == labels) == known["same"]
                allowed &= known["ids"][part, None] != ids
                for window in range(windows):
                    group = part * windows + window
                    inside = allowed & (found >= best.least[group, None]) & (found <= known["highs"][part, window, None])
                    a, b = np.nonzero(inside)
                    best.add(group[a], found[a, b], ids[b])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.settle()], ["group", "score", "id"])

    chosen = blocks.select("block", "lows", "highs").mapInArrow(choose, "block bigint")
    found = blocks.join(chosen, "block", "left_semi").mapInArrow(read, "group bigint, score bigint, id bigint")
    order = Window.partitionBy("group").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _wave_negatives(
    blocks: DataFrame, anchors: list, positives: int, negatives: int, window: tuple[int, int]
) -> DataFrame:
    vectors = _padded([np.frombuffer(r["vector"], _I32) for r in anchors])
    ids, labels = (np.array([r[c] for r in anchors], _I64) for c in ("vec_id", "label"))
    wave = {"ids": ids, "labels": labels, "vectors": vectors}
    anywhere = np.full((len(ids), 1), np.inf)
    # At most ``positives`` rows for each anchor of the wave.
    own = _read_blocks(blocks, wave | {"same": True, "lows": -anywhere, "highs": anywhere}, len(ids), positives).toPandas()
    lows, highs = np.full((2, len(ids), positives), [[[np.inf]], [[-np.inf]]])
    at = own["group"].to_numpy(), own["rank"].to_numpy() - 1
    score = own["score"].to_numpy()
    lows[at], highs[at] = -(-window[0] * score // 100), window[1] * score // 100
    found = _read_blocks(blocks, wave | {"same": False, "lows": lows, "highs": highs}, len(ids) * positives, negatives)
    own["anchor_id"] = ids[at[0]]
    own["group"] = own["group"] * positives + at[1]
    names = {"id": "positive_id", "score": "positive_score"}
    pairs = blocks.sparkSession.createDataFrame(
        own.rename(columns=names)[["group", "anchor_id", "positive_id", "positive_score"]],
        "group bigint, anchor_id bigint, positive_id bigint, positive_score bigint",
    )
    return found.join(F.broadcast(pairs), "group").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: str,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    scale: int = SCALE,
) -> DataFrame:
    """Hard negatives of every row for which the SQL condition ``anchor`` holds.

    Components are scaled and rounded down to integers, and a score is the inner
    product with the anchor. An anchor's positives are the ``positives`` best other rows
    of its label. For each, the ``negatives`` best rows of other labels follow whose score
    is between ``window`` percent of the positive's; ties go to the smaller ``vec_id``.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id, label or vector, a null or non-finite component, or one that
    exceeds 32 bits when scaled take no part. Shorter vectors count as ending in zeros.
    Rows that share a ``vec_id`` are different rows but never each other's positives or
    negatives. Other columns are ignored; an empty table gives no rows.
    """
    candidates = written(_candidates(vectors, anchor, scale), "vector-candidates")
    blocks = _blocks(candidates)
    chosen = candidates.where("anchor").select("vec_id", "label", "vector")
    waves = -(-chosen.count() // WAVE)
    out = None
    for wave in range(waves):
        rows = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(waves)) == wave).orderBy("vec_id").collect()
        if rows:
            found = written(_wave_negatives(blocks, rows, positives, negatives, window), "hard-negatives")
            out = found if out is None else out.unionByName(found)
    if out is not None:
        return out
    columns = ("anchor_id bigint", "positive_id bigint", "rank int", "negative_id bigint", "positive_score bigint", "negative_score bigint")
    return vectors.sparkSession.createDataFrame([], ", ".join(columns))
