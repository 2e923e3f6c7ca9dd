"""Near-duplicate embeddings: vectors of one label that point almost the same way.

Equal vectors are one point first. The points of a label are dealt over shards
of bounded size, each with a small-world graph of its own, and every point
searches every shard of its label. A search whose beam is full of links is
widened, and at last compared with the whole shard; a sample of all searches is
compared too, and beams are widened until it misses next to nothing. Links are
verified in double precision. Tasks return the number of links per point and a
few of the links that connect as much as all of them, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.small_world import SmallWorld
from threadmill.llm.texts import written
from threadmill.operators.graphs import connected_components

MIN_COSINE = 0.93
SHARD_BYTES = 64 << 20  # of vectors in double precision: 131,072 of 64 dimensions
WIDTHS = (16, 64)  # beams tried before a query is compared with the whole shard
AUDITED = 64  # queries of each search that are compared with the whole shard
AUDIT_RECALL = 0.99
SLACK = 1e-4  # more than single precision can be off
SALTS = 16

_DTYPE = np.float64


def finite_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Each list as a vector in double precision; None for null ones and for those with a
    null or non-finite component."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.values.to_numpy(zero_copy_only=False).astype(_DTYPE)
    offsets, valid = column.offsets.to_numpy(), column.is_valid().to_numpy(zero_copy_only=False)
    rows = [values[first:last] if ok else None for first, last, ok in zip(offsets[:-1], offsets[1:], valid)]
    return [None if row is None or not np.isfinite(row).all() else row for row in rows]


def _unit(vector: np.ndarray | None) -> np.ndarray | None:
    """``vector`` at length one, or None if it has no direction."""
    most = 0 if vector is None else np.abs(vector).max(initial=0.0)
    if not most:
        return None
    vector = vector / most + 0.0  # no overflow when squared, no negative zero
    return vector / np.sqrt(vector @ vector)


def _cards(vectors: DataFrame) -> DataFrame:
    """Per row its id, and label, size, digest and unit vector if it can have links."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = map(_unit, finite_vectors(batch.column("embedding")))
            labels = batch.column("label").to_pylist()
            found = [v if label is not None else None for v, label in zip(found, labels)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array([None if v is None else label for v, label in zip(found, labels)], pa.string()),
                    pa.array([None if v is None else len(v) for v in found], pa.int32()),
                    pa.array([None if v is None else hashlib.blake2b(v, digest_size=16).digest() for v in found], pa.binary()),
                    pa.array([None if v is None else v.tobytes() for v in found], pa.binary()),
                ],
                ["vec_id", "label", "dims", "digest", "vector"],
            )

    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    rows = rows.where("vec_id IS NOT NULL")
    return written(rows.mapInArrow(work, "vec_id bigint, label string, dims int, digest binary, vector binary"), "vector-cards")


def _graphs(points: DataFrame) -> DataFrame:
    """One row per shard: its points and their graph."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("id").to_numpy(), kind="stable")
        vectors = np.stack([np.frombuffer(v.as_py(), _DTYPE) for v in table.column("vector")])[order]
        graph = SmallWorld(vectors)
        row = {"label": key[0].as_py(), "dims": key[1].as_py(), "shard": key[2].as_py(), "shards": table.column("shards")[0].as_py()}
        row |= {c: table.column(c).to_numpy()[order].tobytes() for c in ("id", "copies")}
        row |= {"vectors": vectors.tobytes(), "links": [layer.tobytes() for layer in graph.links]}
        return pa.Table.from_pylist([row], schema)

    fields = [("label", pa.string()), ("dims", pa.int32()), ("shard", pa.int32()), ("shards", pa.int32())]
    fields += [(c, pa.binary()) for c in ("id", "copies", "vectors")] + [("links", pa.list_(pa.binary()))]
    schema = pa.schema(fields)
    built = points.groupBy("label", "dims", "shard").applyInArrow(
        build, "label string, dims int, shard int, shards int, id binary, copies binary, vectors binary, links array<binary>"
    )
    return written(built, "vector-graphs")


def _whole(queries: np.ndarray, vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(queries @ vectors.T >= least)


def search_shard(
    queries: np.ndarray, graph: SmallWorld, min_cosine: float, own: bool = False, widths: tuple[int, ...] = WIDTHS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, node) that may be at ``min_cosine`` or nearer, batch by batch.

    With ``own`` the queries are the graph's nodes themselves.
    """
    queries, least = queries.astype(np.float32), min_cosine - SLACK
    size = graph.batch_size()

    def beams(rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, near = graph.nearest(queries[rows], width, rows if own else None)
        row, place = np.nonzero(near >= least)
        return row, ids[row, place], near[:, -1] >= least

    def passes(width: int) -> bool:
        sample = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(np.int64))
        row, _, full = beams(sample, width)
        true = _whole(queries[sample], graph.vectors, least)[0]
        open_ones = ~full  # full beams are widened in any case
        return open_ones[row].sum() >= AUDIT_RECALL * open_ones[true].sum()

    widths = list(widths)
    while widths and not passes(widths[0]):
        widths.pop(0)
    for first in range(0, len(queries), size):
        rows = np.arange(first, min(len(queries), first + size))
        for width in widths:
            if len(rows):
                row, node, full = beams(rows, width)
                done = ~full[row]
                yield rows[row[done]], node[done]
                rows = rows[full]
        # As many comparisons at once as a search marks nodes.
        for part in np.array_split(rows, -(-len(rows) // max(1, size // 8)) or 1):
            row, node = _whole(queries[part], graph.vectors, least)
            yield part[row], node


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels``, the smallest member of each group so far, after linking ``a`` with ``b``."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return labels
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _links(graphs: DataFrame, min_cosine: float) -> DataFrame:
    """``(id, other, links)``: per point how many vectors of a shard it links with, and
    ``other`` points that connect all that the links connect."""
    queries = graphs.select(
        "label", "dims", F.col("shard").alias("q_shard"), F.col("id").alias("q_id"), F.col("vectors").alias("q_vectors"),
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
    )

    def search(table: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        own, dims = row["q_shard"] == row["shard"], row["dims"]
        ids, copies = np.frombuffer(row["id"], np.int64), np.frombuffer(row["copies"], np.int64)
        vectors = np.frombuffer(row["vectors"], _DTYPE).reshape(-1, dims)
        graph = SmallWorld(vectors, [np.frombuffer(x, np.int32).reshape(-1, SmallWorld.slots) for x in row["links"]])
        q_ids = np.frombuffer(row["q_id"], np.int64)
        queries = np.frombuffer(row["q_vectors"], _DTYPE).reshape(-1, dims)
        both = ids if own else np.concatenate([q_ids, ids])
        shift = len(both) - len(ids)
        found, labels = np.zeros(len(q_ids), np.int64), np.arange(len(both))
        for query, node in search_shard(queries, graph, min_cosine, own):
            for k in range(0, len(query), 1 << 18):
                q, n = query[k : k + (1 << 18)], node[k : k + (1 << 18)]
                linked = np.einsum("ij,ij->i", queries[q], vectors[n]) >= min_cosine
                linked &= (q != n) if own else True
                q, n = q[linked], n[linked]
                found += np.bincount(q, copies[n], len(q_ids)).astype(np.int64)
                labels = join_labels(labels, q, n + shift)
        linked = np.append(found > 0, np.zeros(len(both) - len(q_ids), bool)) | (labels != np.arange(len(both)))
        links = np.append(found, np.zeros(len(both) - len(q_ids), np.int64))
        return pa.table({"id": both[linked], "other": both[labels[linked]], "links": links[linked]})

    joined = queries.join(graphs.drop("shards"), ["label", "dims", "shard"])
    return joined.groupBy("label", "dims", "shard", "q_shard").applyInArrow(search, "id bigint, other bigint, links bigint")


def group_near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector.

    Vectors with equal labels link when their cosine is at least ``min_cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable through links, itself included, and ``kept`` marks
    the vector with that id.

    Vectors that are null, empty or zero or hold a null or non-finite component link
    with nothing, nor do those without a label; vectors of different sizes do not link.
    Rows without a ``vec_id`` are left out. Rows that share one are different vectors
    in one component, whose links are added up. Other columns are ignored and an empty
    table gives no rows.
    """
    cards = _cards(vectors)
    usable = cards.where("digest IS NOT NULL")
    same = usable.groupBy("label", "dims", "digest").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")
    )
    same = written(same, "vector-points")
    shards = same.groupBy("label", "dims").agg(
        F.ceil(F.count(F.lit(1)) * F.col("dims") * 8 / SHARD_BYTES).cast("int").alias("shards")
    )
    points = same.join(shards, ["label", "dims"]).withColumn("shard", F.pmod(F.hash("digest"), F.col("shards")))
    links = written(_links(_graphs(points), min_cosine), "vector-links")
    edges = links.select(F.col("id").alias("id_a"), F.col("other").alias("id_b")).where("id_a != id_b")
    components = connected_components(edges).select("id", F.col("cluster_id").alias("component"))
    found = links.groupBy("id").agg(F.sum("links").alias("links"))
    first = same.select("label", "digest", "id", "copies").join(found, "id", "left").join(components, "id", "left")
    # A vector may be repeated in a large share of all rows, so copies meet it under a salt.
    moved = first.where("copies > 1 OR links > 0").select(
        "label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
        F.coalesce("component", "id").alias("component"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    own = cards.select("vec_id", "label", "digest", F.pmod(F.hash("vec_id"), F.lit(SALTS)).alias("salt"))
    component = F.coalesce("component", "vec_id")
    return own.join(moved, ["label", "digest", "salt"], "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
