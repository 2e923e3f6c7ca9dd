"""Near-duplicate vectors against comparing all pairs, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from threadmill.llm import near_vectors
from threadmill.llm.small_world import SmallWorld

SCHEMA = "vec_id long, embedding array<float>, label int, id string, links string, component string, shard int"


def plain_groups(rows, least):
    """``vec_id -> (n_links, component_id)`` by comparing all pairs."""
    usable = [(i, np.array(v, float), label) for i, v, label in rows if v and None not in v and label is not None]
    usable = [(i, v, label) for i, v, label in usable if np.isfinite(v).all() and v.any()]
    links = {i: set() for i, _, _ in rows}
    for i, a, x in usable:
        for j, b, y in usable:
            if i != j and x == y and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= least:
                links[i].add(j)
    component = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in component:
                component[j] = i
                todo += links[j]
    return {i: (len(links[i]), component[i]) for i in links}


def clustered(rng, n, dims=12):
    centres = rng.normal(size=(n // 60, dims))
    return centres[rng.integers(0, len(centres), n)] + rng.normal(size=(n, dims)) * rng.choice([0.02, 0.15, 0.3], (n, 1))


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = np.float32(clustered(rng, 500)).tolist()
    rows = [(i * 3, v, int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    first = rows[0][1]
    odd = [None, [], [0.0] * 12, [None, *first[1:]], [float("nan"), *first[1:]], [float("inf"), *first[1:]], first[:5]]
    odd += [first, first, [x * 1e30 for x in first], [-0.0 if x == 0 else x for x in first]]
    rows += [(2000 + i, v, rows[0][2]) for i, v in enumerate(odd)] + [(3000, first, None), (3001, None, None)]
    table = spark.createDataFrame([(*r, "x", "y", "z", 1) for r in rows], SCHEMA)
    expected = plain_groups(rows, 0.93)
    assert max(n for n, _ in expected.values()) > 20

    def found():
        out = near_vectors.group_near_vectors(table).collect()
        assert len(out) == len(rows) and all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in out)
        return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in out}

    assert found() == expected
    monkeypatch.setattr(near_vectors, "SHARD_BYTES", 5000)  # several shards per label
    assert found() == expected


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_vectors.group_near_vectors(empty).collect() == []
    rows = near_vectors.group_near_vectors(spark.createDataFrame([(1, None, None, "", "", "", 1)], SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 1, True)]


@pytest.mark.parametrize("own", [True, False])
def test_searches_find_nearly_all_links(own):
    rng = np.random.default_rng(6)
    vectors = clustered(rng, 6000, 24)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld(vectors)
    found = {(int(a), int(b)) for pairs in near_vectors.search_shard(vectors, graph, 0.93, own) for a, b in zip(*pairs)}
    true = set(zip(*(x.tolist() for x in np.nonzero(vectors @ vectors.T >= 0.93))))
    assert len(found & true) >= 0.98 * len(true) > 6000
    assert len(graph.links) > 1 and (graph.links[-1] >= 0).any(1).all()
