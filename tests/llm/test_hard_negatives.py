"""Hard negatives against scoring every row, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from threadmill.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, key string, block int"


def plain_negatives(rows, anchors):
    usable = [
        (i, [int(np.floor(256 * np.float64(x))) for x in v], label)
        for i, v, label in rows
        if v is not None and label is not None and None not in v and np.isfinite(v).all()
    ]
    out = set()
    for i, a, x in usable:
        if i not in anchors:
            continue
        scored = sorted((-sum(p * q for p, q in zip(a, b)), j, y) for j, b, y in usable if j != i)
        for p, j, _ in [r for r in scored if r[2] == x][:5]:
            window = [(n, k) for n, k, y in scored if y != x and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(i, j, r, k, -p, -n) for r, (n, k) in enumerate(window[:10], 1)}
    return out


def test_negatives_equal_scoring_every_row(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 8))
    vectors = centres[rng.integers(0, 6, 700)] * 0.2 + rng.normal(size=(700, 8)) * 0.1
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v, int(rng.integers(0, 4))) for i, v in enumerate(np.float32(vectors).tolist())]
    first = rows[0][1]
    odd = [None, [], [0.0] * 8, [None, *first[1:]], [float("nan"), *first[1:]], first[:5], first]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, first, None)]
    table = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
    expected = plain_negatives(rows, {i for i, _, _ in rows if i % 20 == 0})
    assert len(expected) > 500

    def found():
        out = hard_negatives.mine_hard_negatives(table, "vec_id % 20 = 0").collect()
        assert len(out) == len({tuple(r) for r in out})
        return {tuple(r) for r in out}

    assert found() == expected
    monkeypatch.setattr(hard_negatives, "WAVE", 13)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "PENDING", 50)
    assert found() == expected


def test_no_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 1, "", "", 1)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, "vec_id = 2").collect() == []
    assert hard_negatives.mine_hard_negatives(table, "vec_id = 1").collect() == []
    assert hard_negatives.mine_hard_negatives(table.limit(0), "true").collect() == []


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 3), (5, 2)])
def test_curve_visits_neighbours(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
    keys = hard_negatives.curve_keys(cells, bits)
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_bounds_hold_every_score():
    rng = np.random.default_rng(9)
    anchors, rows = rng.integers(-300, 300, (40, 6)), rng.integers(-200, 300, (50, 6))
    least, greatest = hard_negatives.score_bounds(anchors, rows.min(0), rows.max(0))
    found = anchors @ rows.T
    assert (least <= found.min(1)).all() and (found.max(1) <= greatest).all()
