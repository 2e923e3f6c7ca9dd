"""Near-duplicate joins of longer texts: complete, and with few candidates."""

from __future__ import annotations

import random
from itertools import combinations

from threadmill.operators import neardup


def _edited_texts(rng: random.Random) -> dict[int, str]:
    """Random texts of up to 70 words, and copies with a few words dropped, added or changed."""
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(60):
        base = rng.sample(words, rng.randint(1, 70))
        texts.append(base)
        for _ in range(4):
            copy = rng.sample(base, len(base) - rng.randint(0, min(4, len(base) - 1)))
            texts.append(copy + rng.sample(words, rng.randint(0, 4)))
    return {i: " ".join(t) for i, t in enumerate(texts)}


def test_near_pairs_of_longer_texts_against_brute_force(spark):
    texts = _edited_texts(random.Random(3))
    sets = {i: set(t.split()) for i, t in texts.items()}
    df = spark.createDataFrame(list(texts.items()), "id long, text string")
    for percent in (5, 10, 20):
        want = {
            (a, b) for a, b in combinations(sets, 2)
            if 100 * len(sets[a] ^ sets[b]) < percent * len(sets[a] | sets[b])
        }
        assert want
        got = {(r["id_a"], r["id_b"]) for r in neardup.near_duplicate_pairs(df, percent / 100).collect()}
        assert got == want


def test_texts_of_the_same_few_words_are_no_candidates(spark):
    """Where every word is in many texts, the pairs to check do not grow with their square."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(rng.sample(words, 30))) for i in range(600)] + [(600, " ".join(words[:30])), (601, " ".join(words[:31]))]
    compared = []
    verified = neardup.verified
    try:
        neardup.verified = lambda pairs, *more: compared.append(pairs.count()) or verified(pairs, *more)
        pairs = neardup.near_duplicate_pairs(spark.createDataFrame(rows, "id long, text string")).collect()
    finally:
        neardup.verified = verified
    assert [(r["id_a"], r["id_b"]) for r in pairs] == [(600, 601)]
    assert compared[0] < 100


def _texts_and_one_copy(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(30))) for i in range(300)]
    return spark.createDataFrame([*rows, (300, rows[0][1] + " more")], "id long, text string")


def test_parts_of_one_set_are_not_joined(spark, monkeypatch):
    """Of the parts of token sets, only those that another set has are stored and joined."""
    kept, stored = {}, neardup.stored
    monkeypatch.setattr(neardup, "stored", lambda df, name="stored": kept.setdefault(name, stored(df, name)))
    links = neardup.near_duplicate_links(_texts_and_one_copy(spark)).collect()
    assert [(r["id_a"], r["id_b"]) for r in links] == [(0, 300)]
    assert 2 <= kept["set_parts"].count() < 50


def test_only_ids_of_matching_texts_are_moved(spark, monkeypatch):
    kept, stored = {}, neardup.stored
    monkeypatch.setattr(neardup, "stored", lambda df, name="stored": kept.setdefault(name, stored(df, name)))
    neardup.near_duplicate_links(_texts_and_one_copy(spark))
    assert {r["id"] for r in kept["set_members"].collect()} == {0, 300}


def test_bands_of_one_set_are_not_joined(spark, monkeypatch):
    joined, sharing = [], neardup.sharing_bands
    monkeypatch.setattr(neardup, "sharing_bands", lambda a, b: joined.append(a.count()) or sharing(a, b))
    pairs = neardup.near_duplicate_pairs_approx(_texts_and_one_copy(spark)).collect()
    assert [(r["id_a"], r["id_b"]) for r in pairs] == [(0, 300)]
    assert 2 <= joined[0] <= 2 * neardup.LSH_BANDS
