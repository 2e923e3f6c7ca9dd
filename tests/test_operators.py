"""Filters, duplicates, statistics, sampling and graph jobs on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations


from threadmill.operators import dedup, filters, graphs, neardup, stats
from threadmill.schemas import COMMENT_SCHEMA

UTC = dt.timezone.utc


def comments(spark, rows):
    """Comments from dicts of the columns that matter; the rest get defaults."""
    full = []
    for i, r in enumerate(rows):
        base = {
            "dump_file": "comments-2018-01-000.jsonl",
            "line_no": i + 1,
            "id": i + 1,
            "author": "user1",
            "distinguished": None,
            "text": f"text {i}",
            "gilded": 0,
            "created": dt.datetime(2018, 1, 1, tzinfo=UTC),
            "permalink": None,
            "score": 5,
            "post_id": 1,
            "contains_spoiler": False,
            "parent_comment_id": None,
            "subreddit": "x",
            "subreddit_id": 1,
        }
        base.update(r)
        full.append(tuple(base[f.name] for f in COMMENT_SCHEMA.fields))
    return spark.createDataFrame(full, COMMENT_SCHEMA)


def test_exact_dedup_leaves_no_survivor(spark):
    df = comments(spark, [{"text": "a"}, {"text": "a"}, {"text": "A"}, {"text": "b"}, {"id": 1, "text": "c"}])
    assert sorted(r["id"] for r in dedup.exact_duplicate_ids(df).collect()) == [1, 2]
    assert sorted(r["text"] for r in dedup.drop_exact_duplicates(df).collect()) == ["A", "b"]


def test_tombstones_and_link_text(spark):
    df = comments(
        spark,
        [
            {"author": "[deleted]", "text": "[removed]"},
            {"author": "user1", "text": "[removed]"},
            {"text": "()[x]"},
            {"text": "[](/x)"},
            {"text": " ()[x]"},
        ],
    )
    assert filters.drop_tombstones(df).count() == 4
    assert sorted(r["text"] for r in filters.drop_empty_link_text(df).collect()) == [" ()[x]", "[](/x)", "[removed]", "[removed]"]


def test_eligible_posts_titles_and_semi_join(spark):
    posts = spark.createDataFrame(
        [(1, "Spoilers", False, False, "x"), (2, "no spoiler", False, False, "x"), (3, "SPOILER", False, False, "x"),
         (3, "SPOILER", False, False, "x"), (4, "ok", True, False, "x"), (5, "ok", False, False, None)],
        "id long, title string, spoiler boolean, over_18 boolean, subreddit string",
    )
    names = spark.createDataFrame([("x",)], "name string")
    e = filters.eligible_posts(posts, names)
    assert [r["id"] for r in e.collect()] == [3]
    c = comments(spark, [{"post_id": 3}, {"post_id": 1}])
    assert filters.comments_in_eligible_posts(c, e).count() == 1


def test_matrix_example(spark):
    jan, feb = dt.datetime(2018, 1, 5, tzinfo=UTC), dt.datetime(2018, 2, 5, tzinfo=UTC)
    rows = [{"subreddit": "x", "created": jan}] * 3 + [{"subreddit": "y", "created": jan}, {"subreddit": "z", "created": jan}]
    rows += [{"subreddit": "y", "created": feb}] * 2
    counts = stats.monthly_community_counts(comments(spark, rows))
    wide, names = stats.monthly_matrix_wide(counts, stats.leader_communities(counts, 1))
    assert names == ["x", "y"]
    got = sorted((r["month"].month, r["subreddit"] or "", r["count"]) for r in stats.monthly_matrix_long(wide, names).collect())
    assert got == [(1, "", 1), (1, "x", 3), (1, "y", 1), (2, "", 0), (2, "x", 0), (2, "y", 2)]


def _jaccard_pairs(texts: dict[int, str], max_distance: float):
    sets = {i: set(t.lower().split()) for i, t in texts.items()}
    out = {}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b]:
            inter, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if (union - inter) * 1000 < max_distance * 1000 * union:
                out[(a, b)] = 1 - inter / union
    return out


def test_near_duplicate_pairs_against_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    texts = {}
    for i in range(1, 160):
        base = rng.sample(words, rng.randint(1, 12))
        texts[i] = " ".join(base)
    texts[200] = "a a b"
    texts[201] = "B  A"
    texts[202] = "   "
    # Nine shared of ten distinct tokens: distance exactly 0.1, never paired at 0.1.
    texts[203] = " ".join(f"q{i}" for i in range(9)) + " r1"
    texts[204] = " ".join(f"q{i}" for i in range(9))
    df = spark.createDataFrame(list(texts.items()), "id long, text string")
    for d in (0.1, 0.5, 0.9):
        want = _jaccard_pairs(texts, d)
        got = {(r["id_a"], r["id_b"]): r["distance"] for r in neardup.near_duplicate_pairs(df, d).collect()}
        assert set(got) == set(want), d
        assert all(abs(got[k] - want[k]) < 1e-12 for k in got)
    got = {(r["id_a"], r["id_b"]) for r in neardup.near_duplicate_pairs(df, 0.1).collect()}
    assert (200, 201) in got and (203, 204) not in got
    approx = {(r["id_a"], r["id_b"]) for r in neardup.near_duplicate_pairs_approx(df, 0.1).collect()}
    assert approx <= got and len(approx) >= 0.99 * len(got)


def test_links_connect_what_pairs_connect(spark):
    """Id 6 has two texts that match, but an id never pairs with itself."""
    rows = [(1, "a b c"), (2, "c b a"), (3, "a b c d"), (4, "x"), (5, "y z"), (6, "k l m"), (6, "k l m n"), (7, "p q"), (7, "q p r"), (8, "r q p")]
    df = spark.createDataFrame(rows, "id long, text string")
    pairs, links = neardup.near_duplicate_pairs(df, 0.5), neardup.near_duplicate_links(df, 0.5)
    groups = [{tuple(r) for r in graphs.connected_components(edges).collect()} for edges in (pairs, links)]
    assert groups[0] == groups[1] == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (7, 7, 2), (8, 7, 2)}
    assert links.count() <= pairs.count()


def test_near_dedup_partitions_rows(spark):
    df = comments(spark, [{"text": "x y z"}, {"text": "X  y z"}, {"text": "  "}, {"text": "other words"}])
    ids = neardup.near_duplicate_ids(neardup.near_duplicate_pairs(df.select("id", "text")))
    kept = {r["id"] for r in neardup.near_dedup(df, ids).collect()}
    members = {r["id"] for r in neardup.near_duplicate_members(df, ids).collect()}
    assert kept == {3, 4} and members == {1, 2}


def test_token_vocabulary_counts(spark):
    rows = spark.createDataFrame([("f", 1, 1, ["b", "a", "b"]), ("f", 2, 2, ["b"])], "dump_file string, line_no long, id long, tokens array<string>")
    got = {r["token"]: (r["term_count"], r["doc_count"], r["rank"]) for r in neardup.token_vocabulary(rows).collect()}
    assert got == {"b": (3, 2, 1), "a": (1, 1, 2)}


def test_connected_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 6), (7, 8), (8, 9), (3, 4)], "id_a long, id_b long")
    got = {r["id"]: (r["cluster_id"], r["size"]) for r in graphs.connected_components(edges).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 2), 6: (5, 2), 7: (7, 3), 8: (7, 3), 9: (7, 3)}


def test_reply_depth(spark):
    nodes = spark.createDataFrame(
        [(1, None, 0), (2, 1, 0), (3, 2, 0), (4, 3, 0), (5, 99, 0), (6, 5, 0), (7, 8, 0), (8, 7, 0), (9, 8, 0)],
        "id long, parent_id long, post_id long",
    )
    got = {r["id"]: (r["depth"], r["root_id"], r["broken"]) for r in graphs.reply_depth(nodes).collect()}
    assert got[4] == (3, 1, False) and got[1] == (0, 1, False)
    assert got[5] == (None, 5, True) and got[6] == (None, 5, True)
    assert got[9] == (None, None, True) and got[7] == (None, None, True)
