"""Splits, scores, refreshes and related communities, on comments and posts made up for the tests."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import functions as F

from threadmill.operators import communities, group_split
from threadmill.plans import collect, refresh
from threadmill.session import run_dir
from threadmill.sources.dumps import normalize_comments, normalize_posts

DUMP = "dump_file string, line_no long, line string"
TOKENS = "dump_file string, line_no long, id long, spoiler boolean, tokens array<string>, split string"


def plain_groups(rows):
    """``id -> smallest related id`` by comparing all rows with each other until nothing changes."""
    group = {i: i for i, _, _ in rows}
    while True:
        before = dict(group)
        for i, post, a in rows:
            for j, other, b in rows:
                near = a and b and 10 * len(a & b) > 9 * len(a | b)
                if post == other or near:
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            return group


def test_splits_share_no_post_and_no_near_duplicate(spark):
    rng = random.Random(1)
    base = [{f"w{k}_{n}" for n in range(30)} for k in range(12)]
    rows = []
    for k in range(150):
        words = set(rng.choice(base)) if rng.random() < 0.3 else {f"u{k}_{n}" for n in range(5)}
        rows.append((rng.randint(1, 400), rng.randint(1, 90), words | ({f"x{k}"} if rng.random() < 0.5 else set())))
    rows += [(900 + k, 500, set()) for k in range(40)]  # one busy post, without tokens
    table = spark.createDataFrame([(i, p, " ".join(sorted(w))) for i, p, w in rows], "id long, post_id long, text string")
    expected = plain_groups(rows)
    runs = []
    for ordered in (table, table.orderBy(F.desc("text"))):
        split = group_split.split_by_group(group_split.related_groups(ordered, table)).collect()
        runs.append({r["id"]: (r["group_id"], r["split"]) for r in split})
        assert len(split) == len(runs[-1])
    assert runs[0] == runs[1] and {i: g for i, (g, _) in runs[0].items()} == expected
    groups = {}
    for i, _, _ in rows:
        groups.setdefault(runs[0][i], []).append(i)
    assert len({g for g, _ in groups}) == len(groups) > 20
    largest = max(map(len, groups.values()))
    for name, share in (("train", 0.7), ("dev", 0.1), ("test", 0.2)):
        held = sum(len(ids) for (_, split), ids in groups.items() if split == name)
        assert abs(held - share * len(rows)) <= largest


def test_no_examples_give_no_splits(spark):
    none = spark.createDataFrame([], "id long, post_id long, text string")
    assert group_split.split_by_group(group_split.related_groups(none, none)).collect() == []


def token_rows(spark, rng, flip_test=False):
    rows = []
    for k in range(400):
        split = "train" if k < 280 else "dev" if k < 320 else "test"
        spoiler = rng.random() < 0.3
        tokens = [f"w{rng.randint(0, 60)}" for _ in range(rng.randint(0, 12))]
        tokens += ["dies"] if spoiler and (split == "train" or rng.random() < 0.7) else []
        rows.append(("f", k, k, spoiler != (flip_test and split == "test"), tokens, split))
    rows += [("g", k, k, k == 1, tokens, "test") for k, tokens in enumerate([["he", "dies"], ["he", "dies"], [], ["new"]])]
    return spark.createDataFrame(rows, TOKENS)


def test_samples_of_large_communities_keep_similarity(spark):
    """Communities of 2,000 to 40,000 authors, sampled down to 25,000 at most."""
    people = spark.range(60_000).select(F.concat(F.lit("user"), "id").alias("author"), "id")
    spans = [("a", 0, 40_000), ("b", 20_000, 60_000), ("c", 0, 2_000), ("d", 39_000, 41_000), ("e", 59_990, 60_000)]
    ranges = spark.createDataFrame(spans, "subreddit string, low long, high long")
    comments = people.join(ranges, F.expr("id >= low AND id < high")).select("subreddit", "author")
    comments = comments.union(comments)  # how often someone writes does not matter
    names = spark.createDataFrame([("a",)], "name string")
    exact = {}
    for x, low, high in spans:
        for y, other_low, other_high in spans:
            shared = max(0, min(high, other_high) - max(low, other_low))
            similarity = shared / math.sqrt((high - low) * (other_high - other_low))
            if x < y and similarity >= 0.1:
                exact[x, y] = similarity
    found = communities.related_communities(comments, names, sampled_shared=250).collect()
    assert {(r["subreddit_a"], r["subreddit_b"]) for r in found} == set(exact) and len(exact) == 4
    for r in found:
        assert abs(r["similarity"] / exact[r["subreddit_a"], r["subreddit_b"]] - 1) < 0.1
        assert (r["listed_a"], r["listed_b"]) == (r["subreddit_a"] == "a", False)


def test_an_author_of_many_communities_is_split(spark, monkeypatch):
    monkeypatch.setattr(communities, "BLOCK", 7)
    rows = [(f"s{k:02}", author) for k in range(40) for author in ("everywhere", f"only{k}")]
    rows += [("t", "[deleted]"), ("u", "[deleted]"), ("t", "AutoModerator"), ("u", "AutoModerator")]
    names = spark.createDataFrame([], "name string")
    found = communities.related_communities(spark.createDataFrame(rows, "subreddit string, author string"), names).collect()
    assert len(found) == len({(r["subreddit_a"], r["subreddit_b"]) for r in found}) == 40 * 39 // 2
    assert {round(r["similarity"], 9) for r in found} == {0.5}


def test_refreshing_file_by_file_ends_at_the_same_examples(spark):
    rng = random.Random(6)
    comment_lines, post_lines = [], []
    for k in range(60):
        text = rng.choice([">!he dies!<", "well"]) + f" {rng.randint(0, 45)}"
        row = {"id": str(k % 50), "author": "ann", "body": text, "gilded": 0, "created_utc": 1_514_800_000 + k, "score": 5}
        row |= {"link_id": f"t3_{k % 6}", "parent_id": f"t3_{k % 6}", "subreddit": "a", "subreddit_id": "t5_a", "permalink": "/"}
        comment_lines.append((f"comments-2018-0{1 + k % 3}-000.jsonl", k, json.dumps(row)))
    for k in range(6):
        row = {"id": str(k), "title": "t", "author": "a", "created_utc": 1514764800, "url": "u", "permalink": "/", "selftext": ""}
        row |= {"gilded": 0, "score": 1, "over_18": k == 5, "spoiler": False, "link_flair_text": None, "subreddit": "a"}
        post_lines.append((f"posts-2018-0{1 + k % 2}-000.jsonl", k, json.dumps(row | {"subreddit_id": "t5_a"})))
    comments, posts = spark.createDataFrame(comment_lines, DUMP), spark.createDataFrame(post_lines, DUMP)
    names = spark.createDataFrame([("a",)], "name string")
    d, p = normalize_comments(comments), normalize_posts(posts)
    d = d.join(d.groupBy("text").count().where("count > 1").join(d, "text").select("id"), "id", "left_anti")
    d = d.select(*normalize_comments(comments).columns)
    expected = collect.positive_examples(d, p, names).unionByName(collect.negative_pool(d, p, names))
    expected = set(expected.select(*d.columns).collect())

    root, changes = run_dir(spark, "test_examples"), []
    # Comments before their posts, posts before their comments, and nothing new at the end.
    for c, q in (((2,), ()), ((2,), (1,)), ((2, 3), (1,)), ((1, 2, 3), (1, 2)), ((1, 2, 3), (1, 2))):
        some = comments.where(F.col("dump_file").isin([f"comments-2018-0{n}-000.jsonl" for n in c]))
        more = posts.where(F.col("dump_file").isin([f"posts-2018-0{n}-000.jsonl" for n in q]))
        changes.append([r["change"] for r in refresh.refresh_examples(some, more, names, root).collect()])
    assert not changes[0] and not changes[-1] and changes[1] and "removed" in changes[2] + changes[3]
    assert set(refresh.stored_examples(spark, root).select(*d.columns).collect()) == expected and len(expected) > 10


def test_only_texts_of_examples_are_moved(spark, monkeypatch):
    """A filter known to every task leaves the other comments out before any join by id."""
    compared, links = [], group_split.near_duplicate_links
    monkeypatch.setattr(group_split, "near_duplicate_links", lambda texts, *more: compared.append(texts) or links(texts, *more))
    table = spark.createDataFrame([(i, i, f"{'a b c d e f g h i j k l'} {i // 3}") for i in range(9)], "id long, post_id long, text string")
    groups = group_split.related_groups(table.where("id % 3 < 2"), table).collect()
    assert {r["id"]: r["group_id"] for r in groups} == {i: i // 3 * 3 for i in range(9) if i % 3 < 2}
    assert "bit_or" in compared[0]._jdf.queryExecution().optimizedPlan().toString()
