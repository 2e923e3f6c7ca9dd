"""Copied passages, totals of threads and near duplicates of new files on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from threadmill.operators import graphs, neardup, passages
from threadmill.plans import near_index
from threadmill.session import run_dir

POST = {"link_id": "t3_1", "parent_id": "t3_1", "subreddit": "s", "subreddit_id": "t5_1", "gilded": 0}
WORDS = [a + b for a in "ka lo mi nu pe".split() for b in "ba de fi go".split()]


def comment_line(i, text):
    return json.dumps({"id": str(i), "author": "a", "body": text, "created_utc": 1_514_800_000 + i, **POST})


def plain_passages(rows, least):
    """``(file, line) -> (copied, longest, start, first_id)`` by comparing every run of every length."""
    texts = [(f, n, i, c, t.lower().split()) for f, n, i, c, t in rows]
    holders = {}
    for row in texts:
        words = row[4]
        for start in range(len(words)):
            for end in range(start + least, len(words) + 1):
                holders.setdefault(tuple(words[start:end]), set()).add((row[3], row[2]))
    out = {}
    for f, n, _, _, words in texts:
        shared = [
            (start - end, start, tuple(words[start:end]))
            for start in range(len(words))
            for end in range(start + least, len(words) + 1)
            if len({i for _, i in holders[tuple(words[start:end])]}) > 1
        ]
        if shared:
            length, start, passage = min(shared)
            copied = {k for size, s, _ in shared for k in range(s, s - size)}
            out[f, n] = (len(copied), -length, start, min(holders[passage])[1])
    return out


def test_copied_passages_equal_brute_force(spark):
    rng = random.Random(3)

    def prose(n):
        return " ".join(rng.choice(WORDS) for _ in range(n))

    line, quote = prose(9), prose(25)
    texts = [prose(rng.randint(0, 30)) for _ in range(20)]
    texts += [f"{prose(rng.randint(0, 6))} {line.upper()}\n{prose(rng.randint(0, 6))}" for _ in range(60)]
    for _ in range(30):
        start = rng.randint(0, 15)
        texts.append(" ".join([prose(3), *quote.split()[start : start + rng.randint(4, 12)], prose(2)]))
    # Repetitive texts, alone and with other words around.
    texts += ["ha " * n + tail for n in (5, 9, 14, 30) for tail in ("", "so " + line)] + ["ha ho " * 8, "ho ha " * 11 + "x", "", " "]
    rows = [("f", k, rng.randint(1, 90), dt.datetime(2018, 1, rng.randint(1, 28)), t) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "dump_file string, line_no long, id long, created timestamp, text string")
    for least in (6, 20):
        found = passages.copied_passages(table, least).collect()
        got = {(r["dump_file"], r["line_no"]): (r["copied"], r["longest"], r["start"], r["first_id"]) for r in found}
        expected = plain_passages(rows, least)
        assert got == expected and len(found) == len(got) and got


def test_totals_below_equal_a_walk_up(spark):
    rng = random.Random(4)
    parent = {i: rng.choice([None, 10_000, *range(max(0, i - 12), i)]) for i in range(1, 400)}
    parent |= {500: 502, 501: 500, 502: 501, 503: 500, 504: 503, 505: 505}  # two cycles and a branch into one
    nodes = [(i, p, i % 3) for i, p in parent.items()]
    below, weights = {}, {}
    for i, _, w in nodes:
        up, seen = parent[i], {i}
        while up is not None and up not in seen:
            below[up], weights[up] = below.get(up, 0) + 1, weights.get(up, 0) + w
            seen.add(up)
            up = parent.get(up)
    found = graphs.totals_below(spark.createDataFrame(nodes, "id long, parent_id long, w long"), ["w"]).collect()
    children = {p: sum(q == p for q in parent.values()) for p in parent.values() if p is not None}
    assert {r["id"]: r["children"] for r in found} == children
    cycle = {500, 501, 502, 505}
    assert {r["id"]: (r["below"], r["w"]) for r in found} == {
        i: (None, None) if i in cycle else (below[i], weights[i]) for i in children
    }


def test_totals_below_a_long_chain(spark):
    chain = spark.range(1, 100_001).select("id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent_id"))
    found = graphs.totals_below(chain, [])
    assert found.where("below != 100000 - id OR children != 1").count() == 0 and found.count() == 99_999
    assert graphs.totals_below(chain.where("id = 1"), []).collect() == []


def test_files_one_by_one_find_the_pairs_of_one_run(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        words = rng.sample(WORDS, 14) + [f"w{rng.randint(0, 999)}" for _ in range(12)]
        texts.append(words)
        texts += [words[:k] + words[k + 1 :] for k in rng.sample(range(26), 2)] + [words[::-1]]
    texts += [texts[0], ["short"], ["short", "short"]]  # the first text repeats, so its comments leave
    rng.shuffle(texts)
    lines = [(f"comments-2018-0{1 + k % 3}-000.jsonl", k, comment_line(k + 1, " ".join(t))) for k, t in enumerate(texts)]
    dump = spark.createDataFrame(lines, "dump_file string, line_no long, line string")
    root = run_dir(spark, "near-index")
    files = sorted({f for f, _, _ in lines}, reverse=True)
    for n in range(1, 4):
        found = near_index.match_new_files(dump.where(F.col("dump_file").isin(files[:n])), root)
    assert found.count() and near_index.match_new_files(dump, root).collect() == []
    counts = {tuple(t): texts.count(t) for t in texts}
    rows = [(int(str(k + 1), 36), " ".join(t)) for k, t in enumerate(texts) if counts[tuple(t)] == 1]
    expected = neardup.near_duplicate_pairs(spark.createDataFrame(rows, "id long, text string")).collect()
    assert set(near_index.near_duplicates_found(spark, root).collect()) == set(expected) and len(expected) > 40


def test_new_files_meet_only_stored_comments_that_share_a_band(spark, monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) for _ in range(60)]
    lines = [("comments-2018-01-000.jsonl", i, comment_line(i, t)) for i, t in enumerate(texts, 1)]
    late = ("comments-2018-02-000.jsonl", 1, comment_line(99, texts[0] + " more"))
    schema = "dump_file string, line_no long, line string"
    root = run_dir(spark, "test_bands")
    assert near_index.match_new_files(spark.createDataFrame(lines, schema), root).count() == 0
    joined, sharing = [], neardup.sharing_bands
    monkeypatch.setattr(neardup, "sharing_bands", lambda a, b: joined.append(b.count()) or sharing(a, b))
    found = near_index.match_new_files(spark.createDataFrame([*lines, late], schema), root).collect()
    assert len(found) == 1 and 2 <= joined[0] <= 2 * neardup.LSH_BANDS


def test_texts_without_a_shared_mark_are_not_moved(spark, monkeypatch):
    """A filter known to every task leaves them out before any join by row."""
    read, map_rows = [], passages._map_rows
    monkeypatch.setattr(passages, "_map_rows", lambda rows, *more: read.append(rows) or map_rows(rows, *more))
    rows = [("f", i, i, dt.datetime(2018, 1, 1), " ".join(f"{w}{i % 9}" for w in WORDS)) for i in range(10)]
    table = spark.createDataFrame(rows, "dump_file string, line_no long, id long, created timestamp, text string")
    assert sorted(r["id"] for r in passages.copied_passages(table).collect()) == [0, 9]
    assert "bit_or" in read[1]._jdf.queryExecution().optimizedPlan().toString()
