"""What the export, negatives and min-hash jobs write, on comments and posts made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from threadmill.operators import neardup
from threadmill.plans import collect, export
from threadmill.session import run_dir
from threadmill.sources.dumps import normalize_comments

START = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
DUMP = "dump_file string, line_no long, line string"


def comments(spark, texts, seconds=None, **more):
    rows = []
    for i, text in enumerate(texts):
        at = int(START.timestamp()) + (seconds[i] if seconds else i)
        row = {"id": f"c{i}", "author": "ann", "body": text, "gilded": 0, "created_utc": at, "link_id": "t3_p1", "score": 5}
        row |= {"parent_id": "t3_p1", "subreddit": "a", "subreddit_id": "t5_a", "permalink": f"/{i}"} | more
        rows.append(("comments-2018-01-000.jsonl", i, json.dumps(row)))
    return spark.createDataFrame(rows, DUMP)


def texts_of(n):
    return [f"{'**bold**' if i % 2 else '>!hidden!<'} comment number {i}" for i in range(n)]


def test_temporal_export_cuts_at_exact_times(spark):
    seconds = [i // 2 for i in range(40)]  # every time twice, so a cut may not part them
    table = normalize_comments(comments(spark, texts_of(40), seconds))
    out = run_dir(spark, "test_exports")
    rows = export.export_dataset([table], out, temporal=True).collect()
    split = {int(r["permalink"][1:]): r["split"] for r in rows}
    # The 28th of 40 times is second 13, the 32nd second 15.
    assert split == {i: "train" if s <= 13 else "dev" if s <= 15 else "test" for i, s in enumerate(seconds)}
    for r in rows:
        i = int(r["permalink"][1:])
        assert r["text"] == f"{'bold' if i % 2 else 'hidden'} comment number {i}" and r["spoiler"] == (i % 2 == 0)
    summary = {(r["split"], r["spoiler"]): r for r in export.dataset_split_summary(spark.createDataFrame(rows)).collect()}
    assert {k: r["rows"] for k, r in summary.items()} == {
        ("train", True): 14, ("train", False): 14, ("dev", True): 2, ("dev", False): 2, ("test", True): 4, ("test", False): 4,
    }
    assert summary["dev", True]["first_created"].minute == 0 and summary["dev", True]["first_created"].second == 14


def test_random_export_has_the_stated_shares(spark):
    table = normalize_comments(comments(spark, texts_of(3000)))
    counts = {r["split"]: r["count"] for r in export.export_dataset([table]).groupBy("split").count().collect()}
    assert sum(counts.values()) == 3000
    for name, share in (("train", 0.7), ("dev", 0.1), ("test", 0.2)):
        assert abs(counts[name] - 3000 * share) < 4 * (3000 * share * (1 - share)) ** 0.5


def test_deduplicated_export_drops_every_near_duplicate(spark):
    words = [f"word{i}" for i in range(30)]
    texts = [" ".join(words), " ".join([*words, "more"]), " ".join(words[:20]), "something else"]
    kept = export.export_dataset([normalize_comments(comments(spark, texts))], deduplicate=True).collect()
    assert {r["permalink"] for r in kept} == {"/2", "/3"}


def test_negatives_job_matches_positives(spark):
    dump = comments(spark, [f">!ending {i}!<" for i in range(5)] + [f"ordinary text {i}" for i in range(200)])
    post = {"id": "p1", "title": "t", "author": "a", "created_utc": 1514764800, "url": "u", "permalink": "/", "selftext": ""}
    post |= {"gilded": 0, "score": 1, "over_18": False, "spoiler": False, "link_flair_text": None, "subreddit": "a", "subreddit_id": "t5_a"}
    posts = spark.createDataFrame([("posts-2018-01-000.jsonl", 1, json.dumps(post))], DUMP)
    names = spark.createDataFrame([(1, " a\r")], "line_no long, line string")
    out = run_dir(spark, "test_exports")
    assert collect.positives_job(spark, dump, posts, names, f"{out}/p").count() == 5
    found = [
        {r["permalink"]: r["text"] for r in collect.negatives_job(spark, dump, posts, names, f"{out}/p/positives", f"{out}/{k}", **more).collect()}
        for k, more in enumerate([{}, {"ingested_dir": f"{out}/p"}])
    ]
    assert found[0] == found[1] and 0 < len(found[0]) < 20
    assert all(text == f"ordinary text {int(link[1:]) - 5}" for link, text in found[0].items())


def test_signatures_hold_the_smallest_hashes(spark):
    table = normalize_comments(comments(spark, ["b a b", "a", "c B", ""]))
    found = neardup.minhash_signatures(neardup.comment_tokens(table)).collect()
    hashes = [F.xxhash64(F.lit(1), F.lit(i), F.col("t")) for i in range(10)]
    known = {r["t"]: r[1:] for r in spark.createDataFrame([(t,) for t in "abc"], "t string").select("t", *hashes).collect()}
    expected = {i: [min(h) for h in zip(*(known[t] for t in words))] for i, words in enumerate(["ab", "a", "bc"])}
    assert {r["line_no"]: list(r["signature"]) for r in found} == expected
