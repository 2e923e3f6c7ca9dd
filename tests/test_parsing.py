"""Dump-line parsing: every reject reason and every conversion rule."""

from __future__ import annotations

import json

import pytest

from threadmill.sources import dumps

# A made-up comment in the dump format; the tests vary one key at a time.
BASE = {
    "id": "zz",
    "author": "user1",
    "body": "a\u0000b",
    "gilded": 0,
    "created_utc": "1514764800",
    "link_id": "t3_abc",
    "parent_id": "t1_2s",
    "subreddit": "src1",
    "subreddit_id": "t5_2s",
    "permalink": "/c/1295",
    "score": None,
    "distinguished": "moderator",
}


def line(**changes):
    obj = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            obj.pop(k, None)
        else:
            obj[k] = v
    return json.dumps(obj)


def parse(spark, lines):
    df = spark.createDataFrame([("f-2018-01-000.jsonl", i + 1, s) for i, s in enumerate(lines)], dumps_schema())
    return [r.asDict() for r in dumps.parse_comment_dump(df).orderBy("line_no").collect()]


def dumps_schema():
    from threadmill.schemas import DUMP_SCHEMA

    return DUMP_SCHEMA


def test_fixture_row_normalises(spark):
    (row,) = parse(spark, [line()])
    assert row["reason"] is None
    assert row["id"] == 1295
    assert row["text"] == "ab"
    assert row["post_id"] == 13368
    assert row["parent_comment_id"] == 100
    assert row["subreddit_id"] == 100
    assert row["score"] == 0
    assert row["created"].isoformat().startswith("2018-01-01T00:00")
    assert row["contains_spoiler"] is False


@pytest.mark.parametrize(
    "raw, reason",
    [
        ('{"id": "zz", "author": ', "not_json"),
        ("", "not_json"),
        ("   \t", "not_json"),
        ("[1, 2]", "not_json"),
        (line() + " trailing", "not_json"),
        (line() + "}", "not_json"),
        (line() + "]", "not_json"),
        ("{'id': 'x'}", "not_json"),
        (line(link_id=KeyError), "missing"),
        (line(body=None), "missing"),
        (line(author=None), "missing"),
        (line(id="a!b"), "bad_value"),
        (line(id="abcdefghijklm"), "bad_value"),
        (line(id="abc\n"), "bad_value"),
        (line(created_utc="1514764800\n"), "bad_value"),
        (line(score="7\n"), "bad_value"),
        (line(created_utc="2018-01-01"), "bad_value"),
        (line(gilded="1"), "bad_value"),
        (line(score="x"), "bad_value"),
        (line(author=5), "bad_value"),
        (line(distinguished=3), "bad_value"),
    ],
)
def test_reject_reasons(spark, raw, reason):
    (row,) = parse(spark, [raw])
    assert row["reason"] == reason


def test_conversions(spark):
    rows = parse(
        spark,
        [
            line(id=12345, gilded=True, created_utc=1514764800.9, score="-7"),
            line(parent_id="t3_abc", score=2.9, gilded=False),
            line(score=""),
            line(score=False),
            line(id="t1_ZZ", distinguished=None),
        ],
    )
    assert [r["reason"] for r in rows] == [None] * 5
    assert rows[0]["id"] == int("12345", 36) and rows[0]["gilded"] == 1 and rows[0]["score"] == -7
    assert rows[0]["created"].timestamp() == 1514764800
    assert rows[1]["parent_comment_id"] is None and rows[1]["score"] == 2 and rows[1]["gilded"] == 0
    assert rows[2]["score"] == 0 and rows[3]["score"] == 0
    assert rows[4]["id"] == 1295 and rows[4]["distinguished"] is None


def post(**changes):
    obj = {"id": "abc", "url": "u", "permalink": "p", "created_utc": 1514764800, "title": "t"}
    obj.update(changes)
    return json.dumps({k: v for k, v in obj.items() if v is not KeyError})


def test_post_rules(spark):
    from threadmill.schemas import DUMP_SCHEMA

    lines = [
        post(),
        post(selftext=None),
        post(title=None),
        post(id="t3_abc"),
        post(over_18=None, spoiler=True, subreddit_id=""),
        post(subreddit_id="t5_2s", score="12"),
    ]
    df = spark.createDataFrame([("p", i + 1, s) for i, s in enumerate(lines)], DUMP_SCHEMA)
    rows = [r.asDict() for r in dumps.parse_post_dump(df).orderBy("line_no").collect()]
    assert rows[0]["reason"] is None and rows[0]["selftext"] == "" and rows[0]["over_18"] is False
    assert rows[1]["reason"] == "missing" and rows[2]["reason"] == "missing"
    assert rows[3]["reason"] == "bad_value"
    assert rows[4]["spoiler"] is True and rows[4]["over_18"] is False and rows[4]["subreddit_id"] is None
    assert rows[5]["subreddit_id"] == 100 and rows[5]["score"] == 12


def test_accepted_plus_rejected_is_every_line(spark, compare_dir):
    from threadmill.plans import inputs

    dump = inputs.comment_dump(spark, compare_dir)
    accepted = dumps.normalize_comments(dump).select("dump_file", "line_no")
    rejected = dumps.reject_malformed_comments(dump).select("dump_file", "line_no")
    assert accepted.count() + rejected.count() == dump.count()
    assert accepted.intersect(rejected).count() == 0


def test_repeated_key_keeps_the_last_value(spark):
    (row,) = parse(spark, [line()[:-1] + ', "author": "user2", "edited": 1, "edited": 2}'])
    assert row["reason"] is None and row["author"] == "user2"
