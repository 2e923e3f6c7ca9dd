"""Reading JSON-lines dump files, whole and as they land."""

from __future__ import annotations

import bz2
import gzip
import json

import pytest

from threadmill.plans import collect
from threadmill.sources.dump_files import read_dump_files

# Comments and posts made up for these tests.
POST = {
    "id": "p1", "title": "t", "author": "ann", "created_utc": 1514764800, "url": "u", "permalink": "/p", "selftext": "s",
    "gilded": 0, "score": 3, "over_18": False, "spoiler": False, "link_flair_text": None, "subreddit": "a",
    "subreddit_id": "t5_a",
}


def comment(i: int) -> str:
    return json.dumps({
        "id": f"c{i}", "author": "ann", "body": f"text {i}", "gilded": 0, "created_utc": 1514764800 + i, "link_id": "t3_p1",
        "parent_id": "t3_p1", "subreddit": "a", "subreddit_id": "t5_a", "permalink": "/c", "score": 1, "distinguished": None,
    })


def write(folder, name: str, lines: list[str]) -> None:
    folder.mkdir(exist_ok=True)
    data = "".join(f"{line}\n" for line in lines).encode()
    pack = {"gz": gzip.compress, "bz2": bz2.compress}.get(name.rpartition(".")[2], bytes)
    (folder / name).write_bytes(pack(data))


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path):
    lines = [f"{i} {'x' * (i % 97)}" if i % 5 else "" for i in range(3000)] + ["a\rb c", ""]
    for name in ("a.jsonl", "b.jsonl.gz", "c.jsonl.bz2"):
        write(tmp_path / "dumps", name, lines)
    want = {(f"{n}.jsonl", i, line) for n in "abc" for i, line in enumerate(lines, 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "7k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = [tuple(r) for r in read_dump_files(spark, str(tmp_path / "dumps")).collect()]
            assert len(rows) == len(want) and set(rows) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_import_returns_accepted_lines_of_both_kinds(spark, tmp_path):
    write(tmp_path / "comments", "comments-2018-01-000.jsonl.gz", ["", comment(1), "[1]", comment(2)])
    write(tmp_path / "posts", "posts-2018-01-000.jsonl", [json.dumps(POST), "{"])
    rows = collect.import_job(spark, str(tmp_path / "comments"), str(tmp_path / "posts"), str(tmp_path / "out")).collect()
    assert sorted((r["kind"], r["line_no"], r["text"]) for r in rows) == [
        ("comments", 2, "text 1"), ("comments", 4, "text 2"), ("posts", 1, "s"),
    ]
