"""Distinct token sets, found without moving the sets that occur once."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadmill.operators.neardup import token_sets


def test_sets_that_occur_once_are_not_moved(spark, capsys):
    # Made-up texts: 200 different ones and three that hold the same words.
    texts = [(i, f"word{i} and more{i}") for i in range(200)] + [(900, "b a"), (901, "A  b"), (902, "a b b"), (903, " ")]
    sets, members = token_sets(spark.createDataFrame(texts, "id bigint, text string"))
    assert sets.count() == sets.select("set_id").distinct().count() == 201
    assert [r["tokens"] for r in sets.where(F.array_contains("tokens", "a")).collect()] == [["a", "b"]]
    assert members.count() == 203
    sets.explain()
    assert "Union" in capsys.readouterr().out  # one branch is read in place, the other is grouped
