"""Spoiler spans: the flag, extraction and the markup conversions."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from threadmill.functions import markup, spoilers

# One case for each way to write a span, then adjacent, unclosed and broken ones.
SPAN_CASES = [
    (">!hidden!<", [("hidden", None)]),
    ("[hidden](/spoiler)", [("hidden", None)]),
    ("[hidden](#spoiler)", [("hidden", None)]),
    ('[Topic](/s "hidden")', [("hidden", "Topic")]),
    ("[Topic](#s hidden)", [("hidden", "Topic")]),
    ("[Topic](/spoiler hidden words)", [("hidden words", "Topic")]),
    (">!first!<>!second!<", [("first", None), ("second", None)]),
    ("[x](/spoiler)\n\n>!y!<", [("x", None), ("y", None)]),
    ("", []),
    ("[page](/search)", []),
    (">!open", []),
    ("[bare](/s)", []),
    (">!two\nlines!<", []),
    ("[Topic](/S hidden)", []),
]


@pytest.mark.parametrize("text, expected", SPAN_CASES)
def test_spans(spark, text, expected):
    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(spoilers.spans(F.col("text")).alias("s"), spoilers.has_spoiler(F.col("text")).alias("f")).first()
    assert [(s["text"], s["topic"]) for s in row["s"]] == expected
    assert row["f"] == bool(expected)


def convert(spark, text, mode, classify):
    df = spark.createDataFrame([(text,)], "text string")
    return df.select(markup.convert_text(F.col("text"), mode, classify).alias("t")).first()["t"]


def test_four_modes(spark):
    text = "**a** >!b!<"
    assert convert(spark, text, "plain", "document") == "a b"
    assert convert(spark, text, "plain", "token") == "a <spoiler>b</spoiler>"
    assert convert(spark, text, "html", "document") == "<p><strong>a</strong> b</p>"
    assert convert(spark, text, "html", "token") == "<p><strong>a</strong> <spoiler>b</spoiler></p>"


def test_topic_attribute_kept(spark):
    assert convert(spark, "[Book](#s ends)", "html", "token") == '<p><spoiler topic="Book">ends</spoiler></p>'


def test_plain_text_keeps_hidden_words_and_source_symbols(spark):
    out = convert(spark, "x & y >!a < b!< and <b>bold</b>", "plain", "document")
    assert "a < b" in out and "x & y" in out
    assert "<b>" not in out


def test_strip_tags_rules(spark):
    html = "<p>Hi <B>there</B> <!-- <i>kept</i> --> a < b <br/>x</p>"
    df = spark.createDataFrame([(html,), (None,)], "html string")
    out = [r["t"] for r in df.select(markup.strip_tags(F.col("html")).alias("t")).collect()]
    assert out == ["Hi there <!-- <i>kept</i> --> a < b x", None]
    kept = df.select(markup.strip_tags(F.col("html"), keep=["b"]).alias("t")).first()["t"]
    assert kept == "Hi <B>there</B> <!-- <i>kept</i> --> a < b x"
    dropped = df.select(markup.strip_tags(F.col("html"), drop=["p"], remove_others=False).alias("t")).first()["t"]
    assert dropped == "Hi <B>there</B> <!-- <i>kept</i> --> a < b <br/>x"


def test_strip_tags_law_on_pages(spark, compare_dir):
    from threadmill.plans import queries

    rows = queries.strip_tags(spark, compare_dir).collect()
    import re

    for r in rows:
        if r["text"] is not None:
            outside = re.sub(r"<!--[\s\S]*?-->", "", r["text"])
            assert not re.search(r"</?[A-Za-z]", outside)


def test_plain_conversion_keeps_every_hidden_word(spark, compare_dir):
    import re

    from threadmill.plans import inputs

    c = inputs.comments(spark, compare_dir).where(spoilers.has_spoiler(F.col("text")))
    rows = c.select(spoilers.spans(F.col("text")).alias("s"), markup.convert_text(F.col("text")).alias("out")).collect()
    assert rows
    for r in rows:
        words = set(re.findall(r"\w+", r["out"]))
        for span in r["s"]:
            assert set(re.findall(r"\w+", span["text"])) <= words, (span["text"], r["out"])


@pytest.mark.parametrize(
    "text, expected",
    [
        ("[*Book*](#s ends)", "ends"),
        ("[site](http://a.b/_c_/d)", "site"),
        ("a <b>bold</b> & c", "a bold & c"),
        (">![name](http://host/killer)!<", "[name](http://host/killer)"),
        ("`*x*` and *y*", "*x* and y"),
    ],
)
def test_plain_text_is_clean(spark, text, expected):
    assert convert(spark, text, "plain", "document") == expected


@pytest.mark.parametrize("text", ["- a\n" * 5000, "a" + "\n" * 20000 + "b", "*" * 10000, "[" * 10000])
def test_long_repetitions_convert(spark, text):
    assert convert(spark, text, "plain", "token") is not None


def test_list_lines_share_one_list(spark):
    assert convert(spark, "- a\n- b\n\nc", "html", "document") == "<ul><li>a</li>\n<li>b</li></ul>\n<p>c</p>"


# Comments and phrases below are made up for the tests.


@pytest.mark.parametrize("text, expected", [
    (">!if a <b and b> c then he dies!<", "if a <b and b> c then he dies"),
    (">!x <i think she leaves> y!<", "x <i think she leaves> y"),
    ("<b class='x'>bold</b><br/> <A HREF=http://x>link</A>", "bold link"),
    ("\n \n\tfirst\n\n", "first"),
    ('`a*b*c` [l*i*nk](/x_y_z) [t*o*p](/s "h*i*d [a](b)")', "a*b*c link hid [a](b)"),
])
def test_plain_text_loses_tags_but_no_words(spark, text, expected):
    assert convert(spark, text, "plain", "document") == expected


def test_long_comments_convert_in_linear_time(spark):
    texts = ["*" * 55_000, "plain words, _marked_ or not; " * 1_800, "[a](b) `c*` " * 4_500, ">!a [b](c)!< " * 4_200, "**a ~~b ^(" * 5_500]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(1)
    start = time.monotonic()
    df.select(markup.convert_text(F.col("text"))).collect()
    assert time.monotonic() - start < 20  # the stars alone took twice as long in quadratic time


def test_markup_rules_skip_texts_without_their_marks(spark):
    plain, marked = "just words, no marks.", "# a\n- b *c* `d_e_` [f](/g) >!h!< ^i 1 < 2"
    rows = spark.createDataFrame([(1, plain), (2, marked), (3, None), (4, "")], "n int, text string")
    html = {r.n: r.html for r in rows.select("n", markup.render_markup(F.col("text")).alias("html")).collect()}
    assert html[1] == f"<p>{plain}</p>" and html[3] is None and html[4] == ""
    for part in ("<h1>a</h1>", "<li>b <em>c</em> <code>d_e_</code>", '<a href="/g">f</a>', '<span class="spoiler">h</span>', "<sup>i</sup>", "1 &lt; 2"):
        assert part in html[2]
