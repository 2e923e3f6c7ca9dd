"""Corpus operators on small rows made up for the tests, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadmill.llm import contamination, html_text, jaccard, language, packing, quality, toxicity, warc
from threadmill.llm.fingerprints import compare_fingerprints
from threadmill.llm.token_counts import count_tokens

WORDS = [a + b for a in "ka lo mi nu pe ra si to vu ze".split() for b in "ba de fi go hu na".split()]
# Texts that every operator must take: null, empty, blank, one word, repeated rows and other scripts.
ODD_TEXTS = [None, "", " \n\t", "word", "word", "漢字 テスト", "naïve Ünï İ \x1c <|endoftext|>!", "a" * 5000]
SCHEMA = "doc_id long, text string, score string, word string, lang string"


def prose(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_counts_equal_the_library(spark, tokenizer_path):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("theando's THE0.,!é́漢 \n") for _ in range(60)) for _ in range(300)]
    texts.append(prose(rng, 30_000))  # longer than a chunk
    rows = {r["doc_id"]: r for r in count_tokens(documents(spark, texts), tokenizer_path).collect()}
    for i, ids in enumerate(encoded(tokenizer_path, texts)):
        assert rows[i]["n_tokens"] == len(ids) and rows[i]["over_limit"] == (len(ids) > 2048)
        assert rows[i]["n_bytes"] == len((texts[i] or "").encode())


def test_packing_is_a_round_trip(spark, tokenizer_path):
    rng = random.Random(2)
    texts = ODD_TEXTS + [prose(rng, rng.randint(1, 60)) for _ in range(200)]
    rows = packing.pack_documents(documents(spark, texts), tokenizer_path, capacity=64).collect()
    pieces = defaultdict(dict)
    sequences = defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, ids in enumerate(encoded(tokenizer_path, texts)):
        ids = np.array([*ids, 0], "<u4")
        found = [pieces[i][k] for k in range(len(pieces[i]))]
        assert [r["start"] for r in found] == list(range(0, len(ids), 64))
        assert [r["ids_crc32"] for r in found] == [zlib.crc32(ids[r["start"] :][:64].tobytes()) for r in found]
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) + 2


def test_packing_tries_every_pair_and_triple():
    counts = {n: 1 for n in (1000, 999, 700, 600, 449, 348, 200, 48)} | {900: 2}
    slots = packing.packing_plan(counts)
    assert sorted(s.length for s in slots) == sorted([*counts, 900])
    assert {s.sequence for s in slots} == {0, 1, 2}


def brute_components(texts):
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((label[i], label[j]), reverse=True)
                label = [new if x == old else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label)]


def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    line = prose(rng, 12)
    for _ in range(25):
        words = prose(rng, rng.randint(5, 120)).split()
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 9)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
        texts.append(line + "\n" + prose(rng, 15))
    expected = brute_components(texts)

    def found():
        rows = jaccard.group_near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
        return [(r["n_shingles"], r["component_id"]) for r in rows]

    assert found() == expected
    # Small limits take the ways of common shingles and of regions cut into blocks.
    monkeypatch.setattr(jaccard, "COMMON", 3)
    monkeypatch.setattr(jaccard, "REGION_SHINGLES", 100)
    assert found() == expected


def test_fingerprints_follow_the_texts(spark):
    rng = random.Random(4)
    texts = [t for t in ODD_TEXTS if t != "naïve"] + [prose(rng, 300) for _ in range(12)]
    texts.append(texts[-1])
    rows = {r["doc_id"]: r for r in compare_fingerprints(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_edited"] <= 1 and rows[i]["n_chars"] == len(text)
    last = len(texts) - 1
    assert rows[last]["fingerprint"] == rows[last - 1]["fingerprint"] and rows[last]["near_next"] == 1
    assert 0.15 < rows[last - 2]["near_edited"] < 0.7 and rows[last - 2]["near_next"] < 0.1


def test_fingerprints_of_short_texts_share_their_kept_half(spark):
    rng = random.Random(7)
    rows = compare_fingerprints(documents(spark, [prose(rng, n) for n in range(30, 71)])).collect()
    assert len(rows) == 41 and min(r["near_edited"] for r in rows) > 0


def test_benchmark_copies_within_the_error_budget(spark):
    rng = random.Random(5)
    items = [prose(rng, 30) for _ in range(5)] + [None, " ", "word"]
    typo = items[1][:40] + "#" + items[1][41:90] + items[1][92:]
    far = "".join(c if i % 9 else "#" for i, c in enumerate(items[2]))
    texts = ODD_TEXTS + [prose(rng, 50) + " " + items[0].upper() + "\n" + prose(rng, 9), prose(rng, 5) + typo, far]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = contamination.find_benchmark_copies(documents(spark, texts), benchmark).collect()
    first = len(ODD_TEXTS)
    assert {(r["doc_id"], r["item_id"], r["distance"]) for r in found} == {(first, 0, 0), (first + 1, 1, 3), (3, 7, 0), (4, 7, 0)}


def test_short_benchmark_items_inside_texts():
    search = contamination.ItemSearch(["who was ada?", "ada", ""])
    found = {m.item: (m.distance, m.end) for m in search.find("Canada asks: Who  was Ada? Ada!")}
    assert found == {0: (0, 25), 1: (0, 24)}
    assert not search.find("Canada, adage, ada_1") and not search.find("") and not search.find(None)


def test_archives_are_a_round_trip(spark):
    long = "<p>" + "x" * 1200
    pages = [(1, "http://a/ä b", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (9, "u", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("size", F.lit("x"))
    archives = warc.write_archives(df)
    rows = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert {k: r["refers_to"] for k, r in rows.items()} == {1: 9, 2: 9, 3: None, 4: None, 5: None, 9: None}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = rows[page_id]
        assert row["problem"] is None and row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert row["payload"] == (payload if row["record_type"] == "response" else None)
    content = archives.first()["content"]
    assert list(warc.read_archive(content[:-5]))[-1].problem and not list(warc.read_archive(b""))


def test_main_text_rules():
    long = "The cat sat on the mat and it was the best of all the mats that were in the house."
    page = f"<nav><a href=/>Home</a></nav><p>{long}</p><p>Short &amp; sweet.</p><div class='cookie-notice'>{long}</div>"
    assert html_text.main_text(page) == f"{long}\n\nShort & sweet."
    page = f"<p>{long}<article><h1>Title</h1><p>One<br>two<p><a href=x>link</a></article><footer>{long}</footer>"
    assert html_text.main_text(page) == f"{long}\n\nTitle\n\nOne two"
    assert html_text.main_text(None) == html_text.main_text("<script>var a='</p>'") == ""


def test_main_text_beside_teaser_articles():
    long = "The cat sat on the mat and it was the best of all the mats that were in the house."
    card = "<article class=card><h2><a href=/x>Another story</a></h2><p>Dogs sleep too.</p></article>"
    story = f"<div>{long}</div><div>So it was.</div><div>{long}</div>"
    kept = f"{long}\n\nSo it was.\n\n{long}"
    assert html_text.main_text(card + story).endswith(kept)
    # Teasers after the story are left out; a short title inside the story's own article is kept.
    assert html_text.main_text(story + card * 3) == kept
    assert html_text.main_text(f"<article><h1>Cats</h1><p>{long}</article>{card * 2}") == f"Cats\n\n{long}"


def test_models_learn_and_take_odd_texts():
    rng = random.Random(6)
    good = [prose(rng, rng.randint(5, 60)) for _ in range(150)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    model = quality.train([(t, 1) for t in good[:100]] + [(t, 0) for t in bad[:100]], steps=200)
    assert (model.scores(good[100:]) > 0.7).mean() > 0.9 and (model.scores(bad[100:]) < 0.7).mean() > 0.9
    whole = model.scores([good[0] * 3000])[0]
    assert 0 <= whole <= 1 and len(model.scores(ODD_TEXTS)) == len(ODD_TEXTS)

    # The insult is made up for the test.
    toxic = [f"{t} you blorgface {t}" for t in good]
    model = toxicity.train([(t, 0) for t in good[:100]] + [(t, 1) for t in toxic[:60]])
    assert min(map(model.score, toxic[100:])) >= 0.3 > max(map(model.score, good[100:] + ODD_TEXTS))
    assert model.score("you blorgfcae") >= 0.3 > model.score('he said "blorgface" once')

    other = [" ".join(w[::-1] for w in t.split()) for t in good]
    model = language.LanguageModel({"aa": " ".join(good[:100]), "bb": " ".join(other[:100])})
    assert model.predict(good[100:])[0] == ["aa"] * 50 and model.predict(other[100:])[0] == ["bb"] * 50
    assert [p for p in model.predict([None, "", "12 !"])[0]] == ["und"] * 3


def test_one_edit_anywhere_in_a_lexicon_entry():
    # The insults are made up for the test.
    lexicon = {"blorgface": 4.0, "zorp": 4.0, "snarg*": 4.0}
    usual = toxicity.LexiconMatcher(lexicon).misspelt_stems("snarky")  # a word of clean texts
    matcher = toxicity.LexiconMatcher(lexicon, frozenset(usual))
    for word in "plorgface lorgface xblorgface lborgface zorb orp narglike smarglike".split():
        assert 0 < matcher.weight(word) < 4, word
    assert matcher.weight("snarglike") == 4
    assert [matcher.weight(w) for w in "snarklike plorgfase zo hello".split()] == [0] * 4


def test_empty_tables_give_no_rows(spark, tokenizer_path):
    docs = documents(spark, ["x"]).limit(0)
    assert jaccard.group_near_duplicates(docs).count() == 0
    assert packing.pack_documents(docs, tokenizer_path).count() == 0
    assert compare_fingerprints(docs).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.train([])).count() == 0
    assert quality.score_quality(docs, quality.train([])).count() == 0
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0
