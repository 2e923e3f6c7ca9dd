"""What the learned operators may look at, and the stages that use them, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_corpus_operators import ODD_TEXTS, prose
from threadmill.llm import html_text, language, quality, token_counts, toxicity

LONG = "The cat sat on the mat and it was the best of all the mats that were in the house."
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def held_out(i):
    return zlib.crc32(str(i).encode()) % 4 == 2


@pytest.fixture(scope="module")
def labelled(spark):
    """Good and toxic texts with plain signs of both, and their labels."""
    rng = random.Random(12)
    docs, labels = [], []
    for i in range(600):
        good, toxic = rng.random() < 0.5, rng.random() < 0.3
        words = prose(rng, 30).split()
        words[5] = "verily" if good else "zzz$$"
        words[9] = rng.choice(["grumblort", "snarfwit"]) if toxic else "indeed"
        docs.append((i, " ".join(words), "en" if i % 2 else "de", "s", 0))
        labels.append((i, int(good), int(toxic)))
    return docs, labels, spark.createDataFrame(docs, DOCUMENTS)


@pytest.mark.parametrize("fit, score", [
    (quality.fit_quality, lambda model, texts: model.scores(texts)),
    (toxicity.fit_toxicity, lambda model, texts: [model.score(t) for t in texts]),
])
def test_held_out_labels_change_no_score(spark, labelled, fit, score):
    docs, labels, table = labelled
    schema = "doc_id long, quality int, toxic int"
    turned = [(i, 1 - q, 1 - t) if held_out(i) else (i, q, t) for i, q, t in labels]
    texts = [d[1] for d in docs]
    scores = [np.array(score(fit(table, spark.createDataFrame(rows, schema)), texts)) for rows in (labels, turned)]
    assert (scores[0] == scores[1]).all() and np.ptp(scores[0]) > 0.5


def test_held_out_languages_change_no_model(spark, labelled):
    docs, _, table = labelled
    turned = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, "xx").otherwise(F.col("lang"))
    assert language.fit_language(table).texts == language.fit_language(table.withColumn("lang", turned)).texts
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(table, language.fit_language(table)).collect()}
    assert len(found) == len(docs) and set(found.values()) == {"de", "en"}
    assert language.identify_language(table.limit(0), language.fit_language(table.limit(0))).collect() == []


def test_quality_does_not_depend_on_neighbours():
    rng = random.Random(13)
    texts = [t for t in ODD_TEXTS if t] + [prose(rng, rng.randint(1, 90)) for _ in range(60)]
    model = quality.train([(t, len(t) % 2) for t in texts], steps=30)
    alone = np.array([model.scores([t])[0] for t in texts])
    for _ in range(3):
        order = rng.sample(range(len(texts)), len(texts))
        assert np.allclose(model.scores([texts[i] for i in order]), alone[order], atol=1e-6)


def test_languages_of_large_and_small_scripts():
    rng = random.Random(14)
    alphabets = {"aa": "abcdefgh", "bb": "стуфхцчш", "cc": [chr(0x4E00 + k) for k in range(3000)], "dd": [chr(0xAC00 + k) for k in range(3000)]}
    alphabets |= {"ee": [chr(0x4E00 + k) for k in range(3000, 4000)]}
    words = {k: ["".join(rng.choices(v, k=rng.randint(2, 5))) for _ in range(300)] for k, v in alphabets.items()}

    def text(k, n):
        return " ".join(rng.choices(words[k], k=n))

    model = language.LanguageModel({k: text(k, 20_000 if k == "cc" else 300) for k in words})
    texts = [(k, text(k, 12)) for k in words for _ in range(20)]
    found, scores = model.predict([t for _, t in texts] + [None, "12 !?"])
    assert found == [k for k, _ in texts] + ["und", "und"] and scores[-2:] == [0.0, 0.0]


def test_parsing_takes_the_longest_known_phrases():
    known = {"aa": "the cat sat on the mat", "bb": "a dog ran after the cats"}
    symbols, tables = language._compiled(tuple(known.values()))
    rng = random.Random(15)
    texts = ["".join(rng.choice("thecatsodgrn ") for _ in range(80)).strip() for _ in range(40)]
    coded = [language._letters(t, symbols) for t in texts]
    sources = [bytes(language._letters(t, symbols)) for t in known.values()]
    for row, codes in zip(language._phrases(coded, tables), map(bytes, coded)):
        for source, count in zip(sources, row):
            phrases, phrase = 1, b""
            for code in codes:  # a letter that the language lacks opens a phrase with what follows it
                longer = phrase + bytes([code])
                if longer not in source:
                    phrases += 1
                    longer = bytes([code]) if code in source else b""
                phrase = longer
            assert count == phrases


def test_token_counts_do_not_depend_on_where_texts_are_cut(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, counter = Tokenizer.from_file(path), token_counts.TokenCounter(path)
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 40)
    for token in ("<|ENDOFTEXT|>", "<|endoftext|>", "İstanbul", "isn't"):
        for before in range(45):
            text = "x" * before + token + " and Then some MORE words " * 3
            assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("page, expected", [
    (f'<div class="site no-sidebar"><p>{LONG}</div>', LONG),
    (f'<div class="content-sidebar-wrap"><p>{LONG}</div>', LONG),
    (f'<article class="post has-comments"><p>{LONG}</article>', LONG),
    (f'<form id="page"><nav>Home</nav><div>{LONG}</div><footer>Imprint</footer></form>', LONG),
    (f'<p>{LONG}<p class="advert">{LONG} Buy!<p>{LONG}', f"{LONG}\n\n{LONG}"),
    (f'<p>{LONG}</p><ul class="commentlist"><li>{LONG}</ul>', LONG),
    (f'<p>{LONG}</p><ul><li class="comment"><p>{LONG}</p><p>Me too</p><li class=comment>{LONG}</ul><p>{LONG}', f"{LONG}\n\n{LONG}"),
    (f"<p>{LONG} <button>Read more</button></p>", LONG),
    (f'<div role="navigation">{LONG}</div><div class="post">{LONG}</div>', LONG),
    (None, ""),
])
def test_main_text_inside_common_wrappers(spark, page, expected):
    table = spark.createDataFrame([(1, "u", page, "x")], "page_id long, url string, html string, text string")
    assert [r["text"] for r in html_text.extract_main_text(table).collect()] == [expected]


def test_pipeline_stages_take_effect(spark, labelled, tmp_path):
    docs, labels, table = labelled
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    item = " ".join(docs[7][1].split()[10:30])
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    odd = [(1000 + i, t, None, None, None) for i, t in enumerate([*ODD_TEXTS, docs[0][1], docs[0][1]])]
    table = table.unionByName(spark.createDataFrame(odd, DOCUMENTS))
    toxic = {i for i, _, t in labels if t}
    bad = {i for i, q, _ in labels if not q}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, str(tmp_path))
        assert out.columns == table.columns
        kept[name] = {r["doc_id"] for r in out.select("doc_id").collect()}
        assert stage(spark, table.limit(0), str(tmp_path)).collect() == []
    everything = {d[0] for d in docs} | {o[0] for o in odd}
    assert len(toxic - kept["toxicity"]) > 0.9 * len(toxic) and len(kept["toxicity"] & set(range(600)) - toxic) > 0.95 * (600 - len(toxic))
    assert len(bad - kept["quality"]) > 0.9 * len(bad)
    # Of equal texts the smallest id stays: the first document's copies and the repeated word and nothing else go.
    assert everything - kept["near duplicates"] == {1004, 1000 + len(ODD_TEXTS), 1001 + len(ODD_TEXTS)}
    assert everything - kept["benchmark decontamination"] == {7}
    packed = corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == everything
