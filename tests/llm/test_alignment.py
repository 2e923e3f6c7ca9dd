"""Alignment of two tokenizers against plain loops over tokens, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from threadmill.llm import alignment
from tests.llm.test_corpus_operators import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(ids, lengths):
    end = 0
    for i, n in zip(ids, lengths):
        yield i, end, end + n
        end += n


def plain_alignment(texts, paths):
    """All overlapping pairs and all groups, token by token."""
    byte_level, pieces = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    byte_level.encode_special_tokens = True
    rows = []
    for text in texts:
        a, b = [], []
        if text:
            a = byte_level.encode(" " + text, add_special_tokens=False).ids
            b = pieces.encode(text)
        letters = [byte_level.id_to_token(i) for i in a]
        found = [pieces.id_to_piece(i) for i in b]
        parts = [bytes([int(p[3:-1], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in found]
        if not text or b"".join(parts) != (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        a_spans, b_spans = list(spans(a, map(len, letters))), list(spans(b, map(len, parts)))
        links = [(i, j) for i, s, e in a_spans for j, t, f in b_spans if s < f and t < e]
        ends = sorted({e for _, _, e in a_spans} & {e for _, _, e in b_spans})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if last < e <= end) for side in (a_spans, b_spans))
            for last, end in zip([0, *ends], ends)
        ]
        rows.append((a, b, links, groups))
    counts = Counter(pair for row in rows for pair in set(row[2]))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [
        (
            len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links),
            sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
        )
        for a, b, links, groups in rows
    ]


def test_alignment_equals_plain_loops(spark, paths, monkeypatch):
    rng = random.Random(11)
    texts = [*ODD_TEXTS, " two  spaces ", "a▁b", "<s> <|endoftext|> it's 1234 👍🏽 \x00 <0x41>", prose(rng, 40), prose(rng, 40)]
    texts += ["".join(rng.choice(["the ", "cat", "é", "漢", "  ", "\n", "12", "ing "]) for _ in range(30)) for _ in range(80)]
    expected = plain_alignment(texts, paths)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def found():
        rows = alignment.align_tokenizers(documents(spark, texts), *paths).orderBy("doc_id").collect()
        assert [r["doc_id"] for r in rows] == list(range(len(texts)))
        return [tuple(r[c] for c in columns) for r in rows]

    assert found() == expected
    # Postings of a bucket that return their scores in several parts.
    monkeypatch.setattr(alignment, "RETURN_BYTES", 500)
    assert found() == expected


def test_alignment_of_nothing(spark, paths):
    assert alignment.align_tokenizers(documents(spark, []), *paths).collect() == []
    rows = alignment.align_tokenizers(documents(spark, [None, ""]), *paths).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0, 0, 0, "")] * 2


def test_postings_keep_every_link_in_both_forms():
    rng = np.random.default_rng(3)
    n_docs = 300
    entries = sorted({(int(p), int(d)) for p, d in zip(rng.geometric(0.2, 4000), rng.integers(0, n_docs, 4000))})
    pairs, docs = np.array(entries).T
    times = rng.geometric(0.4, len(pairs))
    encoded = alignment.encode_postings(pairs, docs, times, n_docs)
    assert len(encoded["bits"]) and len(encoded["places"])  # common and rare pairs
    postings = {name: values.tobytes() for name, values in encoded.items()}
    values = np.stack([encoded["rows"] * 10.0, np.ones(len(encoded["rows"]))], 1)
    found = alignment.returned_scores(postings, n_docs, values)
    assert (found[0] == np.bincount(docs, pairs * 10 * times, n_docs)).all()
    assert (found[1] == np.bincount(docs, times, n_docs)).all()
