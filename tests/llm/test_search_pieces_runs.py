"""Lexical search, SentencePiece encoding and periodic runs against brute force and the library."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import periodic, pieces, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")))


def ranked(docs, queries, top):
    """The search written out: every query against every document."""
    counts = [(doc_id, terms(text)) for doc_id, text in docs]
    filled, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    rows = []
    for item, text in queries:
        scores = []
        for doc_id, count in counts:
            length = 25 + 75 * sum(count.values()) * filled // max(total, 1)
            score = sum(times * math.floor(1000 * math.log((2 * filled + 2) / (2 * held[term] + 1)))
                        * (10**9 * count[term] // (1000 * count[term] + 8 * length))
                        for term, times in terms(text).items() if term in count)
            if score:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:top], 1)]
    return rows


def by_text(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def phrases():
    rng = random.Random(5)
    return [" ".join(rng.choices("the of Sea sea-shore tide é日本 TIDE x7 drift".split(), k=rng.randint(1, 30))) for _ in range(120)]


def test_search_equals_brute_force(spark, odd_docs, phrases):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(100 + k // 2, t) for k, t in enumerate(phrases)]
    queries = [(1, "tide TIDE sea"), (2, "the"), (2, "drift x7"), (None, "日本 é日本"), (4, None), (5, ""), (6, "unknown"), (7, "word tie a")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, query string")
    expected = by_text(ranked(docs, queries, 4))
    assert len(expected) > 15
    assert by_text(search.rank_documents(table, asked, top=4).collect()) == expected


def test_search_in_blocks_and_without_rows(spark, phrases, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(phrases)), "doc_id long, text string")
    queries = spark.createDataFrame(list(enumerate(phrases[:9])), "item_id long, text string")
    whole = by_text(search.rank_documents(docs, queries).collect())
    monkeypatch.setattr(search, "INDEXED_TERMS", 10)
    monkeypatch.setattr(search, "SCORES", 30)
    assert by_text(search.rank_documents(docs, queries).collect()) == whole
    assert search.rank_documents(docs.limit(0), queries).count() == 0
    assert search.rank_documents(docs, queries.limit(0)).count() == 0


@pytest.fixture(scope="module")
def models(tokenizer_dir):
    """The model as it is, with a Unicode character map, and with that map and single spaces."""
    sentencepiece = pytest.importorskip("sentencepiece")
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        given = file.read()
    made = dict(pieces.fields(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()))
    table = pieces.field(2, dict(pieces.fields(made[3]))[2])
    return [given, given + pieces.field(3, table), given + pieces.field(3, table + pieces.field(4, 1))]


def test_pieces_equal_the_library(models):
    import sentencepiece

    rng = random.Random(8)
    pools = ["ab  \t\n▁", "abc é́̀①½ﬁ¨  ガｶﾞ", "日本語 한국어", "<s></s> \0\x01", "🙂👍🏽 x"]
    texts = ["", " ", "▁", "  a  b ", "\x01", "a" * 500] + ["".join(rng.choice(rng.choice(pools)) for _ in range(rng.randint(0, 30))) for _ in range(800)]
    texts += ["".join(chr(rng.choice([rng.randint(1, 0xD7FF), rng.randint(0xE000, 0x2FFFF)])) for _ in range(8)) for _ in range(400)]
    for content in models:
        model, library = pieces.Model(content), sentencepiece.SentencePieceProcessor(model_proto=content)
        for text, (ids, places) in zip(texts, model.encode(texts)):
            expected = library.encode(text, add_bos=True, add_eos=True)
            assert np.frombuffer(ids, "<u4").tolist() == expected, text
            assert model.decode(ids) == library.decode(expected), text
            assert len(places) == len(expected) + 1 and (np.diff(places) >= 0).all() and places[-1] <= len(text.encode())


def test_pieces_keep_their_source(models):
    text = "  Tide ﬁsh½ ▁é日🙂"
    data = text.encode()
    (ids, places), = pieces.Model(models[1]).encode([text])
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    spans = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces if not library.is_byte(p.id)]
    assert set(spans) <= set(zip(places.tolist(), places[1:].tolist()))
    (ids, places), = pieces.Model(models[0]).encode([text])
    assert b"".join(data[a:b] for a, b in zip(places, places[1:])) == data


def test_pieces_of_odd_rows(spark, odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rows = pieces.encode(odd_docs, path).collect()
    assert by_text((r.doc_id, r.decoded) for r in rows) == by_text((r.doc_id, r.text or "") for r in odd_docs.collect())
    assert all(len(r.offsets) == len(r.ids) // 4 + 1 for r in rows)
    assert pieces.encode(odd_docs.limit(0), path).count() == 0


def all_runs(words):
    """Every run, by trying every period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period) and not any(
                    all(words[start + k] == words[start + k + q] for k in range(length - q)) for q in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(spark, odd_docs):
    rng = random.Random(2)
    texts = [r.text for r in odd_docs.where("length(text) < 20000 OR text IS NULL").collect()]
    for _ in range(400):
        words = []
        while len(words) < rng.randint(0, 60):
            part = [rng.choice("a b c dd A".split()[:rng.randint(1, 5)]) for _ in range(rng.randint(1, 6))]
            words += part * rng.randint(1, 8) + part[:rng.randint(0, len(part))]
        texts.append(rng.choice(" \n\t").join(words))
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    total = 0
    for row in periodic.periodic_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = all_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        total += len(runs)
    assert total > 300
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def test_run_with_most_periods(spark):
    text = "x " * 6 + "y " + "a b " * 6 + "z " + "p " * 6
    row = periodic.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 0, 6, 1, 6000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None) and row[1].runs_sha256 == row[1].collapsed_sha256
