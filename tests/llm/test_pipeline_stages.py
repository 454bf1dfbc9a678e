"""Each stage of the corpus pipeline, odd column names and weights, and page markup."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import language, lexicon, mixing, secrets

STAGE = dict(corpus_pipeline.STAGES)
#: Made-up sentences of two invented languages.
SPOKEN = {"en": "the sea and the shore with a tide that runs on ", "de": "über und schön weiß der große Fluß zur Küste "}


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns named like the stages' own; the secret is made up."""
    rng = random.Random(3)
    rows = []
    for k in range(60):
        lang = ("en", "de")[k % 2]
        words = SPOKEN[lang].split()
        rows.append((k, " ".join(rng.choices(words, k=80)), lang, "web", 0))
    rows += [(100, rows[4][1] + " end", "en", "web", 0), (101, rows[4][1], "en", "web", 0), (102, "½ ² ①", None, "web", 0),
             (103, "the password = hunter2hunter2 and the tide", "en", None, 0), (104, None, None, None, None)]
    names = ["lang_pred", "score", "key", "fixed_spans", "last", "whole", "rest", "row", "id", "size"]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.withColumns({name: F.col("doc_id") for name in names}).repartition(4)


def ids(table):
    return sorted(r.doc_id for r in table.select("doc_id").collect())


def test_language_stage_keeps_known_languages(spark, docs):
    kept = STAGE["language"](spark, docs, "")
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert not {102, 104} & set(rows) and len(rows) >= 55
    assert all(r.lang == ("en", "de")[i % 2] and r.lang_pred == i for i, r in rows.items() if i < 60)


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs):
    kept = STAGE["near duplicates"](spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == sorted({*range(60), 102, 103, 104})
    assert all(r.key == r.doc_id for r in kept.collect())


def test_secret_stage_changes_secrets_only(spark, docs):
    before, after = ({r.doc_id: r for r in t.collect()} for t in (docs, STAGE["secrets"](spark, docs, "")))
    assert "hunter2" not in after[103].text and "[secret]" in after[103].text and after[103].n_chars == len(after[103].text)
    assert all(after[i].text == r.text and after[i].fixed_spans == i for i, r in before.items() if i != 103)


def test_mix_stage_takes_whole_rows(spark, docs):
    taken = STAGE["source mix"](spark, docs, "")
    rows = taken.collect()
    assert taken.columns == docs.columns and rows and all(r.last == r.whole == r.rest == r.doc_id for r in rows)


def test_encoding_stage_equals_the_operator(spark, docs, tokenizer_dir):
    rows = STAGE["encoding"](spark, docs, "").collect()
    expected = {r.doc_id: r.ids for r in lexicon.encode(docs, f"{tokenizer_dir}/word_bpe_49k.json").collect()}
    assert {r.doc_id: r.ids for r in rows} == expected and all(r.n_tokens == len(r.ids) // 4 for r in rows)


def test_a_weight_of_zero_takes_nothing(spark):
    table = spark.createDataFrame([(i, "abc"[i % 3], 10) for i in range(90)], "doc_id long, part string, words long")
    take = lambda **w: {r.part for r in mixing.mix(table, {"part": F.col("part")}, F.col("words"), {"part": w}).select("part").distinct().collect()}
    assert take(a=0, b=1) == {"b", "c"} and take(a=0) == {"b", "c"} and take(a=0, b=0, c=0) == set()


def test_training_sample_holds_each_text_once(spark):
    rows = [("en", "one text that is everywhere")] * 3000 + [("en", f"text number {i}") for i in range(50)]
    found = language.training_sample(spark.createDataFrame(rows, "lang string, text string"), per_language=40)
    assert len(set(found)) == len(found) == 40


def test_redacting_keeps_columns_named_like_results(spark):
    row = secrets.redact(spark.createDataFrame([("token: abcd1234efgh", 7, 8)], "text string, fixed_spans int, secret_spans int")).first()
    assert (row.text, row.fixed_spans, row.secret_spans) == ("[secret]", 7, 8)
