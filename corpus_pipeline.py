"""The corpus pipeline: from raw documents to an encoded training mix.

Each stage reads the documents that the one before it kept and stores its own, so a failed
run repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import jaccard, language, lexicon, mixing, secrets
from tidewater.llm.components import stored
from tidewater.session import read_table

#: A document whose best language has a lower mean probability is rejected.
LEAST_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a known language, labelled with the language found."""
    net = language.train(language.training_sample(docs))
    found = language.identify(docs.select(F.struct(docs.columns).alias("row"), "text"), net, id_col="row")
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return kept.select(*(F.col("lang_pred" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Texts that share an id, or have none, are told apart by their content.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("content")).alias("__key")
    keyed = docs.select("*", key)
    kept = jaccard.similar_groups(keyed, id_col="__key").where("__key = component_id").select("__key")
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by the production weights, once for each epoch that has them."""
    levels = {"domain": mixing.text_form(docs.text), "lang": docs.lang, "source": docs.source}
    return mixing.mix(docs, levels, mixing.count_words(docs.text), mixing.TARGETS).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return lexicon.encode(docs, path).select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
