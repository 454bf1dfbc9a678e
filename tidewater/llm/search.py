"""Ranked lexical search the other way round: the documents stream past an index of the queries.

A few hundred queries meet all documents of a corpus, so the queries are indexed and sent to
every task. A task counts each document's terms, looks them up in that index and keeps the
best documents of each query. Nothing but those few leaves a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import sliced
from tidewater.session import read_table

#: Documents kept for each query.
TOP = 10
#: Terms of the queries that are indexed together, each once a query. More queries take further passes.
INDEXED_TERMS = 200_000
#: Scores and matches that a task holds at one time.
SCORES, MATCHES = 1 << 21, 1 << 21
#: A document's id where it has none.
NO_ID = np.iinfo(np.int64).max

#: ASCII letters in lower case; other ASCII signs than letters and digits separate terms.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters and digits and of all other characters."""
    return text.translate(FOLD).split() if text else []


class QueryIndex:
    """The queries that hold each term, and how often; the same for all documents."""

    def __init__(self, queries: list[tuple[int | None, bytes | None]]):
        self.items = [item for item, _ in queries]
        found = [terms(text) for _, text in queries]
        self.numbers = {term: k for k, term in enumerate(dict.fromkeys(t for part in found for t in part))}
        pairs = [self.numbers[t] * len(queries) + row for row, part in enumerate(found) for t in part]
        pairs, self.times = np.unique(np.array(pairs, np.int64), return_counts=True)
        self.rows = pairs % max(len(queries), 1)
        self.bounds = np.searchsorted(pairs, np.arange(len(self.numbers) + 1) * len(queries))

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's number of terms, and (text, term, times) for all terms of queries in it."""
        sizes, found = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = terms(text)
            sizes.append(len(words))
            found.append(np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words)))
        sizes = np.array(sizes, np.int64)
        number = np.concatenate([*found, np.empty(0, np.int64)])
        known = number >= 0
        text = np.repeat(np.arange(len(sizes)), sizes)[known]
        pairs, times = np.unique(text * max(len(self.numbers), 1) + number[known], return_counts=True)
        return sizes, *np.divmod(pairs, max(len(self.numbers), 1)), times

    def add_scores(self, scores: np.ndarray, text: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """Add the value of each term of a text to all queries with that term, once for each time they hold it."""
        size = self.bounds[term + 1] - self.bounds[term]
        part = np.cumsum(size) // MATCHES
        for rows in np.split(np.arange(len(text)), np.flatnonzero(np.diff(part)) + 1):
            row = np.repeat(rows, size[rows])
            at = np.arange(len(row)) - np.repeat(np.cumsum(size[rows]) - size[rows] - self.bounds[term[rows]], size[rows])
            np.add.at(scores.reshape(-1), text[row] * scores.shape[1] + self.rows[at], value[row] * self.times[at])


class Best:
    """The best documents of each query so far, at most ``top``, equal scores by document id."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.query, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.ones(queries, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in the scores of some documents, one row for each."""
        row, query = np.nonzero(scores >= self.least)
        if not len(row):
            return
        query, doc, score = (np.concatenate(x) for x in ((self.query, query), (self.doc, docs[row]), (self.score, scores[row, query])))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.top
        self.query, self.doc, self.score = query[kept], doc[kept], score[kept]
        full = rank == self.top - 1
        self.least[query[full]] = score[full]


def count_terms(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and documents that hold each term of the queries."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.value.numbers) + 2, np.int64)
        for batch in sliced(batches, 1):
            sizes, _, term, _ = index.value.matches(batch.column(1))
            total[:2] += np.count_nonzero(sizes), sizes.sum()
            np.add.at(total, term + 2, 1)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    sums = docs.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    total = np.zeros(len(index.value.numbers) + 2, np.int64)
    for row in sums.collect():  # one row for each term of the queries
        total[row.term] = row.n
    return int(total[0]), int(total[1]), total[2:]


def rank_block(docs: DataFrame, queries: list[tuple[int | None, bytes | None]], top: int) -> DataFrame:
    """``rank_documents`` for queries that fit one index."""
    context = docs.sparkSession.sparkContext
    index = context.broadcast(QueryIndex(queries))
    n_docs, n_terms, held = count_terms(docs, index)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    items = index.value.items

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), top)
        for batch in sliced(batches, 1):
            sizes, text, term, times = index.value.matches(batch.column(1))
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            length = 25 + 75 * sizes * n_docs // max(n_terms, 1)
            value = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length[text]))
            step = max(SCORES // max(len(items), 1), 1)
            for begin in range(0, len(sizes), step):
                low, high = np.searchsorted(text, [begin, begin + step])
                scores = np.zeros((len(sizes[begin:begin + step]), len(items)), np.int64)
                index.value.add_scores(scores, text[low:high] - begin, term[low:high], value[low:high])
                best.add(scores, ids[begin:begin + step])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.doc, best.score)], ["query", "doc", "score"])

    found = docs.mapInArrow(search, "query bigint, doc bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    names = docs.sparkSession.createDataFrame(list(enumerate(items)), "query bigint, item_id bigint")
    return (found.withColumn("rank", place).where(F.col("rank") <= top).join(F.broadcast(names), "query")
            .select("item_id", "rank", F.when(F.col("doc") != int(NO_ID), F.col("doc")).alias("doc_id"), "score"))


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. A term counts
    the more, the fewer documents hold it, and the more often a document holds it for its
    length; terms that a query repeats count each time. All documents count for this, with or without an
    id, and so do repeated rows. Scores are whole numbers above 0; equal ones are ranked by
    document id, documents without an id last.

    Null and empty texts match nothing, and queries without a match have no rows. Queries that
    share an id are ranked apart. Other columns are ignored. Queries are read in blocks
    of bounded size, and each takes two passes over the documents.
    """
    docs = docs.select(docs["doc_id"].cast("bigint").alias("id"), docs["text"])
    found, block, size = [], [], 0
    for row in queries.select(queries["item_id"].cast("bigint").alias("item"), queries["text"]).toLocalIterator():
        text = row.text.encode() if row.text else None
        block.append((row.item, text))
        size += len(set(terms(text)))
        if size > INDEXED_TERMS:
            found.append(rank_block(docs, block, top))
            block, size = [], 0
    if block or not found:
        found.append(rank_block(docs, block, top))
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    return whole


def run_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
