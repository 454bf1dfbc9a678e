"""Language identification with a small recurrent network over bytes.

Two gated recurrent passes, one forwards and one backwards, read a text byte by byte.
Every byte gets a probability for each language, and a text's probabilities are the mean
over its bytes. The network is trained with backpropagation through time in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import map_texts
from tidewater.session import read_table

LETTER = regex.compile(r"\p{L}")
#: Label of texts without any letter.
UNDETERMINED = "und"
#: Bytes that the network reads in one run, from an empty state at both ends.
SPAN = 128
#: Spans computed together.
WIDTH = 1024


@dataclass
class Network:
    """``embed`` (2, 2H, 256), ``recur`` (2, 2H, H) for both directions; ``out`` (L, 2H), ``bias`` (L, 1).

    The first H rows are the update gate, the others the candidate state.
    """

    languages: list[str]
    embed: np.ndarray
    recur: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.embed, self.recur, self.out, self.bias]


def run_direction(embed: np.ndarray, recur: np.ndarray, spans: np.ndarray, gates: np.ndarray | None = None) -> np.ndarray:
    """States (time, H, spans) after each byte; fills ``gates`` (time, 2H, spans) if given.

    The activation is x / (1 + |x|), which needs no exponential.
    """
    hidden, width = recur.shape[1], spans.shape[1]
    states = np.empty((len(spans), hidden, width), np.float32)
    state = np.zeros((hidden, width), np.float32)
    a, b = np.empty((2, 2 * hidden, width), np.float32)
    for t, column in enumerate(spans):
        np.take(embed, column, axis=1, out=a, mode="clip")
        np.matmul(recur, state, out=b)
        a += b
        np.abs(a, out=b)
        b += 1
        a /= b
        if gates is not None:
            gates[t] = a
        update, step = b[:hidden], b[hidden:]
        np.multiply(a[:hidden], 0.5, out=update)
        update += 0.5
        np.subtract(a[hidden:], state, out=step)
        step *= update
        state = np.add(state, step, out=states[t])
    return states


def position_probabilities(net: Network, spans: np.ndarray) -> np.ndarray:
    """Probabilities (time, languages, spans) of each byte; ``spans`` is (time, spans)."""
    ahead = run_direction(net.embed[0], net.recur[0], spans)
    back = run_direction(net.embed[1], net.recur[1], spans[::-1])[::-1]
    hidden = net.recur.shape[2]
    scores = net.out[:, :hidden] @ ahead
    scores += net.out[:, hidden:] @ back
    scores += net.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def train(samples: list[tuple[str, str]], hidden: int = 8, steps: int = 300, rate: float = 0.02,
          batch: int = 384, span: int = 64, seed: int = 7) -> Network:
    """Fit a network on (language, text) pairs; each step reads equally many spans per language."""
    languages = sorted({lang for lang, _ in samples})
    streams = [np.frombuffer(" ".join(t for x, t in samples if x == lang).encode().ljust(span + 1), np.uint8)
               for lang in languages]
    rng, count = np.random.default_rng(seed), len(languages)
    net = Network(languages, rng.normal(0, 0.3, (2, 2 * hidden, 256)).astype("f4"),
                  rng.normal(0, 0.3, (2, 2 * hidden, hidden)).astype("f4"),
                  rng.normal(0, 0.3, (count, 2 * hidden)).astype("f4"), np.zeros((count, 1), "f4"))
    weights = net.weights()
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    label = np.arange(batch) % max(count, 1)
    for step in range(1, steps + 1 if count else 1):
        starts = [rng.integers(0, len(streams[k]) - span) for k in label]
        spans = np.stack([streams[k][s:s + span] for k, s in zip(label, starts)], axis=1)
        slope = rate * (1 - 0.9 * step / steps)
        for w, g, m, v in zip(weights, gradients(net, spans, label), mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= slope * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def gradients(net: Network, spans: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy over all positions, in the order of ``weights``."""
    time, width = spans.shape
    hidden = net.recur.shape[2]
    gates = np.empty((2, time, 2 * hidden, width), np.float32)
    states = [run_direction(net.embed[0], net.recur[0], spans, gates[0]),
              run_direction(net.embed[1], net.recur[1], spans[::-1], gates[1])]
    both = np.concatenate([states[0], states[1][::-1]], axis=1)
    error = net.out @ both + net.bias
    error = np.exp(error - error.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    error[:, label, np.arange(width)] -= 1
    error /= time * width
    back = net.out.T @ error
    d_embed, d_recur = np.zeros_like(net.embed), np.zeros_like(net.recur)
    for way, inputs in enumerate((spans, spans[::-1])):
        above = back[:, :hidden] if way == 0 else back[::-1, hidden:]
        deltas, carry = np.empty((time, 2 * hidden, width), np.float32), np.zeros((hidden, width), np.float32)
        for t in range(time - 1, -1, -1):
            before = states[way][t - 1] if t else np.zeros_like(carry)
            gate, candidate = gates[way, t, :hidden], gates[way, t, hidden:]
            update, carry = 0.5 + 0.5 * gate, carry + above[t]
            deltas[t, :hidden] = carry * (candidate - before) * 0.5 * (1 - np.abs(gate)) ** 2
            deltas[t, hidden:] = carry * update * (1 - np.abs(candidate)) ** 2
            d_recur[way] += deltas[t] @ before.T
            carry = carry * (1 - update) + net.recur[way].T @ deltas[t]
        flat = deltas.transpose(1, 0, 2).reshape(2 * hidden, -1)
        d_embed[way] = [np.bincount(inputs.ravel(), row, 256) for row in flat]
    return [d_embed, d_recur, np.einsum("tlw,thw->lh", error, both), error.sum(axis=(0, 2))[:, None]]


def text_probabilities(net: Network, batch: list[str]) -> np.ndarray:
    """Mean probabilities (texts, languages) over all bytes of each text; zeros for an empty one."""
    encoded = [t.encode() for t in batch]
    sizes = np.array([len(e) for e in encoded], dtype=np.int64)
    spans = -(-sizes // SPAN)
    data = np.frombuffer(b"".join(e.ljust(n * SPAN, b"\0") for e, n in zip(encoded, spans)), np.uint8).reshape(-1, SPAN)
    owner = np.repeat(np.arange(len(batch)), spans)
    filled = np.full(len(owner), SPAN)
    last = np.cumsum(spans)[spans > 0] - 1
    filled[last] = sizes[spans > 0] - (spans[spans > 0] - 1) * SPAN
    total = np.zeros((len(batch), len(net.languages)))
    for at in range(0, len(data), WIDTH):
        part = slice(at, at + WIDTH)
        found = position_probabilities(net, np.ascontiguousarray(data[part].T))
        for k in np.flatnonzero(filled[part] < SPAN):
            found[filled[part][k]:, :, k] = 0
        np.add.at(total, owner[part], found.sum(axis=0).T)
    return total / np.maximum(sizes, 1)[:, None]


def training_sample(docs: DataFrame, per_language: int = 600, chars: int = 600,
                    lang_col: str = "lang", text_col: str = "text") -> list[tuple[str, str]]:
    """Up to ``per_language`` passages of ``chars`` characters for each language.

    The documents are those with the lowest hash, copies counted once, and each passage starts at a place in its
    text that the hash sets, so the sample spreads over documents and over whole texts.
    """
    lang, text = docs[lang_col], docs[text_col]
    dice = F.xxhash64(text)
    start = F.pmod(dice, F.greatest(F.length(text) - chars, F.lit(1)).cast("long")).cast("int") + 1
    passages = docs.where(lang.isNotNull() & text.rlike(r"\p{L}")).select(
        lang.alias("lang"), F.substr(text, start, F.lit(chars)).alias("text"), dice.alias("dice"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("dice"))
    chosen = passages.select("lang", "dice").distinct().withColumn("rank", rank).where(F.col("rank") <= per_language).drop("rank")
    rows = passages.join(F.broadcast(chosen), ["lang", "dice"]).groupBy("lang", "dice").agg(F.min("text").alias("text")).collect()
    return sorted((row.lang, row.text) for row in rows)


def identify(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (the language's mean probability) for every row.

    Whole texts are read. Null texts and texts without a letter are ``und`` with score 0, as
    is every text if the network knows no language. Repeated rows each give a row; other
    columns are ignored; an empty table gives an empty result.
    """
    def rows(batch: list[str]) -> list:
        lettered = [bool(net.languages and LETTER.search(t)) for t in batch]
        found = iter(text_probabilities(net, [t for t, ok in zip(batch, lettered) if ok]))
        best = [next(found) if ok else None for ok in lettered]
        return [[UNDETERMINED if p is None else net.languages[int(p.argmax())] for p in best],
                [0.0 if p is None else min(1.0, float(p.max())) for p in best]]

    return map_texts(docs, id_col, text_col, "lang_pred string, score double", rows)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    net = train(training_sample(docs.where(~held_out(docs.doc_id))))
    found = identify(docs, net)
    return found.select("doc_id", held_out(found.doc_id).alias("held_out"), "lang_pred", "score")
