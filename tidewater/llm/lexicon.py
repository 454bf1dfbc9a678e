"""Byte-pair encoding with a word automaton for frequent words.

The automaton is a minimal acyclic one: words that end alike share their last states. Each
edge also counts the words that sort before it, so a path through the automaton gives the
word's number, and a table maps numbers to token ids. It is one file that workers map into
memory. Words outside it are merged pair by pair, so the ids are exact for every text.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import mmap
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tidewater.llm.batches import map_texts, sliced, texts
from tidewater.session import read_table, scratch_path

#: Contractions, runs of letters, single digits and runs of other signs in lower-case texts of Latin letters
#: alone. This splits them faster than the tokenizer file's own rules, which all other texts go through.
LATIN = re.compile("[\t-\r -~À-ÖØ-öø-įı-ſ]*")
LATIN_WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^\t-\r 0-9a-zß-öø-ſ]+")
END = "</w>"
#: Stands in for the merges where only a file's text rules are loaded.
EMPTY_MODEL = {"type": "BPE", "vocab": {}, "merges": []}
#: Longest word, in UTF-8 bytes, that the automaton may hold and that a worker remembers.
LONGEST = 48
#: Words whose encoding a worker remembers.
REMEMBERED = 200_000
#: Unseen words merged together.
TOGETHER = 10_000
#: A word enters the count of frequent words if it is this share of a task's words.
COMMON = 1 / 200_000


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the others take signs from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class Vocabulary:
    """The merge rules, ids and special tokens of a tokenizers file with word ends."""

    def __init__(self, content: str):
        file = json.loads(content)
        model = file["model"]
        if model.get("end_of_word_suffix") != END or file.get("decoder"):
            raise ValueError("the vocabulary must mark word ends with </w> and have no decoder")
        self.ids: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.signs = byte_signs()
        self.names = {i: name for name, i in [*self.ids.items(), *self.special.items()]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = file["pre_tokenizer"]["pretokenizers"][0]
        self.normal = Tokenizer.from_str(json.dumps(file | {"model": EMPTY_MODEL, "added_tokens": []})).normalizer
        self.splitter = Split(Regex(split["pattern"]["Regex"]), split["behavior"].lower(), split["invert"])

    def plain_words(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if LATIN.fullmatch(text):
            return LATIN_WORD.findall(text.lower())
        return [word for word, _ in self.splitter.pre_tokenize_str(self.normal.normalize_str(text))]

    def words(self, text: str) -> list[str]:
        """The words to encode; special tokens stay whole."""
        if self.cut is None or not any(s in text for s in self.special):
            return self.plain_words(text)
        found: list[str] = []
        for k, part in enumerate(self.cut.split(text)):
            found += [f"\0{part}"] if k % 2 else self.plain_words(part)
        return found

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mergeable pairs of ids in one number each, sorted, with their ranks and merged ids."""
        rows = sorted((self.ids[a] << 32 | self.ids[b], rank, self.ids[a + b]) for (a, b), rank in self.ranks.items())
        return tuple(np.array(rows, np.int64).reshape(-1, 3).T.copy())

    def merge_all(self, words: list[str]) -> Iterator[list[int]]:
        """``merge`` for many words at once: each round joins the best pair of every word."""
        short = [k for k, w in enumerate(words) if w[0] != "\0" and len(w.encode()) <= LONGEST]
        merged: dict[int, list[int]] = {}
        for at in range(0, len(short), TOGETHER):
            part = short[at:at + TOGETHER]
            merged.update(zip(part, self._merge_short([words[k].encode() for k in part])))
        for k, word in enumerate(words):
            yield merged[k] if k in merged else self.merge(word)

    def _merge_short(self, words: list[bytes]) -> list[list[int]]:
        keys, ranks, joined = self.pairs
        inner = np.array([self.ids[s] for s in self.signs])
        ends = np.array([self.ids[s + END] for s in self.signs])
        none = len(self.ranks)

        def rank(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            key = left << 32 | right
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            known = (keys[at] == key) & (left >= 0) & (right >= 0)
            return np.where(known, ranks[at], none), joined[at]

        done: list[list[int]] = [[]] * len(words)
        sizes = np.array([len(w) for w in words], np.int64)
        for low, high in ((0, 8), (8, 16), (16, LONGEST)):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            if not len(rows):
                continue
            letters = np.frombuffer(b"".join(words[k].ljust(high + 1, b"\0") for k in rows), np.uint8).reshape(-1, high + 1)
            place = np.arange(high + 1)
            parts = np.where(place < sizes[rows, None], inner[letters], -1)
            parts[np.arange(len(rows)), sizes[rows] - 1] = ends[letters[np.arange(len(rows)), sizes[rows] - 1]]
            best, into = rank(parts[:, :-1], parts[:, 1:])
            while len(rows):
                at = best.argmin(axis=1)
                each = np.arange(len(rows))
                over = best[each, at] == none
                for k in np.flatnonzero(over):
                    done[rows[k]] = parts[k][parts[k] >= 0].tolist()
                rows, parts, best, into, at = (x[~over] for x in (rows, parts, best, into, at))
                each = np.arange(len(rows))
                parts[each, at] = into[each, at]
                later = np.minimum(place + (place > at[:, None]), high)
                parts = np.take_along_axis(parts, later, 1)
                parts[:, -1] = -1
                later = np.minimum(later[:, :-1], high - 1)
                best, into = np.take_along_axis(best, later, 1), np.take_along_axis(into, later, 1)
                best[:, -1] = none
                for side in (at - 1, np.minimum(at, high - 1)):
                    ok = side >= 0
                    row, col = each[ok], side[ok]
                    best[row, col], into[row, col] = rank(parts[row, col], parts[row, col + 1])
        return done

    def merge(self, word: str) -> list[int]:
        """Ids of one word: the adjacent pair with the lowest rank is joined until none is left."""
        if word[0] == "\0" and word[1:] in self.special:
            return [self.special[word[1:]]]
        parts: list[str | None] = [self.signs[b] for b in word.encode()]
        parts[-1] += END
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        ranks, last = self.ranks, len(parts)
        queue = [(rank, i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := ranks.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j == last or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = pair[0] + pair[1], None, after[j]
            if after[i] < last:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < last and (rank := ranks.get(new := (parts[left], parts[right]))) is not None:
                    heapq.heappush(queue, (rank, left, new))
        return [self.ids[p] for p in parts if p is not None]


def compile_automaton(entries: dict[bytes, list[int]]) -> bytes:
    """The file of a minimal automaton that maps each word to its ids.

    Words are added in order. Once a word leaves a branch, the branch can't change any more
    and is replaced by an equal one made before, if there is one.
    """
    shared: dict[tuple, int] = {}
    frozen: list[tuple[bool, list[tuple[int, int]]]] = []
    path: list[list] = [[False, []]]

    def freeze(depth: int) -> None:
        while len(path) > depth:
            final, edges = path.pop()
            key = (final, tuple(edges))
            if key not in shared:
                shared[key] = len(frozen)
                frozen.append((final, edges))
            if path:
                path[-1][1][-1] = (path[-1][1][-1][0], shared[key])

    previous, words = b"", sorted(entries)
    for word in words:
        common = len(os.path.commonprefix([previous, word]))
        freeze(common + 1)
        for byte in word[common:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0], previous = True, word
    freeze(0)
    held = [0] * len(frozen)
    edges = []
    for state, (final, out) in enumerate(frozen):
        count = int(final)
        for byte, target in out:
            edges.append((state << 8 | byte, target, count))
            count += held[target]
        held[state] = count
    ids = [entries[w] for w in words]
    table = np.array(edges, np.int64).reshape(-1, 3)
    parts = [table[:, 0], table[:, 1], table[:, 2], np.array([f for f, _ in frozen], np.int64),
             np.cumsum([0, *map(len, ids)]), np.array([i for x in ids for i in x], np.int64)]
    return np.array([len(p) for p in parts], np.int64).tobytes() + b"".join(p.astype(np.int64).tobytes() for p in parts)


class Automaton:
    """Looks words up in a mapped automaton file, all words of a batch at once."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.int64)
        self.keys, self.targets, self.counts, self.final, self.offsets, self.ids = np.split(
            data[6:], np.cumsum(data[:6])[:-1])

    def find(self, words: list[bytes]) -> Iterator[list[int] | None]:
        """The ids of each word, or None for a word that the automaton does not hold."""
        sizes = np.array([len(w) for w in words])
        letters = np.frombuffer(b"".join(w[:LONGEST].ljust(LONGEST, b"\0") for w in words), np.uint8).reshape(-1, LONGEST)
        state = np.where(sizes <= LONGEST, len(self.final) - 1, -1)
        number = np.zeros(len(words), np.int64)
        for depth in range(LONGEST if len(self.keys) else 0):
            going = np.flatnonzero((state >= 0) & (sizes > depth))
            if not len(going):
                break
            key = state[going] << 8 | letters[going, depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            state[going] = np.where(known, self.targets[edge], -1)
            number[going] += self.counts[edge]
        found = (state >= 0) & (self.final[state] == 1) & (sizes > 0) & (len(self.keys) > 0)
        for ok, n in zip(found.tolist(), number.tolist()):
            yield self.ids[self.offsets[n]:self.offsets[n + 1]].tolist() if ok else None


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, size: int, text_col: str) -> list[str]:
    """Up to ``size`` words by their number of uses in all texts.

    A task reports only words that make up ``COMMON`` of its own, so what it reports is
    bounded, and a word with that share of the whole corpus is always among them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        total = dropped = 0
        for batch in sliced(batches, 0):
            for text in texts(batch, 0):
                found = vocabulary.words(text)
                total += len(found)
                seen.update(found if max(map(len, found), default=0) <= LONGEST else [w for w in found if len(w) <= LONGEST])
            if len(seen) > REMEMBERED:
                dropped = max(dropped, int(total * COMMON))
                seen = Counter({w: n for w, n in seen.items() if n > dropped})
        kept = {w: n for w, n in seen.items() if n >= total * COMMON and len(w.encode()) <= LONGEST and w[0] != "\0"}
        yield pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

    counts = docs.select(docs[text_col]).mapInArrow(count, "word string, n bigint")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [row.word for row in top.collect()]


def share_file(spark: SparkSession, content: bytes, name: str) -> str:
    """Write ``content`` to the shared folder and hand the file to every executor, also later ones."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, name))
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    stream.write(content)
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


@lru_cache(maxsize=1)
def _encoder(name: str, load: _Content) -> tuple[Vocabulary, Automaton, dict]:
    """What a worker keeps between batches: the vocabulary, the mapped automaton, recent words."""
    return Vocabulary(load.shared.value), Automaton(SparkFiles.get(name)), {}


class _Content:
    def __init__(self, shared):
        self.shared = shared

    def __eq__(self, other) -> bool:
        return isinstance(other, _Content)

    def __hash__(self) -> int:
        return 0


def encode_batch(batch: list[str], vocabulary: Vocabulary, automaton: Automaton,
                 recent: dict[str, tuple[bytes, str]]) -> Iterator[tuple[bytes, str]]:
    """The ids (little-endian, 32 bits each) and the decoded text of each text."""
    cut = [vocabulary.words(text) for text in batch]
    if len(recent) > REMEMBERED:
        recent.clear()
    new = list(set().union(*cut).difference(recent))
    found = dict(zip(new, automaton.find([w.encode() for w in new]) if new else ()))
    unseen = [w for w, ids in found.items() if ids is None]
    found.update(zip(unseen, vocabulary.merge_all(unseen)))
    for word, ids in found.items():
        recent[word] = pack(f"<{len(ids)}I", *ids), " ".join(map(vocabulary.names.__getitem__, ids))
    for words in cut:
        pairs = [recent[w] for w in words]
        yield b"".join([p[0] for p in pairs]), " ".join([p[1] for p in pairs])
    for word in new:
        if len(word) > LONGEST:
            del recent[word]


def encode(docs: DataFrame, tokenizer_file: str, lexicon_size: int = 50_000,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` for every row.

    The ids are those of the tokenizers library without added begin and end tokens; special
    tokens in a text keep their id. ``decoded`` joins the tokens' names with spaces, as the
    library decodes a vocabulary that has no decoder of its own.

    The ``lexicon_size`` most frequent words of all texts go into the automaton. Its size
    changes the speed only. Null and empty texts have no ids and decode to the empty string.
    Repeated rows each give a row; other columns are ignored; an empty table gives an empty
    result.
    """
    return _encoded(docs, tokenizer_file, lexicon_size, id_col, text_col, "ids binary, decoded string",
                    lambda pairs: [[p[0] for p in pairs], [p[1] for p in pairs]])


def encode_digests(docs: DataFrame, tokenizer_file: str, lexicon_size: int = 50_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``encode``, with ``n_tokens`` and the SHA-256 of the ids and of the decoded text."""
    def digests(pairs: list[tuple[bytes, str]]) -> list:
        return [[len(ids) // 4 for ids, _ in pairs], [hashlib.sha256(ids).hexdigest() for ids, _ in pairs],
                [hashlib.sha256(text.encode()).hexdigest() for _, text in pairs]]

    return _encoded(docs, tokenizer_file, lexicon_size, id_col, text_col,
                    "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)


def _encoded(docs, tokenizer_file, lexicon_size, id_col, text_col, schema, columns) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    vocabulary, spark = Vocabulary(content), docs.sparkSession
    words = frequent_words(docs, vocabulary, lexicon_size, text_col)
    name = share_file(spark, compile_automaton(dict(zip([w.encode() for w in words], vocabulary.merge_all(words)))), "lexicon")
    load = _Content(spark.sparkContext.broadcast(content))
    return map_texts(docs, id_col, text_col, schema,
                     lambda batch: columns(list(encode_batch(batch, *_encoder(name, load)))))


def run_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and decoded text of every document."""
    return encode_digests(read_table(spark, tables_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
