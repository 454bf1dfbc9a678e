"""SentencePiece encoding that keeps the place of every piece in the original text.

A text is first normalised by the model's compiled character map: at each place the longest
mapped prefix is replaced. The source of each change is noted, so every piece that the
normalised text is cut into can be traced back to the bytes it came from.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import map_texts
from tidewater.session import read_table

#: The sign that stands for a space in pieces.
SPACE = "▁"
#: Kinds of pieces in a model file.
CONTROL, OWN, BYTE = 3, 4, 6
#: More characters than any key of a character map has.
LONGEST_KEY = 64
#: Words whose pieces a worker remembers, and the characters of the longest of them.
REMEMBERED, LONGEST = 500_000, 32


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or number()
        yield tag >> 3, message[at:at + size]
        at += size


def field(number: int, value: int | bytes) -> bytes:
    """A protocol buffer field; whole numbers below 128 only, or bytes."""
    if isinstance(value, int):
        return bytes([number << 3, value])
    size, head = len(value), b""
    while size > 127:
        size, head = size >> 7, head + bytes([size & 127 | 128])
    return bytes([number << 3 | 2]) + head + bytes([size]) + value


def shorten(data: bytes, place: np.ndarray, pattern: bytes, new: bytes) -> tuple[bytes, np.ndarray]:
    """Replace all matches of a pattern by something shorter, and drop the places of the lost bytes."""
    kept = np.ones(len(place), bool)
    for match in re.finditer(pattern, data):
        kept[match.start() + len(new):match.end()] = False
    return re.sub(pattern, new, data), place[kept]


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 bytes, then the replacements.

    Each unit of the trie holds its own label, whether a key ends there, and where its
    children lie. The child for a byte is valid if its label is that byte.
    """

    def __init__(self, content: bytes):
        size = int.from_bytes(content[:4], "little")
        self.units = np.frombuffer(content[4:4 + size], "<u4").tolist()
        self.texts = content[4 + size:]
        self.starts = self._starts() if self.units else None

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)

    def _next(self, node: int, byte: int) -> int | None:
        child = node ^ self._children(self.units[node]) ^ byte
        return child if child < len(self.units) and self.units[child] & 0x800000FF == byte else None

    def _ends(self, node: int) -> bool:
        return bool(self.units[node] >> 8 & 1)

    def _starts(self) -> re.Pattern:
        """Finds the characters with which a key may start.

        Many keys are a letter and an accent. A letter whose keys all go on beyond ASCII counts
        only before such a character.
        """
        alone, before = [], []
        level = [(0, b"")]
        while level:
            longer = []
            for node, prefix in level:
                for byte in range(1, 256):
                    child = self._next(node, byte)
                    if child is None:
                        continue
                    key = prefix + bytes([byte])
                    if len(key) < (1 if key[0] < 128 else 2 if key[0] < 224 else 3 if key[0] < 240 else 4):
                        longer.append((child, key))
                    elif self._ends(child) or any(self._next(child, b) is not None for b in range(1, 128)):
                        alone.append(key.decode())
                    else:
                        before.append(key.decode())
            level = longer
        one_of = lambda signs: f"[{re.escape(''.join(signs))}]" if signs else "(?!)"
        return re.compile(f"{one_of(alone)}|{one_of(before)}(?=[^\\x00-\\x7f])")

    def longest(self, data: bytes) -> tuple[int, str] | None:
        """Length in bytes of the longest key at the start of ``data``, and its replacement."""
        node, found = 0, None
        for depth, byte in enumerate(data, 1):
            node = self._next(node, byte) if byte else None
            if node is None:
                break
            if self._ends(node):
                leaf = self.units[node ^ self._children(self.units[node])] & 0x7FFFFFFF
                found = depth, leaf
        return found and (found[0], self.texts[found[1]:self.texts.index(b"\0", found[1])].decode())

    def changes(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Start, end and replacement of each mapped part of a text, in characters."""
        done = 0
        for start in self.starts.finditer(text) if self.starts else ():
            at = start.start()
            data = text[at:at + LONGEST_KEY].encode() if at >= done else b""
            if data and (found := self.longest(data)):
                done = at + len(data[:found[0]].decode())
                yield at, done, found[1]


class Model:
    """A byte-pair model with byte fallback, as the sentencepiece library stores it."""

    def __init__(self, content: bytes):
        pieces = [dict(fields(value)) for number, value in fields(content) if number == 1]
        trainer, rules = ({k: v for n, value in fields(content) if n == number for k, v in fields(value)} for number in (2, 3))
        kinds = [piece.get(3, 1) for piece in pieces]
        names = [piece[1].decode() for piece in pieces]
        if trainer.get(3) != 2 or not trainer.get(35) or OWN in kinds or trainer.get(24) or not rules.get(5, 1):
            raise ValueError("the model must be a byte-pair model with byte fallback, spaces as word starts and no pieces of its user's own")
        self.begin, self.end = trainer.get(41, 1), trainer.get(42, 2)
        self.map = CharacterMap(rules.get(2, b""))
        self.prefix, self.single = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        #: What each id stands for in the normalised text.
        self.parts = [b"" if kind == CONTROL else bytes([int(name[3:5], 16)]) if kind == BYTE
                      else name.replace(SPACE, " ").encode() for name, kind in zip(names, kinds)]
        self.sizes = np.array([len(part) for part in self.parts])
        #: No piece has a space after another sign, so none crosses the start of a run of spaces.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", n) for n, kind in zip(names, kinds) if kind == 1)
        self.words = re.compile("(?s).+" if crossing else " *[^ ]+| +")
        #: The same model for texts that are normalised already.
        self.plain = content + field(3, field(2, b"") + field(3, 0) + field(4, 0) + field(5, 0))
        self.recent: dict[str, bytes] = {}

    @cached_property
    def library(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.plain)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, with plain spaces, and the source place of each of its bytes and of its end."""
        parts, places = [], []
        done = source = 0
        for start, end, new in [*self.map.changes(text), (len(text), len(text), "")]:
            size = len(text[done:start].encode())
            parts += text[done:start], new
            places += np.arange(source, source + size), np.full(len(new.encode()), source + size)
            source += size + len(text[start:end].encode())
            done = end
        normal, place = "".join(parts).encode(), np.concatenate([*places, [source]])
        if self.single:
            last = len(normal.rstrip(b" "))
            normal, place = shorten(normal[:last], place[:last + 1], rb"^ +|(?<= ) +", b"")
        normal, place = shorten(normal, place, SPACE.encode(), b" ")
        if self.prefix and (normal if self.single else text):
            normal, place = b" " + normal, np.concatenate([place[:1] if self.single else [0], place])
        return normal.decode(), place

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, np.ndarray]]:
        """For each text its ids (little-endian, 32 bits each) and the source byte at which each piece starts."""
        normal = [self.normalise(text) for text in texts]
        cut = [self.words.findall(text) for text, _ in normal]
        if len(self.recent) > REMEMBERED:
            self.recent.clear()
        new = list(set().union(*cut).difference(self.recent))
        found = self.library.encode([w.replace(" ", SPACE) for w in new], num_threads=1) if new else []
        self.recent.update(zip(new, (pack(f"<{len(ids)}I", *ids) for ids in found)))
        begin, end = pack("<I", self.begin), pack("<I", self.end)
        for words, (_, source) in zip(cut, normal):
            whole = b"".join([begin, *map(self.recent.__getitem__, words), end])
            yield whole, source[np.concatenate([[0], np.cumsum(self.sizes[np.frombuffer(whole, "<u4")])])]
        for word in new:
            if len(word) > LONGEST:
                del self.recent[word]

    def decode(self, ids: bytes) -> str:
        """The text of ids; begin and end ids have none, and the space before the first word goes."""
        data = b"".join(map(self.parts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return (data[1:] if self.prefix and data[:1] == b" " else data).decode(errors="replace")


@lru_cache(maxsize=1)
def load(shared: _Shared) -> Model:
    """The model; made once per worker and file."""
    return Model(shared.file.value)


class _Shared:
    """A broadcast file; equal to others with the same content."""

    def __init__(self, file, digest: int):
        self.file, self.digest = file, digest

    def __eq__(self, other) -> bool:
        return self.digest == other.digest

    def __hash__(self) -> int:
        return self.digest


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids``, ``offsets`` and ``decoded`` for every row.

    ``ids`` are those of the sentencepiece library with begin and end ids, as little-endian
    unsigned 32-bit integers. Piece k comes from the bytes ``offsets[k]`` up to
    ``offsets[k + 1]`` of the text in UTF-8; a piece without a source, such as the space put
    before a text, has none. ``decoded`` is the text that the ids stand for.

    Null and empty texts have the begin and end ids only, and decode to the empty string.
    Repeated rows each give a row; other columns are ignored; an empty table gives an empty
    result.
    """
    with open(model_file, "rb") as file:
        content = file.read()
    Model(content)  # refuses other kinds of models before any task starts
    shared = _Shared(docs.sparkSession.sparkContext.broadcast(content), hash(content))

    def rows(batch: list[str]) -> list:
        model = load(shared)
        ids, offsets = zip(*model.encode(batch))
        bounds = np.cumsum([0, *map(len, offsets)])
        return [list(ids), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(offsets), pa.int64())),
                [model.decode(i) for i in ids]]

    return map_texts(docs, id_col, text_col, "ids binary, offsets array<bigint>, decoded string", rows)


def run_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and decoded text of every document."""
    found = encode(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
