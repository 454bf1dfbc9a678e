"""Token counts of whole texts, as a public tokenizer file gives them."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.batches import map_texts
from tidewater.session import read_table

#: Unicode white space. A byte-level tokenizer never joins a character with white space
#: after it, so a text may be cut before each run of white space.
SPACE = "\t-\r \x85\xa0  -     　"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: No token joins a letter with a digit or an East Asian stop after it, so text without spaces may be cut there.
INSIDE = re.compile("(?<=[A-Za-zぁ-んァ-ヶ一-龥가-힣])(?=[0-9、。，！？：；])")
#: Bytes handed to the tokenizer in one call.
CALL_BYTES = 1 << 20
#: Pieces whose lengths a worker remembers, and the most characters of one.
REMEMBERED, LONGEST = 400_000, 64


def safe_pieces(text: str) -> list[str]:
    """``text`` cut where no token crosses; long pieces without white space are cut inside too."""
    pieces = PIECE.findall(text)
    if max(map(len, pieces), default=0) <= LONGEST:
        return pieces
    return [part for piece in pieces for part in (INSIDE.split(piece) if len(piece) > LONGEST else (piece,))]


def balanced(pieces: list[str], limit: int = CALL_BYTES) -> Iterator[list[str]]:
    """Group pieces into batches of about ``limit`` UTF-8 bytes, at least one piece each."""
    batch, size = [], 0
    for piece in pieces:
        more = len(piece) if piece.isascii() else len(piece.encode())
        if batch and size + more > limit:
            yield batch
            batch, size = [], 0
        batch.append(piece)
        size += more
    if batch:
        yield batch


@lru_cache(maxsize=2)
def _lengths(kind: str, digest: str, load: Callable[[], bytes]) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts; made once per worker and tokenizer file."""
    if kind == ".model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=load())
        return lambda batch: [len(ids) for ids in model.encode(batch, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(load().decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    known: dict[str, int] = {}

    def count(batch: list[str]) -> list[int]:
        cut = [safe_pieces(text) for text in batch]
        if len(known) > REMEMBERED:
            known.clear()
        new = list(set().union(*cut).difference(known))
        for part in balanced(new):
            known.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        lengths = [sum(map(known.__getitem__, pieces)) for pieces in cut]
        for piece in new:
            if len(piece) > LONGEST:
                del known[piece]
        return lengths

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row.

    ``tokenizer_file`` is a byte-level ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece; its content travels with the tasks. No begin, end or
    padding token is added, and special strings inside a text count as the library counts
    them by default. Long texts are cut at white space, where no token crosses, and long pieces
    without any are cut before digits and East Asian stops. A short piece that recurs is encoded once per worker. A ``.model`` text is encoded whole, because
    that library's tokens may cross white space.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows each give a row; other
    columns are ignored; an empty table gives an empty result.
    """
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    kind, digest = os.path.splitext(tokenizer_file)[1], hashlib.sha256(content).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def rows(batch: list[str]) -> list:
        count = _lengths(kind, digest, _Load(shared))
        lengths = np.array(count(batch) if batch else [], dtype=np.int64)
        return [np.array([len(t.encode()) for t in batch], dtype=np.int64), lengths, lengths > limit]

    return map_texts(docs, id_col, text_col, "n_bytes bigint, n_tokens bigint, over_limit boolean", rows)


class _Load:
    """Reads the broadcast file; equal to every other, so that the digest alone tells files apart."""

    def __init__(self, shared):
        self.shared = shared

    def __call__(self) -> bytes:
        return self.shared.value

    def __eq__(self, other) -> bool:
        return isinstance(other, _Load)

    def __hash__(self) -> int:
        return 0


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents with the byte-level vocabulary of 50,257 ids."""
    return count_tokens(read_table(spark, tables_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
