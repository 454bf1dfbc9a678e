from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


#: Texts that are easily mishandled: null, blank, very long, repeated, in several scripts.
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "x" * 60_000, "word " * 9_000, "Σίσυφος ΣΑΣ İstanbul", "日本語のテキスト",
             "don't  I'LL <|endoftext|> go\x1c\x85on", "tie tie tie tie tie tie", "tie tie tie tie tie tie", "a  b   c\n\n d"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts under repeated and null ids, with columns named like results."""
    rows = [(None if i == 3 else i // 2, t, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, mark string, n_tokens int").repartition(3)
