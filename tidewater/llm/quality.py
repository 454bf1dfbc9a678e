"""Quality rules over whole texts, run as a short-circuit cascade."""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import map_texts
from tidewater.session import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Measures:
    """Counts that every document has, whether or not it is kept."""

    words: list[str]
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list[str], width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    starts = [i for i, w in enumerate(windows) if times[w] > 1]
    np.add.at(inside, starts, 1)
    np.add.at(inside, np.array(starts) + width, -1)
    return int(np.count_nonzero(np.cumsum(inside)))


def measure(text: str) -> Measures:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)] if "\n" in text else []
    return Measures(words, sum(map(len, words)), sum(map(text.count, SYMBOLS)),
                    len(lines) - len(set(lines)), repeated_words(words))


def base_failed(m: Measures) -> bool:
    """Too short, or mostly made of repeated phrases."""
    return len(m.words) < 10 or 100 * m.n_repeat_words > 20 * len(m.words)


def _few_letters(text: str, m: Measures) -> bool:
    return sum(map(str.isalpha, text)) < 0.6 * m.word_chars


def _odd_word_length(text: str, m: Measures) -> bool:
    return not 2 * len(m.words) <= m.word_chars <= 15 * len(m.words)


def _many_symbols(text: str, m: Measures) -> bool:
    return m.n_symbols > 0.25 * len(m.words)


def _repeated_lines(text: str, m: Measures) -> bool:
    return m.n_dup_lines > 0.3 * (text.count("\n") + 1)


def _few_distinct_words(text: str, m: Measures) -> bool:
    return len(set(m.words)) < 0.1 * min(len(m.words), 1000)


def _one_long_word(text: str, m: Measures) -> bool:
    return 2 * max(map(len, m.words), default=0) > m.word_chars


#: Each rule says whether it rejects a text. Their order here does not matter.
RULES: dict[str, Callable[[str, Measures], bool]] = {
    "few_letters": _few_letters,
    "odd_word_length": _odd_word_length,
    "many_symbols": _many_symbols,
    "repeated_lines": _repeated_lines,
    "few_distinct_words": _few_distinct_words,
    "one_long_word": _one_long_word,
}


def order_rules(sample: list[str], rules: dict = RULES) -> list[str]:
    """Rule names by texts rejected per second, measured on ``sample``, best first.

    For rules that reject independently this order has the least expected cost. It changes
    the time the cascade takes, never its verdict.
    """
    measured = [(text, m) for text in sample if not base_failed(m := measure(text))]
    rate = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sum(rejects(text, m) for text, m in measured)
        rate[name] = (rejected + 0.5) / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=rate.get, reverse=True)


def apply_rules(docs: DataFrame, sample_rows: int = 400, sample_chars: int = 20_000,
                rules: dict = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, ``base_failed`` and ``kept`` for every row.

    Words are runs of characters other than ASCII white space. A text fails the base check
    with fewer than 10 words, or with over 20 % of its words in 5-word windows that recur.
    The others pass through ``rules``, which stop at the first that rejects.

    The order of the rules is set on at most ``sample_rows`` texts of at most
    ``sample_chars`` characters; the verdict does not depend on it. Null and empty texts
    have no words and fail. Repeated rows each give a row; other columns are ignored; an
    empty table gives an empty result.
    """
    sample = docs.select(F.substring(docs[text_col], 1, sample_chars).alias("t")).where("t IS NOT NULL")
    order = order_rules([row.t for row in sample.limit(sample_rows).collect()], rules)

    def rows(batch: list[str]) -> list:
        out = np.zeros((5, len(batch)), dtype=np.int64)
        failed, kept = np.zeros(len(batch), dtype=bool), np.zeros(len(batch), dtype=bool)
        for i, text in enumerate(batch):
            m = measure(text)
            out[:, i] = len(m.words), m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words
            failed[i] = base_failed(m)
            kept[i] = not failed[i] and not any(rules[name](text, m) for name in order)
        return [*out, failed, kept]

    return map_texts(docs, id_col, text_col, "n_words bigint, word_chars bigint, n_symbols bigint, "
                     "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean", rows)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict of every document."""
    return apply_rules(read_table(spark, tables_dir, "documents"))
