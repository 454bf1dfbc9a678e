"""Periodic runs of words: stretches such as menus, logs or looped output that repeat one period.

The search sorts all suffixes of a text and looks at each interval of suffixes that share
their first d words. Two of them that start d words apart and differ right after those words
are a square, one period written twice, that can't be shifted to the right. Each run has
exactly one such square for its period, its last; shifting that to the left gives the run.
"""

from __future__ import annotations

from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import map_texts

#: Least words of a run, and least number of periods in it.
WORDS, PERIODS = 6, 4
#: Suffixes looked at together.
TOGETHER = 1 << 20
#: Words indexed together, unless one text has more.
INDEXED = 1 << 18


def split_blocks(names: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Names of blocks of ``2 * width`` words from the names of blocks of ``width`` words.

    ``names[i]`` stands for the words of a text from position i. Equal blocks share a name, and
    names sort as the blocks do. A name leaves room for as many others as blocks share it, so
    only shared ones change. ``ends`` holds the end of the text of each position; a block that
    reaches beyond it is shorter than all others of its text.
    """
    tied = np.flatnonzero(shared(names))
    after = tied + width
    inside = after < ends[tied]
    second = np.where(inside, names[np.where(inside, after, 0)] + 1, 0)
    order = np.argsort(names[tied] << 32 | second)
    first, second = names[tied[order]], second[order]
    place = np.arange(len(order))
    old = np.concatenate([[True], first[1:] != first[:-1]])[:len(order)]
    new = old | np.concatenate([[True], second[1:] != second[:-1]])[:len(order)]
    start = lambda marks: np.maximum.accumulate(np.where(marks, place, 0))
    names = names.copy()
    names[tied[order]] = first + start(new) - start(old)
    return names


def shared(names: np.ndarray) -> np.ndarray:
    """Whether each name occurs more than once."""
    return np.bincount(names)[names] > 1 if len(names) else np.zeros(0, bool)


class Suffixes:
    """The suffixes of several texts in order, text by text, with what neighbours share."""

    def __init__(self, blocks: list[np.ndarray], begins: np.ndarray, ends: np.ndarray):
        while shared(blocks[-1]).any():
            blocks.append(split_blocks(blocks[-1], ends, 1 << len(blocks) - 1))
        self.blocks, self.begins, self.sizes = blocks[:-1], begins, ends - begins
        self.order = np.argsort(blocks[-1])
        self.place = np.empty(len(self.order), np.int64)
        self.place[self.order] = np.arange(len(self.order))
        self.common = np.concatenate([[0], self._common(self.order[:-1], self.order[1:]), [0]])

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words each two suffixes share at their start."""
        total = np.zeros(len(a), np.int64)
        last = len(self.place) - 1
        for k in reversed(range(len(self.blocks))):
            x, y = a + total, b + total
            names = self.blocks[k]
            total += ((names[np.minimum(x, last)] == names[np.minimum(y, last)]) & (np.maximum(x, y) <= last)).astype(np.int64) << k
        return total

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before a position a of a text equal those before a later one b."""
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.blocks))):
            x = a - total - (1 << k)
            inside = x >= self.begins[a]
            x = np.where(inside, x, 0)
            total += (inside & (self.blocks[k][x] == self.blocks[k][x + b - a])).astype(np.int64) << k
        return total

    def sides(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval around each border ``at`` between neighbours, as its first place and its end.

        It goes left as long as neighbours share more words than at the border, and right as
        long as they share at least as many.
        """
        depth = self.common[at]
        low, longest = [self.common], int(self.sizes.max(initial=0))
        while 1 << len(low) <= longest:
            step = 1 << len(low) - 1
            low.append(np.minimum(low[-1], np.concatenate([low[-1][step:], np.zeros(min(step, len(low[-1])), np.int64)])))
        left, right = at.copy(), at + 1
        for k in reversed(range(len(low))):
            x = left - (1 << k)
            left = np.where((x >= 0) & (low[k][np.maximum(x, 0)] > depth), x, left)
            x = np.minimum(right, len(self.common) - 1)
            right = np.where(low[k][x] >= depth, right + (1 << k), right)
        return left - 1, right

    def squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and period of each square that can't be shifted right, if its text has room for a run of the period.

        Each border between neighbours in an interval splits it in two. Of the smaller part, every
        suffix looks for the one that starts a period earlier or later in the other part.
        """
        at = np.flatnonzero(self.common)
        at = at[PERIODS * self.common[at] <= self.sizes[self.order[at]]]
        left, right = self.sides(at)
        small_left = at - left <= right - at
        begin, size = np.where(small_left, left, at), np.minimum(at - left, right - at)
        other, other_end = np.where(small_left, at, left), np.where(small_left, right, at)
        found = []
        part = np.cumsum(size) // TOGETHER
        for rows in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
            row = np.repeat(rows, size[rows])
            offset = np.arange(len(row)) - np.repeat(np.cumsum(size[rows]) - size[rows], size[rows])
            position, period = self.order[begin[row] + offset], self.common[at[row]]
            for partner in (position - period, position + period):
                place = self.place[np.clip(partner, 0, len(self.place) - 1)]
                hit = (partner >= 0) & (partner < len(self.place)) & (place >= other[row]) & (place < other_end[row])
                found.append((np.minimum(position, partner)[hit], period[hit]))
        starts, periods = zip(*found)
        return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in texts that stand one after the other.

    ``words`` holds a number for each word and ``sizes`` the words of each text. Runs come in
    order of start and then period; starts count from the first text's first word.

    A run has a block of four words twice, so texts without one are left out before all
    suffixes are sorted.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)[text]
    order = np.argsort(text << 32 | words)
    new = np.concatenate([[True], (np.diff(words[order]) != 0) | (np.diff(text[order]) != 0)])[:len(order)]
    names = np.empty(len(words), np.int64)
    names[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    blocks = [names]
    for width in (1, 2):
        blocks.append(split_blocks(blocks[-1], ends, width))
    repeating = np.zeros(len(sizes), bool)
    repeating[text[shared(blocks[-1])]] = True
    kept = np.flatnonzero(repeating[text])
    if not len(kept):
        return (np.empty(0, np.int64),) * 3
    ends = np.cumsum(np.where(repeating, sizes, 0))[text[kept]]
    suffixes = Suffixes([b[kept] for b in blocks], ends - sizes[text[kept]], ends)
    start, period = suffixes.squares()
    back = suffixes.common_before(start, start + period)
    length = back + 2 * period
    start = start - back
    long = length >= np.maximum(WORDS, PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A run of period q also has the periods 2q, 3q and so on; the least one names it.
    least = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(length) != 0)])[:len(start)]
    start, length, period = start[least], length[least], period[least]
    order = np.lexsort((period, start))
    return kept[start[order]], length[order], period[order]


def _report(batch: list[str]) -> list:
    """The columns of ``periodic_runs`` for some texts."""
    cut = [text.encode().split() for text in batch]
    sizes = np.array([len(words) for words in cut], np.int64)
    found: list[list] = [[], [], []]
    offsets, collapsed = [0], []
    group = np.cumsum(sizes) // INDEXED
    for rows in np.split(np.arange(len(cut)), np.flatnonzero(np.diff(group)) + 1):
        words = [w for k in rows for w in cut[k]]
        names = dict(zip(dict.fromkeys(words), count()))
        start, length, period = find_runs(np.fromiter(map(names.__getitem__, words), np.int64, len(words)), sizes[rows])
        begins = np.cumsum(sizes[rows]) - sizes[rows]
        bounds = np.searchsorted(start, [*begins, len(words)])
        for k, begin, low, high in zip(rows, begins, bounds, bounds[1:]):
            part = start[low:high] - begin, length[low:high], period[low:high]
            for column, values in zip(found, part):
                column.append(values)
            offsets.append(offsets[-1] + int(high - low))
            kept = cut[k]
            if high > low:
                change = np.zeros(len(kept) + 1, np.int64)
                np.add.at(change, part[0] + part[2], 1)
                np.add.at(change, part[0] + part[1], -1)
                kept = compress(kept, (np.cumsum(change[:-1]) == 0).tolist())
            collapsed.append(b" ".join(kept).decode())
    lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *c])))
             for c in found]
    return [*lists, pa.array(collapsed, pa.string())]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``runs`` and ``collapsed`` for every row.

    Words are separated by ASCII white space, compared exactly and numbered from 0. A run is a
    stretch of at least six words and four periods in which words one period apart are equal,
    and which no neighbouring word extends. ``runs`` lists (``start``, ``length``, ``period``)
    by start and then period, with the least period of each. ``collapsed`` is the text with one
    space between words and only the first period of each run.

    Null, empty and blank texts have no runs and collapse to the empty string. Repeated rows
    each give a row; other columns are ignored; an empty table gives an empty result. A text is
    indexed whole, which takes some hundred bytes of memory a word.
    """
    schema = "start array<bigint>, length array<bigint>, period array<bigint>, collapsed string"
    found = map_texts(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")), "id", "text", schema, _report)
    return found.select(F.col("id").alias(id_col), F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One line for each row of ``periodic_runs``: its number of runs, the run with the most
    periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first one counts, then the one with the shorter period.
    Texts without a run have nulls there.
    """
    found = periodic_runs(docs, id_col, text_col)
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("most", most).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), "most.length",
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
