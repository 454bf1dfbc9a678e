"""Near-duplicate texts: a similarity join on the Jaccard index of word shingles.

Two sets with an index of at least t share a shingle among the first part of each, if both
list their shingles in one order. Rare shingles come first in it, so few texts meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import sliced
from tidewater.llm.components import components, stored
from tidewater.session import read_table

WORDS = 5
#: Least Jaccard index of a link, in percent.
PERCENT = 75
#: Shingles are counted in 2 to this power bins, whose sums order them by rarity.
RARITY_BITS = 22
#: Bits of a set's bitmap. Bits that only one of two sets has bound their overlap.
BITS = 4096
#: Bytes of text whose shingles are computed at a time.
STEP = 2 << 20

_random = np.random.default_rng(20240501)
SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
LETTERS = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
LETTERS[65:91] = LETTERS[97:123]
LETTERS[SPACE] = 0
FACTORS = _random.integers(0, 1 << 63, WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, FACTORS[WORDS])]), dtype=np.uint64)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The distinct 64-bit shingle hashes of each text, sorted; empty for null and blank texts.

    Words are runs of bytes other than ASCII white space, A-Z read as a-z. A text with fewer
    than five words has one shingle, all its words.
    """
    texts = [t.as_buffer() if t.is_valid else b"" for t in column]
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    filled = ~SPACE[data]
    starts = np.flatnonzero(filled & ~np.concatenate([[False], filled[:-1]]))
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(texts)
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    longest = int(place[filled].max())
    words = mixed(np.add.reduceat(LETTERS[data] * powers(longest)[np.minimum(place, longest)], starts))
    ends = np.searchsorted(starts, np.cumsum(sizes))
    whole = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for k in range(WORDS):
        whole += words[k:k + len(whole)] * FACTORS[k]
    whole = mixed(whole)
    sets, first = [], 0
    for end in ends:
        count = end - first
        if count >= WORDS:
            sets.append(np.unique(whole[first:end - WORDS + 1]))
        else:
            short = (words[first:end] * FACTORS[:count]).sum(dtype=np.uint64, keepdims=True) + np.uint64(count)
            sets.append(mixed(short) if count else np.empty(0, np.uint64))
        first = end
    return sets


def set_mark(values: np.ndarray) -> int:
    """A 64-bit mark that equal sets share."""
    return int(mixed(mixed(values + FACTORS[0]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(values))).view(np.int64)[0])


def bitmap(values: np.ndarray) -> np.ndarray:
    """A set as ``BITS`` bits, one for each residue that occurs, in 64-bit numbers."""
    bits = np.zeros(BITS, bool)
    bits[values % np.uint64(BITS)] = True
    return np.packbits(bits).view(np.int64)


def tally(rows: DataFrame, bits: int, numbers) -> np.ndarray:
    """Count numbers in bins, over all rows, by their top ``bits`` bits; in eighths of a doubling.

    ``numbers`` maps a record batch to an array of unsigned 64-bit numbers. Each task sends one
    array of fixed size, where a bin holds 255 at most, and the arrays are summed in two steps,
    so no task reads them all.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.uint32)
        for batch in sliced(batches, 0, STEP):
            np.add.at(total, numbers(batch) >> np.uint64(64 - bits), np.uint32(1))
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([np.minimum(total, 255).astype(np.uint8).tobytes()], pa.binary())], ["bins"])

    def add(kind: type, last: bool = False):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 << bits, np.uint32)
            for row in (row for batch in batches for row in batch.column(0)):
                total += np.frombuffer(row.as_buffer(), kind)
            if last:
                total = np.minimum(8 * np.log2(total + 1, dtype=np.float32), 255).astype(np.uint8)
            if total.any():
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["bins"])

        return run

    sums = rows.mapInArrow(count, "bins binary").repartition(8).mapInArrow(add(np.uint8), "bins binary")
    whole = sums.repartition(1).mapInArrow(add(np.uint32, last=True), "bins binary").first()
    return np.frombuffer(whole.bins, np.uint8) if whole else np.zeros(1 << bits, np.uint8)


def rarity(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often the shingles of each bin occur in all texts."""
    return tally(docs.select(docs[text_col]), RARITY_BITS,
                 lambda batch: np.concatenate([*shingle_sets(batch.column(0)), np.empty(0, np.uint64)]))


def prefix_length(size: int, percent: int) -> int:
    """Shingles of a set of which a partner must share one: all but the least overlap, plus one."""
    return size + (percent * size) // -100 + 1


def summaries(docs: DataFrame, counts: np.ndarray, percent: int, id_col: str, text_col: str) -> DataFrame:
    """For each text its id, set size, mark, bitmap and rare-first prefix.

    The bitmap and the prefix are left out where the same task has met an equal set before.
    """
    narrow = docs.select(docs[text_col].alias("text"), docs[id_col].alias("id"))
    bins = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in sliced(batches, 0, STEP):
            rows = []
            for values in shingle_sets(batch.column(0)):
                mark = set_mark(values) if len(values) else None
                if mark is None or mark in met:
                    rows.append((len(values), mark, None, None))
                    continue
                met.add(mark)
                order = np.lexsort((values, bins.value[values >> np.uint64(64 - RARITY_BITS)]))
                prefix = values[order[:prefix_length(len(values), percent)]].view(np.int64)
                rows.append((len(values), mark, bitmap(values), prefix))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))))],
                ["id", "size", "mark", "bits", "prefix"])

    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, size bigint, mark bigint, bits array<bigint>, prefix array<bigint>")


def full_sets(docs: DataFrame, wanted: DataFrame, text_col: str) -> DataFrame:
    """(``mark``, ``items``) of the sets whose mark is in ``wanted``, once each.

    Bins over the wanted marks keep most other sets from being sent anywhere.
    """
    bits = 19
    number = lambda marks: mixed(marks.to_numpy(zero_copy_only=False).view(np.uint64))
    bins = docs.sparkSession.sparkContext.broadcast(
        np.packbits(tally(wanted.select(F.col("mark").cast("string")), bits, lambda b: number(pc.cast(b.column(0), pa.int64()))) > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hit, met = np.unpackbits(bins.value), set()
        for batch in sliced(batches, 0, STEP):
            sets = [s for s in shingle_sets(batch.column(0)) if len(s)]
            marks = np.array([set_mark(s) for s in sets], np.int64)
            rows = [k for k in np.flatnonzero(hit[number(pa.array(marks)) >> np.uint64(64 - bits)]) if not (marks[k] in met or met.add(marks[k]))]
            yield pa.RecordBatch.from_arrays([pa.array(marks[rows]), pa.array([sets[k].view(np.int64) for k in rows], pa.list_(pa.int64()))],
                                             ["mark", "items"])

    found = docs.select(docs[text_col]).mapInArrow(run, "mark bigint, items array<bigint>")
    return found.join(wanted, "mark", "left_semi").groupBy("mark").agg(F.first("items").alias("items"))


def least_overlap(a: Column, b: Column, percent: int) -> Column:
    """The overlap that sets of sizes a and b need: the least o with 100 o >= percent (a + b - o)."""
    return F.ceil((a + b) * percent / F.lit(100 + percent) - 1e-9)


def can_be_smaller(x: Column, percent: int) -> Column:
    """Whether a set (``size``, ``at``) can be the smaller one of a similar pair that first meets here.

    It then needs at least the overlap of two sets of its own size, all of it from here on. That leaves
    about a seventh of the set instead of a quarter, so texts that only share a template rarely meet.
    """
    return x["size"] - x["at"] >= least_overlap(x["size"], x["size"], percent)


def possible(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets (``size``, ``at``) that share the shingle at these places can be similar.

    They share at most what both have before it and what both have from it on.
    """
    most = F.least(a["at"], b["at"]) + F.least(a["size"] - a["at"], b["size"] - b["at"])
    return F.least(F.least(a["size"], b["size"]), most) >= least_overlap(a["size"], b["size"], percent)


def possible_from_here(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets (``size``, ``at``) can be similar if this shingle is the first they share.

    Every similar pair has such a first shingle, so a search that meets each pair at all its
    shared prefix shingles misses none by this.
    """
    return F.least(a["size"] - a["at"], b["size"] - b["at"]) >= least_overlap(a["size"], b["size"], percent)


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int, text_col: str) -> DataFrame:
    """The pairs (``a``, ``b``) of marks whose sets are similar enough.

    The bitmaps bound the overlap and reject most other pairs before any whole set is sent.
    """
    left, right = (nodes.select(F.col("mark").alias(x), F.col("size").alias(f"size_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    need = least_overlap(F.col("size_a"), F.col("size_b"), percent)
    alone = lambda x, y: F.aggregate(F.zip_with(f"bits_{x}", f"bits_{y}", lambda i, j: F.bit_count(i.bitwiseAND(F.bitwise_not(j)))),
                                     F.lit(0), lambda total, n: total + n)
    shared = F.least(F.col("size_a") - alone("a", "b"), F.col("size_b") - alone("b", "a"))
    near = stored(pairs.join(left, "a").join(right, "b").where(shared >= need)
                  .select("a", "b", need.alias("need")), "candidates")
    if near.isEmpty():
        return near.select("a", "b")
    sets = full_sets(docs, near.select(F.explode(F.array("a", "b")).alias("mark")).distinct(), text_col)
    both = near.join(sets.select(F.col("mark").alias("a"), F.col("items").alias("items_a")), "a").join(
        sets.select(F.col("mark").alias("b"), F.col("items").alias("items_b")), "b")
    return both.where(F.size(F.array_intersect("items_a", "items_b")) >= F.col("need")).select("a", "b")


def similar_groups(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every row.

    Two texts are linked when the Jaccard index of their sets of distinct 5-word shingles is
    at least ``percent``. A component is what links connect, and its id is the smallest one in
    it. Sets are compared by 64-bit hashes of their shingles.

    Equal sets count as one. Of the sets that share a prefix shingle, each is first compared
    with the one in which it stands first: that with the fewest rare shingles, and so the
    closest to a common original. Where that leaves a shingle's sets in several components, every pair
    across components is compared too. So a group of near copies costs as many comparisons
    as it has texts, and no link between components is missed.

    Null and blank texts have no shingles and are linked with nothing, not even each other.
    Repeated rows each give a row; other columns are ignored; an empty table gives an empty
    result.
    """
    texts = stored(summaries(docs, rarity(docs, text_col), percent, id_col, text_col), "summaries")
    nodes = stored(texts.where("bits IS NOT NULL").groupBy("mark").agg(
        F.first("size").alias("size"), F.first("bits").alias("bits")), "nodes")

    entries = texts.where("prefix IS NOT NULL").select("mark", "size", F.posexplode("prefix").alias("at", "shingle"))
    own = F.struct("at", "mark", "size")
    hub = F.min(own).over(Window.partitionBy("shingle"))
    stars = stored(entries.select("shingle", own.alias("own"), hub.alias("hub")).where("own.mark <> hub.mark"), "stars")
    first = stars.where(possible(F.col("own"), F.col("hub"), percent)).select(
        F.least("own.mark", "hub.mark").alias("a"), F.greatest("own.mark", "hub.mark").alias("b")).distinct()
    links = stored(verified(first, nodes, docs, percent, text_col), "links")
    roots = stored(components(links), "roots")

    root = F.coalesce("root", "mark")
    members = stars.select("shingle", "own", F.col("own.mark").alias("mark")).join(
        roots.withColumnRenamed("node", "mark"), "mark", "left").select("shingle", "own", root.alias("root")).distinct()
    several = members.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                             F.bit_xor("own.mark").alias("group"), F.count("*").alias("n"),
                                             F.sum("own.at").alias("place")).where("low <> high")
    # A shared passage has many shingles with the same texts; the first of them brings these together.
    several = several.groupBy("group", "n").agg(F.min_by("shingle", "place").alias("shingle"))
    open_members = stored(members.join(several, "shingle", "left_semi"), "open-members")
    x, y = open_members.where(can_be_smaller(F.col("own"), percent)).alias("x"), open_members.alias("y")
    rank = lambda side: F.struct(f"{side}.own.size", f"{side}.own.mark")
    second = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (rank("x") < rank("y"))
                    & (F.col("x.root") != F.col("y.root")) & possible_from_here(F.col("x.own"), F.col("y.own"), percent))
    second = second.select(F.least("x.own.mark", "y.own.mark").alias("a"), F.greatest("x.own.mark", "y.own.mark").alias("b")).distinct()
    more = verified(second.join(first, ["a", "b"], "left_anti"), nodes, docs, percent, text_col)
    for side in "ab":  # only the groups that new links join are solved again
        more = more.join(roots.select(F.col("node").alias(side), "root"), side, "left").withColumn(side, F.coalesce("root", side)).drop("root")
    joined = stored(components(stored(more.distinct(), "links")), "roots")

    known = texts.where("mark IS NOT NULL").groupBy("mark").agg(F.min("id").alias("id"))
    known = known.join(roots.withColumnRenamed("node", "mark"), "mark", "left").withColumn("node", root).drop("root")
    known = known.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = known.groupBy("root").agg(F.min("id").alias("component_id"))
    named = known.join(least, "root").select("mark", "component_id")
    return texts.join(named, "mark", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
