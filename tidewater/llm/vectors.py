"""Near-duplicate vectors: spherical k-means cells, and blocks of cosines within them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components, stored
from tidewater.session import read_table

#: Vectors on either side of one block of cosines.
BLOCK = 1024
#: Vectors on either side that one task holds at once: as many as have ``NUMBERS`` elements, and at least ``FEWEST``.
NUMBERS, FEWEST = 1 << 20, 2048


def unit(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of length 1, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Up to ``cells`` unit centres of unit rows; each round moves them to their rows' mean direction."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.permutation(len(rows))[:cells]]
    for _ in range(rounds):
        home = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return np.unique(centres, axis=0)


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Parts of at most ``BLOCK`` rows whose vectors are equally long, with that length."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("embedding"))
        for length in pc.unique(lengths).to_pylist():
            part = batch.filter(pc.equal(lengths, length))
            for at in range(0, part.num_rows, BLOCK):
                yield length, part.slice(at, BLOCK)


def measured_cells(vectors: DataFrame, centres: dict[int, np.ndarray]) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """For each centre, by length: the least cosine of the vectors that live in its cell, 2 for an empty cell, and their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, part in by_length(batches):
            if length in centres:
                near = unit(part.column("embedding")) @ centres[length].T
                row, cell = np.nonzero(near >= near.max(axis=1, keepdims=True) - 1e-9)
                least = np.full(len(centres[length]), 2.0)
                np.minimum.at(least, cell, near[row, cell])
                found = np.flatnonzero(least < 2)
                living = np.bincount(near.argmax(axis=1), minlength=len(least))[found]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), length), pa.int32()), pa.array(found, pa.int32()), pa.array(least[found]), pa.array(living)],
                                                 ["length", "cell", "least", "living"])

    edges = {length: np.full(len(rows), 2.0) for length, rows in centres.items()}
    living = {length: np.zeros(len(rows), np.int64) for length, rows in centres.items()}
    if centres:
        found = vectors.select("embedding").mapInArrow(run, "length int, cell int, least double, living bigint")
        for row in found.groupBy("length", "cell").agg(F.min("least").alias("least"), F.sum("living").alias("living")).collect():
            edges[row.length][row.cell], living[row.length][row.cell] = row.least, row.living
    return edges, living


def regions(living: np.ndarray, most: int) -> np.ndarray:
    """The region of each cell: runs of cells in which at most ``most`` vectors live, or a single larger cell."""
    found, region, held = [], 0, 0
    for n in living:
        if held and held + n > most:
            region, held = region + 1, 0
        held += n
        found.append(region)
    return np.array(found)


def into_cells(vectors: DataFrame, centres: dict[int, np.ndarray], least: float, spread: float) -> DataFrame:
    """``vectors`` with a row for each ``region`` in which a vector lives or visits ``cells``; ``home`` is the cell it lives in.

    A vector lives in the cell of its nearest centre among those for its ``length``; a length
    without centres is one cell. It visits a later cell if a vector with a cosine of ``least``
    to it could live there: the plane between the two centres must be within that angle, and
    so must the cell's furthest vector. With a finite ``spread``, the plane must also be nearer
    than so many standard deviations of a step in a random direction.

    Neighbouring cells form regions, so a vector that visits many cells is copied once for each region.
    """
    angle = np.arccos(np.clip(least, -1, 1))
    edges, living = measured_cells(vectors, centres)
    region_of = {length: regions(n, max(FEWEST, NUMBERS // length)) for length, n in living.items()}

    def visited(length: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if length not in centres:
            return np.arange(len(rows)), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        points = centres[length]
        reach = np.sin(angle) if angle < np.pi / 2 else 2.0
        if np.isfinite(spread):
            reach = min(reach, spread * np.sqrt(1 - least ** 2) / (least * np.sqrt(length)))
        apart = np.linalg.norm(points[:, None] - points[None], axis=2)
        near = rows @ points.T
        home = near.argmax(axis=1)
        close = near.max(axis=1, keepdims=True) - near <= reach * apart[home] + 1e-7
        widest = np.where(edges[length] < 2, np.arccos(np.clip(edges[length], -1, 1)), -np.inf)
        close &= np.arccos(np.clip(near, -1, 1)) <= angle + widest + 1e-6
        close &= np.arange(len(points)) > home[:, None]
        close[np.arange(len(rows)), home] = True
        return *np.nonzero(close), home

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, part in by_length(batches):
            row, cell, home = visited(length, unit(part.column("embedding")))
            region = region_of[length][cell] if length in centres else cell
            first = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(region, prepend=-1))
            row, cells = row[first], pa.ListArray.from_arrays(pa.array(np.append(first, len(cell)), pa.int32()), pa.array(cell, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*part.take(pa.array(row)).columns, pa.array(np.full(len(row), length), pa.int32()), pa.array(region[first], pa.int32()), cells, pa.array(home[row], pa.int32())],
                [*part.schema.names, "length", "region", "cells", "home"])

    return vectors.mapInArrow(run, "mark bigint, copies bigint, embedding array<float>, length int, region int, cells array<int>, home int")


def linked_groups(hit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each connected part of a matrix of links."""
    open_rows = hit.any(axis=1)
    while open_rows.any():
        new = np.zeros(len(hit), bool)
        new[open_rows.argmax()] = True
        rows, columns = new.copy(), np.zeros(hit.shape[1], bool)
        while new.any():
            columns |= hit[new].any(axis=0)
            new = hit[:, columns].any(axis=1) & ~rows
            rows |= new
        open_rows &= ~rows
        yield np.flatnonzero(rows), np.flatnonzero(columns)


def compare(least: float):
    """A function from one part of a region to (``mark``, ``links``, ``peer``) rows.

    The vectors on the left meet those on the right that live in or visit their cell, in blocks. Each vector
    gets its number of partners in the block, copies included; two that live in the cell meet once on each
    side, so only visitors are counted on the right. Each connected part gives links from all its vectors
    to one, which keeps it connected.
    """
    def block(living: pa.Table, other: pa.Table, visits: np.ndarray) -> pa.Table:
        marks, peers = living["mark"].to_numpy(), other["mark"].to_numpy()
        hit = unit(living["embedding"].combine_chunks()) @ unit(other["embedding"].combine_chunks()).T >= least
        row, column = np.flatnonzero(hit.any(axis=1)), np.flatnonzero(hit.any(axis=0))
        marks, peers = marks[row], peers[column]
        hit = hit[np.ix_(row, column)] & (marks[:, None] != peers[None])
        links = hit @ other["copies"].to_numpy()[column]
        back = (living["copies"].to_numpy()[row] @ hit) * visits[column]
        pairs = [np.empty((2, 0), np.int64)]
        for rows, columns in linked_groups(hit):
            group = np.unique(np.concatenate([marks[rows], peers[columns]]))
            pairs.append(np.stack([group[1:], np.full(len(group) - 1, group[0])]))
        a, b = np.concatenate(pairs, axis=1)
        marks, links = np.concatenate([marks, peers]), np.concatenate([links, back])
        found = np.flatnonzero(links)
        return pa.table({"mark": np.concatenate([marks[found], a]), "links": np.concatenate([links[found], np.zeros(len(a), np.int64)]),
                         "peer": np.concatenate([marks[found], b])})

    def run(table: pa.Table) -> pa.Table:
        left, right = table.filter(pc.field("left")), table.filter(~pc.field("left"))
        cells = right["cells"].combine_chunks()
        guest, cell = pc.list_parent_indices(cells).to_numpy(), cells.flatten().to_numpy()
        found = [pa.table({name: pa.array([], pa.int64()) for name in ("mark", "links", "peer")})]
        for own in pc.unique(left["home"]).to_pylist():
            living, there = left.filter(pc.field("home") == own), guest[cell == own]
            for at in range(0, len(there), BLOCK):
                other = right.take(pa.array(there[at:at + BLOCK]))
                visits = other["home"].to_numpy() != own
                found += [block(living.slice(i, BLOCK), other, visits) for i in range(0, len(living), BLOCK)]
        return pa.concat_tables(found).combine_chunks()

    return run


def near_duplicates(rows: DataFrame, least: float = 0.9, cell_size: int = 1000, most_cells: int = 1024,
                    sample: int = 20_000, spread: float = float("inf"), id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two vectors are linked when their cosine is at least ``least``. ``n_links`` counts a
    vector's partners. A component is what links connect; its id is the smallest one in it,
    and the vector with that id is kept.

    The centres are fitted on about ``sample`` vectors, for each vector length one for each
    ``cell_size`` rows and at most ``most_cells``. No link is missed, at the cost of looking almost
    everywhere when vectors have many dimensions and no clusters. A finite ``spread`` looks less
    far around a vector's own cell and misses links, most of them where near copies differ along
    the main directions. Equal vectors are compared once. A cell is compared in blocks, so a large
    one is spread over many tasks.

    Vectors that are null, empty or zero or hold null or non-finite numbers are linked with
    nothing. Vectors are only compared with those of their own length. Repeated rows count as
    partners; other columns are ignored; an empty table gives an empty result.
    """
    vector = F.col("embedding")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    table = rows.select(rows[id_col].alias("id"), rows[vector_col].cast("array<float>").alias("embedding"))
    table = stored(table.select("id", F.when(F.coalesce(sound, F.lit(False)), vector).alias("embedding"))
                   .withColumn("mark", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding"))), "vectors")
    vectors = stored(table.where("mark IS NOT NULL").groupBy("mark", "embedding").agg(F.count("*").alias("copies"))
                     .select("mark", "copies", "embedding"), "distinct-vectors")

    sizes = {row.length: row.n for row in vectors.groupBy(F.size("embedding").alias("length")).agg(F.sum("copies").alias("n"))
             .where(F.col("n") > cell_size).collect()}
    share = min(1.0, sample / max(sum(sizes.values()), 1))
    chosen = vectors.where(F.size("embedding").isin(list(sizes)) & (F.pmod("mark", F.lit(1 << 20)) < (1 << 20) * share)).select("embedding")
    fitted = {}
    for row in chosen.limit(2 * sample).collect() if sizes else []:
        fitted.setdefault(len(row.embedding), []).append(row.embedding)
    centres = {length: spherical_kmeans(unit(pa.array(rows, pa.list_(pa.float64()))), min(most_cells, -(-sizes[length] // cell_size)))
               for length, rows in fitted.items()}

    placed = stored(into_cells(vectors, centres, least, spread), "cells")
    lives = F.get("cells", F.lit(0)) == F.col("home")
    side = F.greatest(F.lit(FEWEST), F.floor(NUMBERS / F.col("length")))
    parts = placed.groupBy("length", "region").agg(F.ceil(F.count_if(lives) / side).cast("int").alias("across"),
                                                   F.ceil(F.count("*") / side).cast("int").alias("down"))
    # at most one row for each centre and each length of vectors
    sized = placed.join(F.broadcast(parts), ["length", "region"]).where("across > 0")
    deal = lambda n: F.pmod(F.hash("mark"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = sized.where(lives).select("length", "region", deal("across").alias("i"), every("down").alias("j"), F.lit(True).alias("left"), "home", "cells", "mark", "copies", "embedding")
    right = sized.select("length", "region", every("across").alias("i"), deal("down").alias("j"), F.lit(False).alias("left"), "home", "cells", "mark", "copies", "embedding")
    found = stored(left.unionByName(right).groupBy("length", "region", "i", "j").applyInArrow(compare(least), "mark bigint, links bigint, peer bigint"), "vector-links")

    roots = components(found.where("mark <> peer").select(F.col("mark").alias("a"), F.col("peer").alias("b")).distinct())
    partners = found.groupBy("mark").agg(F.sum("links").alias("links"))
    known = table.where("mark IS NOT NULL").groupBy("mark").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    known = known.join(partners, "mark", "left").join(roots.withColumnRenamed("node", "mark"), "mark", "left")
    known = known.withColumn("root", F.coalesce("root", "mark"))
    least_id = known.groupBy("root").agg(F.min("id").alias("component_id"))
    named = known.join(least_id, "root").select("mark", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return table.join(named, "mark", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def run_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
