"""Arrow batch helpers shared by the operators that run Python inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text a task holds as Python objects at one time.
SLICE_BYTES = 2 << 20


def sliced(batches: Iterator[pa.RecordBatch], column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in each slice.

    A row is never cut, so one very long text makes a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def texts(batch: pa.RecordBatch, column: int) -> list[str]:
    """The column as Python strings, null as the empty string."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              rows: Callable[[list[str]], list]) -> DataFrame:
    """Apply ``rows`` to slices of a text column.

    ``rows`` maps a list of texts to one sequence per output column after the id. The id
    keeps its type and comes first; ``schema`` names the other columns.
    """
    narrow = docs.select(docs[id_col], docs[text_col])
    kind = narrow.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1):
            columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in rows(texts(batch, 1))]
            names = [id_col] + [x.split()[0] for x in schema.split(",")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return narrow.mapInArrow(run, f"`{id_col}` {kind}, {schema}")
