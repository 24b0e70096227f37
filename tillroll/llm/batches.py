"""Run a Python function over one column of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Rows that a worker turns into Python objects at once.
ROWS_AT_ONCE = 1024


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``.

    What a function makes of a batch often takes several times the batch's own memory. Small
    ones keep that low, however many rows Spark hands over together.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def texts_of(column: pa.Array) -> list[str]:
    """An Arrow column of strings as a list; null is read as empty."""
    return [text or "" for text in column.to_pylist()]


def map_column(
    df: DataFrame,
    column: str,
    prepare: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    fields: str,
) -> DataFrame:
    """Replace ``column`` by the ``fields`` that a function computes from it.

    ``prepare`` runs once per task and returns the function, which turns a batch of the
    column into one Arrow array per field. All other columns pass through, so select
    only what is needed first.
    """
    added = StructType.fromDDL(fields)
    kept = [f for f in df.schema.fields if f.name != column]
    ordered = df.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{column}`"))
    schema = StructType(kept + added.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            results = function(batch.column(len(kept)))
            yield pa.RecordBatch.from_arrays(batch.columns[: len(kept)] + results, names)

    return ordered.mapInArrow(run, schema)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
