"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Documents handed to a Python function at once; bounds its working memory.
SLICE_ROWS = 512


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit("")).cast("binary")


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """The columns of a few hundred rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS).columns


def map_slices(rows: DataFrame, function: Callable[..., dict[str, list]], schema: str) -> DataFrame:
    """Apply a function to a few hundred rows at a time, inside the tasks.

    The function gets one Arrow array per column of ``rows`` and returns one
    list (or Arrow array) per column of ``schema``.
    """
    fields = StructType.fromDDL(schema)

    def run(batches):
        arrow = to_arrow_schema(fields)
        for columns in slices(batches):
            made = function(*columns)
            arrays = [v if isinstance(v, pa.Array) else pa.array(v, f.type) for f in arrow for v in [made[f.name]]]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return rows.mapInArrow(run, fields)
