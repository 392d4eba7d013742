"""Helpers to walk through the texts of a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 8 << 20


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator works on, as ``id`` and ``text``; a null text is empty."""
    return docs.select(docs[id_col].alias("id"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def with_id(docs: DataFrame, id_col: str, fields: str) -> StructType:
    """A result schema: the id column under its own name and type, then ``fields`` (DDL)."""
    return StructType([StructField(id_col, docs.schema[id_col].dataType),
                       *StructType.fromDDL(fields).fields])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut each batch so that ``column`` holds at most ``limit`` bytes, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
