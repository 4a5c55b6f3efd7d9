"""Shared steps for tables of vectors: which rows take part, equal rows as one, sorted groups as numpy blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows of ``id`` and ``vector`` (doubles) that can be compared.

    Left out are null ids and vectors that are null, all zero or hold a null
    or non-finite component.  The others must all have the same length.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        raise ValueError(f"vectors of different lengths, from {shortest} to {longest}, cannot be compared")
    return rows


def matrix(column: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1).astype(dtype, copy=False) if len(column) else np.zeros((0, 1), dtype)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never split a run of equal keys; the input is sorted by ``key``."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= rows:
            table = pa.Table.from_batches(waiting)
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            waiting = table.slice(cut).combine_chunks().to_batches()
            size = len(table) - cut
    if size:
        yield pa.Table.from_batches(waiting)
