"""Arrow string columns as flat byte arrays, for numpy work on whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Have Spark hand rows to Python in smaller batches than by default, as texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the offsets of each row in them; a null row is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each, so that work arrays stay small; a longer text is alone."""
    if len(column) == 0:
        return
    _, offsets = flat_bytes(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, end
        start = end
    # Python workers live on after their task, so they give back what a batch of long texts took
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``starts[i] .. starts[i] + lengths[i]``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word (one more at the end).

    Words are runs without ASCII white space and never reach over a row's end.
    """
    solid = ~IS_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with one space after each, and the offset of each word in that (one more at the end)."""
    lengths = ends - starts + 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    joined = np.append(data, np.uint8(0x20))[ragged(starts, lengths)]
    joined[offsets[1:] - 1] = 0x20
    return joined, offsets


def encode_chunks(data: np.ndarray, bounds: np.ndarray, offsets: np.ndarray, ids_of) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of texts cut at ``bounds``: ``ids_of`` gets each distinct chunk once and returns its packed 32-bit ids.

    Returns all ids, one text after another, and the offset of each text in them.
    """
    if len(bounds) < 2:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    chunks = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
    coded = chunks.dictionary_encode()
    distinct = ids_of(coded.dictionary.to_pylist())
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
    codes = coded.indices.to_numpy()
    per_chunk = lengths[codes]
    ends = np.concatenate([[0], np.cumsum(per_chunk)])
    ids = np.frombuffer(b"".join(distinct), np.uint32)
    return ids[ragged((np.cumsum(lengths) - lengths)[codes], per_chunk)], ends[np.searchsorted(bounds, offsets)]
