"""Removal of word passages that an earlier document holds already."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.text import flat_bytes, joined_words, ragged, slices, word_spans

BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
GRAM = 16  # words of the sequence whose smallest hash is a window's minimiser
BUFFER_WORDS = 400_000


def powers(count: int) -> np.ndarray:
    """1, BASE, BASE**2, ... modulo 2**64."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(0, count - 1), BASE)]), dtype=np.uint64)


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX
    return x ^ (x >> np.uint64(27))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    at = ragged(starts, lengths)
    value = (data[at] + np.uint64(1)) * powers(int(lengths.max()))[at - np.repeat(starts, lengths)]
    return scrambled(np.add.reduceat(value, np.cumsum(lengths) - lengths))


def over_span(values: np.ndarray, span: int, join) -> np.ndarray:
    """``join`` folded over every ``span`` consecutive values; ``join(x, y, n)`` gets the fold of n values and the next."""
    done, covered, rest, size = values, 1, None, 0
    while True:
        if span & covered:
            if rest is None:
                rest, size = done, covered
            else:
                rest, size = join(rest[:len(rest) - covered], done[size:][:len(rest) - covered], size), size + covered
        if 2 * covered > span:
            return rest
        done = join(done[:max(0, len(done) - covered)], done[covered:], covered)
        covered *= 2


def window_runs(hashes: np.ndarray, first: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Runs of consecutive windows of one row that share their minimiser, with a hash of the words they span."""
    gram = min(GRAM, window)
    empty = {k: np.zeros(0, np.int64) for k in ("row", "start", "windows", "minimiser", "digest")}
    if len(hashes) < window:
        return empty
    power = powers(max(len(hashes) + 1, gram))
    grams = scrambled(over_span(hashes, gram, lambda x, y, n: x + y * power[n]))
    lowest = over_span(grams, window - gram + 1, lambda x, y, n: np.minimum(x, y))
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.arange(len(lowest)) + window <= first[1:][row[:len(lowest)]]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (lowest[1:] != lowest[:-1]) | (row[1:len(lowest)] != row[:len(lowest) - 1])
    start = np.flatnonzero(begins)
    if not len(start):
        return empty
    closes = np.flatnonzero(np.append(begins[1:] | ~inside[1:], True) & inside)
    windows = closes - start + 1
    words = windows + window - 1
    place = ragged(start, words)
    value = hashes[place] * power[place - np.repeat(start, words)]
    digest = scrambled(np.add.reduceat(value, np.cumsum(words) - words) + words.astype(np.uint64))
    return {"row": row[start], "start": start - first[row[start]], "windows": windows,
            "minimiser": lowest[start].view(np.int64), "digest": digest.view(np.int64)}


def find_runs(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, docs = (batch.column(i).to_numpy() for i in (0, 1))
            for begin, end in slices(batch.column(2)):
                data, offsets = flat_bytes(batch.column(2).slice(begin, end - begin))
                starts, ends, first = word_spans(data, offsets)
                runs = window_runs(word_hashes(data, starts, ends), first, window)
                row = runs.pop("row") + begin
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (keys[row], docs[row], *runs.values())], ["key", "doc", *runs])
    return find


def pack_runs(window: int):
    """Cut the words of chosen runs out of their texts, as one string each; windows of crowded runs travel singly."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                data, offsets = flat_bytes(part.column("text"))
                starts, ends, first = word_spans(data, offsets)
                joined, at = joined_words(data, starts, ends)
                runs = part.column("runs")
                counts = runs.value_lengths().to_numpy()
                start, windows, bucket, single = (runs.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4))
                row = np.repeat(np.arange(len(part)), counts)
                pieces = np.where(single, windows, 1)
                source = np.repeat(np.arange(len(row)), pieces)
                shift = np.arange(len(source)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start, windows = start[source] + shift, np.where(single, 1, windows)[source]
                low = first[row[source]] + start
                bounds = at[low], at[low + windows + window - 1] - 1
                text = joined.tobytes()
                packed = [text[a:b] for a, b in zip(*(x.tolist() for x in bounds), strict=True)]
                bucket = bucket[source].copy()
                if single.any():
                    alone = single[source]
                    hashes = word_hashes(joined, *(x[alone] for x in bounds))
                    bucket[alone] = hashes.view(np.int64)
                key, doc = (part.column(c).to_numpy()[row[source]].astype(np.int64) for c in ("key", "doc"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket), pa.array(key), pa.array(doc), pa.array(start.astype(np.int64)),
                     pa.array(packed, pa.binary())], ["bucket", "key", "doc", "start", "words"])
    return pack


def repeated_ranges(packed: pa.Table, window: int) -> pa.RecordBatch:
    """Word ranges of windows whose words also start in a smaller document, among whole buckets.

    Windows are numbered by sorting: first single words, then pairs of
    numbered halves, so equal numbers mean equal words.
    """
    data, offsets = flat_bytes(packed["words"].combine_chunks().cast(pa.large_string()))
    starts, ends, first = word_spans(data, offsets)
    edges = np.stack([starts, ends], 1).ravel()
    spans = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
    number = spans.dictionary_encode().indices.to_numpy()[::2].astype(np.int64)
    number = over_span(number, window, lambda x, y, n: np.unique(x * (1 + y.max(initial=0)) + y, return_inverse=True)[1])
    row = np.repeat(np.arange(len(packed)), np.diff(first))[:len(number)]
    inside = np.arange(len(number)) + window <= first[1:][row]
    place, row, number = np.flatnonzero(inside), row[inside], number[inside]
    doc = packed["doc"].to_numpy()
    smallest = np.full(number.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, number, doc[row])
    again = smallest[number] < doc[row]
    place, row = place[again], row[again]
    begins = np.ones(len(place), bool)
    begins[1:] = (np.diff(place) != 1) | (np.diff(row) != 0)
    closes = np.append(begins[1:], True)[:len(place)]
    low = packed["start"].to_numpy()[row] + place - first[row]
    return pa.RecordBatch.from_arrays(
        [pa.array(packed["key"].to_numpy()[row[begins]]), pa.array(low[begins]), pa.array(low[closes] + window)],
        ["key", "from", "to"])


def compare_buckets(window: int):
    """Rows come sorted by bucket; whole buckets are compared together as soon as enough words wait."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.column("words").nbytes
            if size > 8 * BUFFER_WORDS:
                table = pa.Table.from_batches(waiting)
                bucket = table["bucket"].to_numpy()
                cut = int(np.searchsorted(bucket, bucket[-1]))
                if cut:
                    yield repeated_ranges(table.slice(0, cut), window)
                waiting = table.slice(cut).combine_chunks().to_batches()
                size = sum(b.column("words").nbytes for b in waiting)
        if waiting:
            yield repeated_ranges(pa.Table.from_batches(waiting), window)
    return compare


def remove_repeated_passages(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 50,
    crowd: int = 50_000,
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts in a row of smaller id.

    Consecutive windows with the same minimiser, the smallest hash among their
    word sequences, form a run.  Of runs with equal words only those of the
    smallest id stay in question; where different runs share a minimiser, each
    travels as one string to the minimiser's bucket, where sorting finds equal
    windows.  A minimiser with over ``crowd`` different runs sends its windows
    one by one, spread by their words.

    Returns the columns of ``df`` plus ``n_words``, ``n_removed`` and
    ``kept_text`` (the kept words joined by one space); existing columns of
    those names are replaced.  Windows are judged on the input texts.  Null
    texts have no words; rows with a null id lose nothing and remove nothing;
    rows that share an id don't remove each other's words.  The id must be an
    integer column.
    """
    added = ("n_words", "n_removed", "kept_text")
    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in added])
    # both joins with the texts start from the same columns, so that Spark shuffles the texts once
    keyed = df.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("_key"), *df.columns)
    texts = keyed.select(F.col("_key").alias("key"), F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    found = stored(
        texts.withColumn("doc", F.col("doc").cast("long")).dropna().mapInArrow(
            find_runs(window), "key long, doc long, start long, windows long, minimiser long, digest long"), "window-runs")
    shared = found.groupBy("minimiser").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    runs = stored(found.join(shared.select("minimiser"), "minimiser"), "shared-runs")
    owned = runs.groupBy("minimiser", "digest").agg(F.min("doc").alias("owner"))
    crowds = owned.groupBy("minimiser").agg(F.count("*").alias("variants"))
    judged = runs.join(owned.join(crowds, "minimiser"), ["minimiser", "digest"])
    copies = judged.where("doc > owner").select(
        "key", F.col("start").alias("from"), (F.col("start") + F.col("windows") + window - 1).alias("to"))
    chosen = judged.where("doc = owner AND variants > 1").groupBy("key").agg(F.collect_list(F.struct(
        "start", "windows", F.col("minimiser").alias("bucket"), (F.col("variants") > crowd).alias("single"))).alias("runs"))
    ranges = (texts.join(chosen, "key").mapInArrow(pack_runs(window), "bucket long, key long, doc long, start long, words binary")
              .repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(compare_buckets(window), "key long, `from` long, `to` long"))
    removed = copies.union(ranges).groupBy("key").agg(F.collect_list(F.struct("from", "to")).alias("removed"))

    @F.arrow_udf("struct<n_words long, n_removed long, kept_text string>")
    def keep(text: pa.Array, removed: pa.Array) -> pa.Array:
        return keep_words(text, removed)

    told = keyed.join(removed.withColumnRenamed("key", "_key"), "_key", "left")
    kept = keep.asNondeterministic()(F.col(text_col), F.col("removed"))
    return told.withColumn("_kept", kept).select(
        *[F.col(f"`{c}`") for c in df.columns], *[F.col(f"_kept.{c}").alias(c) for c in added])


def keep_words(text: pa.Array, removed: pa.Array) -> pa.Array:
    """Word counts and the words outside the removed ranges, per row."""
    parts = []
    for begin, end in slices(text):
        data, offsets = flat_bytes(text.slice(begin, end - begin))
        starts, ends, first = word_spans(data, offsets)
        ranges = removed.slice(begin, end - begin)
        base = np.repeat(first[:-1], ranges.value_lengths().fill_null(0).to_numpy())
        low, high = (ranges.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
        depth = np.bincount(base + low, minlength=len(starts) + 1) - np.bincount(base + high, minlength=len(starts) + 1)
        stays = np.cumsum(depth)[:-1] == 0
        joined, at = joined_words(data, starts[stays], ends[stays])
        edges = np.concatenate([[0], np.cumsum(stays)])[first]
        raw, bounds = joined.tobytes(), at[edges].tolist()
        kept = [raw[a:max(a, b - 1)].decode() for a, b in zip(bounds, bounds[1:], strict=False)]
        n_words = np.diff(first)
        parts.append(pa.StructArray.from_arrays(
            [pa.array(n_words), pa.array(n_words - np.diff(edges)), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept_text"]))
    return pa.concat_arrays(parts) if parts else pa.array(
        [], pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]))
