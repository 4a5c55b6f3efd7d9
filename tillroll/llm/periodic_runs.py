"""Periodic runs of words: stretches that repeat one phrase over and over.

Every run repeats a Lyndon word, either under some order of the words or under
the reverse order.  The first phase of Baier's suffix sorter groups positions
by the longest Lyndon word that starts there; those words, extended to both
sides as far as text and period agree, are the runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.substrings import keep_words
from tillroll.llm.text import flat_bytes, joined_words, slices, word_spans

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
MIX = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at every position of ``symbols`` (numbers from 0 without gaps).

    Groups of positions with equal words are taken from the greatest down.  The
    nearest position on the left that is still waiting takes a group's word
    into its own, once for each copy in a row, and moves to a group of its own
    just above its old one.
    """
    count = len(symbols)
    group, length = symbols.tolist(), [1] * count
    left, right = list(range(-1, count)), list(range(1, count + 2))
    top = max(group, default=-1)
    members = [[] for _ in range(top + 1)]
    for i, g in enumerate(group):
        members[g].append(i)
    below, above = list(range(-1, top)), list(range(1, top + 2))
    while top >= 0:
        copies = {}
        for i in members[top]:
            if group[i] == top:
                host, after = left[i], right[i]
                left[after] = host
                if host >= 0:
                    right[host] = after
                    copies[host] = copies.get(host, 0) + 1
                    size = length[i]
        grown = {}
        for host, times in copies.items():
            length[host] += times * size
            grown.setdefault((group[host], times), []).append(host)
        for old, times in sorted(grown, reverse=True) if len(grown) > 1 else grown:
            new, upper = len(members), above[old]
            members.append(grown[old, times])
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for host in members[new]:
                group[host] = new
        top = below[top]
    return np.array(length, np.int64)


class CommonStretches:
    """How far two positions agree: names of all substrings whose length is a power of two, equal names for equal words."""

    def __init__(self, symbols: np.ndarray):
        self.names = [symbols]
        while len(last := self.names[-1]) > (step := 1 << len(self.names) - 1):
            distinct, named = np.unique(last[:-step] * (last.max() + 1) + last[step:], return_inverse=True)
            if len(distinct) == len(named):
                break
            self.names.append(named)

    def reach(self, i: np.ndarray, j: np.ndarray, backwards: bool = False) -> np.ndarray:
        """Number of equal symbols from the positions i < j on, or before them."""
        total = np.zeros(len(i), np.int64)
        for level in reversed(range(len(self.names))):
            names, step = self.names[level], 1 << level
            at, to = (i - total - step, j - total - step) if backwards else (i + total, j + total)
            inside = np.flatnonzero((at >= 0) & (to < len(names)))
            total[inside[names[at[inside]] == names[to[inside]]]] += step
        return total


def find_runs(symbols: np.ndarray, least_length: int) -> np.ndarray:
    """Start, length and period of every run of at least ``least_length`` symbols and two periods, sorted."""
    stretches, found = CommonStretches(symbols), [np.zeros((0, 3), np.int64)]
    for ordered in (symbols, symbols.max(initial=0) - symbols):
        period = lyndon_lengths(ordered)
        root = np.flatnonzero(np.arange(len(symbols)) + period < len(symbols))
        period = period[root]
        before = stretches.reach(root, root + period, backwards=True)
        length = before + period + stretches.reach(root, root + period)
        runs = np.stack([root - before, length, period], axis=1)
        found.append(runs[length >= np.maximum(least_length, 2 * period)])
    return np.unique(np.concatenate(found), axis=0)


def recurring(words: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a sequence of ``window`` words that its own text holds twice (or, rarely, seems to)."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(np.arange(len(words)) + window <= first[row + 1])
    digest = row[starts].astype(np.uint64) * MIX
    for i in range(window):
        digest = (digest ^ (digest >> np.uint64(29)) ^ words[starts + i].astype(np.uint64)) * MIX
    _, named, counts = np.unique(digest, return_inverse=True, return_counts=True)
    twice = starts[counts[named] > 1]
    depth = np.bincount(twice, minlength=len(words) + 1) - np.bincount(twice + window, minlength=len(words) + 1)
    return np.cumsum(depth)[:-1] > 0


def runs_by_row(texts: pa.Array, least_length: int) -> tuple[np.ndarray, np.ndarray]:
    """The row of every run of words, and its start (in words of that row), length and period.

    A run holds each of its sequences of half the least length twice, so only
    words in such sequences are searched.  Between stretches of them lies a
    symbol that occurs once, which no run can cross.
    """
    data, offsets = flat_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    joined, at = joined_words(data, starts, ends)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(joined)])
    symbols = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    kept = np.flatnonzero(recurring(symbols, first, max(1, least_length // 2)))
    row = np.searchsorted(first, kept, "right") - 1
    breaks = np.flatnonzero((np.diff(kept) > 1) | (np.diff(row) > 0)) + 1
    parted = np.insert(symbols[kept], breaks, len(symbols) + np.arange(len(breaks)))
    runs = find_runs(np.unique(parted, return_inverse=True)[1], least_length)
    origin = np.insert(kept, breaks, -1)[runs[:, 0]]
    row = np.searchsorted(first, origin, "right") - 1
    return row, np.column_stack([origin - first[row], runs[:, 1:]])


def add_periodic_runs(df: DataFrame, text_col: str = "text", least_length: int = 12) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` to texts.

    A run is a stretch of at least ``least_length`` words, and at least two
    periods, in which words one period apart are equal and which no
    neighbouring word extends; its period is the smallest possible.  ``runs``
    holds start (a word number from 0), length and period of every run by start, then
    period; ``collapsed_text`` holds the words outside runs and the first
    period of each run, unless another run drops it, joined by one space.

    Null and empty texts have no runs and an empty collapsed text.  Columns of
    those names are replaced; other columns and repeated rows stay.
    """

    @F.arrow_udf("struct<runs array<struct<start long, length long, period long>>, text string>")
    def search(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct([("runs", pa.list_(RUN)), ("text", pa.string())]))]
        for begin, end in slices(texts):
            part = texts.slice(begin, end - begin)
            row, found = runs_by_row(part, least_length)
            order = np.lexsort((found[:, 2], found[:, 0], row))
            start, length, period = found[order].T
            edges = pa.array(np.searchsorted(row[order], np.arange(len(part) + 1)), pa.int32())
            runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
            gone = pa.StructArray.from_arrays([pa.array(start + period), pa.array(start + length)], ["from", "to"])
            kept = keep_words(part, pa.ListArray.from_arrays(edges, gone))
            parts.append(pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(edges, runs), pa.concat_arrays([kept.field("kept_text")])], ["runs", "text"]))
        return pa.concat_arrays(parts)

    columns = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("runs", "collapsed_text")]
    searched = df.withColumn("runs", search.asNondeterministic()(F.col(text_col)))
    return searched.select(*columns, F.col("runs.runs").alias("runs"), F.col("runs.text").alias("collapsed_text"))
