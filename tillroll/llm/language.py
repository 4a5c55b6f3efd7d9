"""Language identification with Bloom filters that answer for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import flat_bytes, slices

GRAM = 4
SLOT_BITS = 20
HASHES = (0x9E3779B1, 0x85EBCA6B)
UNKNOWN = "und"

# ASCII capitals become small letters; digits, punctuation and control characters become spaces
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32
FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[slot]`` has bit i set when an n-gram of ``languages[i]`` hashes to the slot."""

    languages: list[str]
    masks: np.ndarray


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte n-gram at every position as an integer, and where one lies inside its row."""
    folded = FOLD[data].astype(np.uint32)
    n = max(0, len(data) - GRAM + 1)
    value = np.zeros(n, np.uint32)
    for i in range(GRAM):
        value |= folded[i:i + n] << np.uint32(8 * i)
    inside = value != 0x20202020
    for i in range(1, GRAM):
        edge = offsets[1:-1] - i
        inside[edge[(edge >= 0) & (edge < n)]] = False
    return value, inside


def padded(column: pa.Array) -> pa.Array:
    """Texts with spaces around them, so that even a single letter has an n-gram."""
    before, after, between = (pa.scalar(x, pa.large_string()) for x in (" ", "  ", ""))
    return pc.binary_join_element_wise(before, column.cast(pa.large_string()).fill_null(""), after, between)


def slots_of(value: np.ndarray) -> list[np.ndarray]:
    return [(value * np.uint32(m)) >> np.uint32(32 - SLOT_BITS) for m in HASHES]


def train_language_filters(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = 8000,
    min_count: int = 3,
    min_share: float = 0.1,
) -> LanguageFilters:
    """Learn which n-grams each language contains from labelled texts.

    At most about ``sample_rows`` rows, drawn evenly by a hash of the text, are
    read.  A language contains an n-gram seen ``min_count`` times whose
    frequency in it is at least ``min_share`` of that in any language, which
    keeps stray quotations out.  Rows without text or language are left out.
    Only one bit mask per filter slot reaches the driver.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if len(languages) > 64:
        raise ValueError("one set of filters holds at most 64 languages")
    if not languages:
        return LanguageFilters([], np.zeros(1 << SLOT_BITS, np.uint64))
    quota = sample_rows / len(languages)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, quota / sizes[lang]))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    number = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {i: [] for i in number.values()}
        for batch in batches:
            of_row = np.array([number[x] for x in batch.column(0).to_pylist()], np.int64)
            for start, end in slices(batch.column(1)):
                data, offsets = flat_bytes(padded(batch.column(1).slice(start, end - start)))
                value, inside = grams(data, offsets)
                lang = np.repeat(of_row[start:end], np.diff(offsets))[:len(value)]
                for i in np.unique(lang):
                    seen[int(i)].append(np.unique(value[inside & (lang == i)], return_counts=True))
        for i, parts in seen.items():
            if parts:
                value, where = np.unique(np.concatenate([v for v, _ in parts]), return_inverse=True)
                n = np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)
                slots = np.stack(slots_of(value), axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(value), i, np.int32)), pa.array(value.astype(np.int64)), pa.array(n),
                     pa.array(list(slots), pa.list_(pa.int32()))], ["lang", "gram", "n", "slots"])

    # all tasks scan the table; only the sample, whose size is bounded, is dealt to few, which count common n-grams together
    counted = (sample.repartition(8).mapInArrow(count, "lang int, gram long, n long, slots array<int>")
               .groupBy("lang", "gram", "slots").agg(F.sum("n").alias("n")))
    total = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    rated = counted.join(F.broadcast(total), "lang").withColumn("rate", F.col("n") / F.col("total"))
    best = rated.groupBy("gram", "slots").agg(F.max("rate").alias("best"), F.collect_list(F.struct("lang", "n", "rate")).alias("by"))
    member = best.select("slots", F.explode("by").alias("m"), "best").where(
        (F.col("m.n") >= min_count) & (F.col("m.rate") >= min_share * F.col("best")))
    filled = (member.select(F.explode("slots").alias("slot"), F.expr("shiftleft(1L, m.lang)").alias("bit"))
              .groupBy("slot").agg(F.bit_or("bit").alias("mask"))).toPandas()
    masks = np.zeros(1 << SLOT_BITS, np.uint64)
    masks[filled["slot"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilters(languages, masks.astype(np.min_scalar_type((1 << len(languages)) - 1)))


def language_shares(filters: LanguageFilters, column: pa.Array) -> np.ndarray:
    """Per row and language, the estimated share of the text's n-grams that the language contains."""
    count, wide = len(filters.languages), filters.masks.dtype.type
    fills = np.array([((filters.masks >> wide(i)) & wide(1)).mean() for i in range(count)])
    by_chance = np.minimum(fills ** len(HASHES), 0.99)
    shares = np.zeros((len(column), count))
    for start, end in slices(column):
        data, offsets = flat_bytes(padded(column.slice(start, end - start)))
        value, inside = grams(data, offsets)
        if not len(value):
            continue
        found = filters.masks[slots_of(value)[0]] & filters.masks[slots_of(value)[1]]
        found[~inside] = 0
        rows = np.flatnonzero(np.diff(offsets) >= GRAM)
        edges = offsets[rows]
        grams_in = np.maximum(np.add.reduceat(inside, edges, dtype=np.int64), 1)
        for i in range(count):
            hits = np.add.reduceat((found >> wide(i)) & wide(1), edges, dtype=np.int64)
            shares[start + rows, i] = np.clip((hits / grams_in - by_chance[i]) / (1 - by_chance[i]), 0, 1)
    return shares


def identify_language(df: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1), replacing columns of those names.

    Each n-gram is looked up once and answers with the set of languages that
    contain it.  Counts per language are corrected for the filters' false
    positives; the largest corrected share wins, ties go to the first name.
    The score is the winner's share of the two best.  A text that is null or
    has no letter gets ``und`` and 0; with letters but no known n-gram, the
    first language and 0.
    """
    languages = filters.languages

    @F.arrow_udf("struct<lang string, score double>")
    def predict(text: pa.Array) -> pa.Array:
        shares = language_shares(filters, text)
        letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not languages:
            names, score = [UNKNOWN] * len(text), np.zeros(len(text))
        else:
            best, order = shares.argmax(axis=1), np.sort(shares, axis=1)
            both = order[:, -1] + (order[:, -2] if len(languages) > 1 else 0)
            score = np.where(letters & (both > 0), order[:, -1] / np.maximum(both, 1e-12), 0.0)
            names = [languages[i] if ok else UNKNOWN for i, ok in zip(best, letters, strict=True)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"])

    told = predict.asNondeterministic()(F.col(text_col))
    kept = [c for c in df.columns if c.lower() not in ("lang_pred", "lang_score")]
    return (df.select(*[F.col(f"`{c}`") for c in kept], told.alias("_told"))
            .select(*[F.col(f"`{c}`") for c in kept], F.col("_told.lang").alias("lang_pred"),
                    F.col("_told.score").alias("lang_score")))
