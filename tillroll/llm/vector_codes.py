"""Short codes for vectors: one byte for each part, the number of its nearest entry in a trained codebook."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.context import checkpoint_root
from tillroll.llm.vectors import matrix

LONGEST = 2.0**30  # scaled vectors below this length keep every squared distance within 64 bits


def scaled_vectors(df: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Add ``scaled``, each component times ``scale``, rounded down to a whole number.

    Rows whose vector is null or holds a null or non-finite component are left
    out; a component too large for exact distances is an error.  A column of
    that name is replaced.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.when(F.abs(x) * scale * F.sqrt(F.size(vector)) < LONGEST, F.floor(x * scale).cast("int"))
                        .otherwise(F.raise_error(F.lit("a vector component is too large to be coded")).cast("int")))
    return df.where(F.col(vector_col).isNotNull() & sound).withColumn("scaled", whole)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the nearest entry to each part, ties to the lower one, and the squared distance."""
    best = np.zeros(len(parts), np.int64)
    least = np.full(len(parts), np.iinfo(np.int64).max)
    for index, entry in enumerate(entries):
        distance = np.square(parts - entry).sum(axis=1)
        nearer = distance < least
        best[nearer], least[nearer] = index, distance[nearer]
    return best, least


def entry_of(codebooks: np.ndarray):
    """The nearest entry to a part at a position, by ``codebooks`` (position, entry, component)."""

    @F.arrow_udf("int")
    def entry(position: pa.Array, part: pa.Array) -> pa.Array:
        at, parts, nearest = position.to_numpy(), matrix(part, np.int64), np.zeros(len(part), np.int32)
        for p in np.unique(at):
            nearest[at == p] = nearest_entries(parts[at == p], codebooks[p])[0]
        return pa.array(nearest)

    return entry.asNondeterministic()


def updated(codebooks: np.ndarray, members: DataFrame) -> np.ndarray:
    """Codebooks with every entry at the mean, rounded down, of its members; an entry without any stays.

    Owners sum up the members that lie with them; only one row of sums for
    each position, entry and salt is shuffled, and one for each entry collected.
    """
    width = codebooks.shape[2]
    sums = [F.sum(F.col("part")[i].cast("long")).alias(f"s{i}") for i in range(width)]
    by_owner = members.groupBy("position", "entry", "salt").agg(F.count("*").alias("n"), *sums)
    totals = by_owner.groupBy("position", "entry").agg(F.sum("n").alias("n"), *(F.sum(f"s{i}").alias(f"s{i}") for i in range(width)))
    after = codebooks.copy()
    for position, entry, n, *total in totals.collect():
        after[position, entry] = [t // n for t in total]
    return after


def train_codebooks(vectors: DataFrame, id_col: str, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (position, entry, component) of the ``scaled`` vectors after ``rounds`` rounds of Lloyd's algorithm.

    They start as the parts of the vectors with the smallest ids.  Each part of
    each vector lives in the partition of its position, entry and salt.  In a
    round it looks for its nearest entry where it lies, and only parts that
    change their entry move to another partition; the others stay.  Salts
    spread a position over as many partitions as it has parts of all rows,
    even if one entry holds them all.  Vectors of different lengths are an
    error; without vectors, codebooks have no entries.
    """
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), "scaled").limit(entries).select("scaled").collect()
    sizes = [r[0] for r in vectors.select(F.size("scaled")).distinct().limit(2).collect()]
    if len(sizes) > 1 or any(size % parts for size in sizes):
        raise ValueError(f"vectors must all have the same length, a multiple of {parts}")
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    width = sizes[0] // parts
    codebooks = np.array([r["scaled"] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)

    checkpoint_root(vectors.sparkSession)
    homes = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    home = ("position", "entry", "salt")
    salt = F.pmod(F.xxhash64(id_col, "scaled"), F.lit(-(-homes // parts))).cast("int").alias("salt")
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("scaled", p * width + 1, F.lit(width)))
    members = (vectors.select(salt, F.posexplode(cut).alias("position", "part"))
               .withColumn("entry", entry_of(codebooks)("position", "part")).repartition(homes, *home))
    for turn in range(rounds):
        if turn:
            told = members.withColumn("next", entry_of(codebooks)("position", "part"))
            stay = told.where("next = entry").drop("next")
            moved = told.where("next <> entry").withColumn("entry", F.col("next")).drop("next").repartition(homes, *home)
            members = stay.unionByName(moved)
        if turn + 1 < rounds:
            members = members.checkpoint()
        codebooks = updated(codebooks, members)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code`` (one byte for each part) and ``error`` (squared distance to the coded vector) in place of ``scaled``.

    Existing columns of those names are replaced; repeated rows stay.
    """

    @F.arrow_udf("struct<code binary, error long>")
    def encode(scaled: pa.Array) -> pa.Array:
        rows = matrix(scaled, np.int64).reshape(len(scaled), len(codebooks), codebooks.shape[2])
        found = [nearest_entries(rows[:, p], codebooks[p]) for p in range(len(codebooks))]
        codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(e for _, e in found))],
                                          ["code", "error"])

    coded = vectors.withColumn("scaled", encode.asNondeterministic()("scaled"))
    return coded.select(*[F.col(f"`{c}`") for c in vectors.columns if c not in ("scaled", "code", "error")],
                        F.col("scaled.code").alias("code"), F.col("scaled.error").alias("error"))
