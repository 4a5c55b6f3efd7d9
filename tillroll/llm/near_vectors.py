"""Near-duplicate vectors, found through an inverted multi-index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, lowest_linked
from tillroll.llm.storage import stored
from tillroll.llm.vectors import matrix, usable_vectors


@dataclass(frozen=True)
class MultiIndex:
    """One codebook for each half of the unit vectors; a cell is a pair of codewords.

    A vector looks into every cell whose summed squared distance exceeds that
    of its nearest cell by at most ``slack``.
    """

    left: np.ndarray
    right: np.ndarray
    slack: float

    def distances(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return squared_distances(units[:, :half], self.left), squared_distances(units[:, half:], self.right)

    def own_cells(self, units: np.ndarray) -> np.ndarray:
        a, b = self.distances(units)
        return a.argmin(axis=1) * len(self.right) + b.argmin(axis=1)

    def visited_cells(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the cells they visit, by walking both sorted lists of codewords together."""
        a, b = self.distances(units)
        a_order, b_order = a.argsort(axis=1), b.argsort(axis=1)
        a, b = np.take_along_axis(a, a_order, 1), np.take_along_axis(b, b_order, 1)
        room = a[:, 0] + b[:, 0] + self.slack
        rows, cells = [], []
        for i in range(a.shape[1]):
            open_rows = np.flatnonzero(a[:, i] + b[:, 0] <= room)
            if not len(open_rows):
                break
            row, j = np.nonzero(a[open_rows, i, None] + b[open_rows] <= room[open_rows, None])
            row = open_rows[row]
            rows.append(row)
            cells.append(a_order[row, i] * len(self.right) + b_order[row, j])
        return np.concatenate(rows), np.concatenate(cells)


    def missed_visits(self, units: np.ndarray, cell: int, homes: np.ndarray) -> np.ndarray:
        """Whether each of the vectors, which all belong to ``cell``, leaves out each of the cells ``homes``."""
        half, size = self.left.shape[1], len(self.right)
        cells = np.append(homes, cell)
        a = squared_distances(units[:, :half], self.left[cells // size])
        b = squared_distances(units[:, half:], self.right[cells % size])
        return (a + b)[:, :-1] > (a + b)[:, -1:] + self.slack


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def codebook(points: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    """k-means centres."""
    centres = points[random.choice(len(points), size, replace=False)]
    for _ in range(12):
        nearest = squared_distances(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def fit_multi_index(sample: np.ndarray, rows: int, cosine: float, recall: float, cell_rows: int, seed: int) -> MultiIndex:
    """Codebooks from a sample, and the slack at which a partner exactly at ``cosine`` is found with ``recall``.

    Such partners are drawn in random directions around the sample's vectors,
    the hardest case; closer pairs are found more often.
    """
    random = np.random.default_rng(seed)
    sample, half = unit(sample), sample.shape[1] // 2
    size = int(min(len(sample), 2048, max(1, np.ceil(np.sqrt(rows / cell_rows)))))
    index = MultiIndex(codebook(sample[:, :half], size, random), codebook(sample[:, half:], size, random), 0.0)
    x = sample[random.integers(0, len(sample), 20_000)]
    aside = random.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    norm = np.linalg.norm(aside, axis=1, keepdims=True)
    partner = cosine * x + np.sqrt(1 - cosine * cosine) * aside / np.where(norm > 0, norm, 1)
    a, b = index.distances(x)
    cell = index.own_cells(partner)
    row = np.arange(len(x))
    extra = a[row, cell // size] + b[row, cell % size] - a.min(axis=1) - b.min(axis=1)
    return MultiIndex(index.left, index.right, float(np.quantile(extra, recall)) + 1e-9)


def meetings(members: DataFrame, visitors: DataFrame, visits: DataFrame, block_rows: int) -> DataFrame:
    """Members and visitors of every cell, each cut into blocks of about ``block_rows``; every two blocks meet.

    ``visits`` has the number of visitors ``n`` of each ``cell``.  A meeting is
    a pair of blocks ``held`` and ``asked``; ``asks`` marks its visitors.
    """
    def blocks(n):
        return F.ceil(n / block_rows).cast("int")

    sizes = (members.groupBy("cell").agg(blocks(F.count("*")).alias("helds"))
             .join(visits.groupBy("cell").agg(blocks(F.sum("n")).alias("askeds")), "cell"))

    def own(count: str):
        return F.pmod(F.hash("point"), F.col(count))

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    held = members.join(sizes, "cell").select("*", own("helds").alias("held")).select("*", every("askeds").alias("asked"), F.lit(False).alias("asks"))
    asked = visitors.join(sizes, "cell").select("*", own("askeds").alias("asked")).select("*", every("helds").alias("held"), F.lit(True).alias("asks"))
    return held.unionByName(asked).drop("helds", "askeds")


def link_near_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.9,
    recall: float = 0.999,
    sample_rows: int = 20_000,
    cell_rows: int = 400,
    block_rows: int = 8000,
    seed: int = 5,
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them.

    The index is fitted on about ``sample_rows`` vectors and holds all of them.
    Each vector visits the nearest cells of the product grid until a partner
    at the threshold would be met with probability ``recall``; the cosine of
    every meeting is then checked in double precision.  A link counts for both
    vectors, also if only one of them visits the other's cell.  Equal vectors
    count as one, and the members and visitors of crowded cells are compared in
    blocks of ``block_rows``.

    Returns a row per row of ``df``: ``id_col``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable, itself
    included) and ``kept`` (whether that is its own id).  Vectors that cannot
    be compared (see :func:`usable_vectors`) link with nothing.
    """
    usable = stored(usable_vectors(df, id_col, vector_col), "vectors")
    points = stored(usable.groupBy("vector").agg(F.min("id").alias("point"), F.count("*").alias("copies")), "points")
    count = points.count()
    whole = df.select(F.col(id_col).alias("id"))
    if count == 0:
        return whole.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                            F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    drawn = F.pmod(F.xxhash64("point"), F.lit(1_000_000)) < max(1, min(1.0, sample_rows / count) * 1_000_000)
    sample = points.where(drawn).select("vector").toArrow()
    if not len(sample):
        sample = points.select("vector").limit(1).toArrow()
    index = fit_multi_index(matrix(sample["vector"]), count, cosine, recall, cell_rows, seed)

    def place(batches):
        for batch in batches:
            if len(batch):
                own = pa.array(index.own_cells(unit(matrix(batch.column("vector")))))
                yield pa.RecordBatch.from_arrays([*batch.columns, own, own], [*batch.schema.names, "home", "cell"])

    def visit(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                rows, cells = index.visited_cells(unit(matrix(part.column("vector"))))
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(rows)).columns, pa.array(cells)],
                                                 [*part.schema.names, "cell"])

    def count_visits(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                _, cells = index.visited_cells(unit(matrix(batch.column("vector").slice(start, 1000))))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(cells, return_counts=True)], ["cell", "n"])

    fields = "vector array<double>, point long, copies long, home long, cell long"
    chosen = points.select("vector", F.col("point").cast("long").alias("point"), "copies")
    members = stored(chosen.mapInArrow(place, fields), "cells")
    visitors = members.drop("cell").mapInArrow(visit, fields)
    visits = chosen.select("vector").mapInArrow(count_visits, "cell long, n long")
    met = meetings(members, visitors, visits, block_rows)

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        units, point, copies = unit(matrix(table["vector"])), table["point"].to_numpy(), table["copies"].to_numpy()
        held, held_point, held_copies = units[~asks], point[~asks], copies[~asks]
        asking, asking_point, asking_copies, home = units[asks], point[asks], copies[asks], table["home"].to_numpy()[asks]
        links, returned, a, b = np.zeros(len(asking), np.int64), np.zeros(len(held), np.int64), [], []
        for start in range(0, len(asking) if len(held) else 0, 1000):
            near = asking[start:start + 1000] @ held.T >= cosine
            near &= asking_point[start:start + 1000, None] != held_point
            links[start:start + 1000] = near @ held_copies
            # a member that does not visit its visitor's cell would not count this link there
            asker, partner = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            if len(asker):
                homes, at = np.unique(home[start + asker], return_inverse=True)
                missed = index.missed_visits(held[partner], table["cell"][0].as_py(), homes)[:, at]
                returned[partner] += (near[np.ix_(asker, partner)].T & missed) @ asking_copies[start + asker]
            row, column = np.nonzero(near)
            a.append(asking_point[start + row])
            b.append(held_point[column])
        linked, answered = np.flatnonzero(links), np.flatnonzero(returned)
        names, at = np.unique(np.concatenate([*a, *b]) if a else np.zeros(0, np.int64), return_inverse=True)
        root = lowest_linked(len(names), at[:len(at) // 2], at[len(at) // 2:])
        joined = np.flatnonzero(root != np.arange(len(names)))
        return pa.table({
            "point": np.concatenate([asking_point[linked], held_point[answered], names[joined]]),
            "other": pa.array([None] * (len(linked) + len(answered)) + names[root[joined]].tolist(), pa.int64()),
            "links": np.concatenate([links[linked], returned[answered], np.zeros(len(joined), np.int64)])})

    found = stored(met.groupBy("cell", "held", "asked").applyInArrow(compare, "point long, other long, links long"), "near")
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other IS NOT NULL").select(F.col("point").alias("a"), F.col("other").alias("b")))
    told = (points.join(links, "point", "left").join(groups.withColumnRenamed("node", "point"), "point", "left")
            .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "point").alias("component_id")))
    by_id = usable.join(told, "vector").select("id", "n_links", "component_id").dropDuplicates(["id"])
    return whole.join(by_id, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"))
