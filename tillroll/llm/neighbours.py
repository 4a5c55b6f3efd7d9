"""Approximate nearest neighbours by inner product: an NN-descent graph and greedy search in it."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.vectors import matrix, usable_vectors, whole_groups

BLOCK_CENTRES = 256
LISTS = "id long, ids array<long>, scores array<float>"


OUTLIER = 64.0  # lengths beyond this many times the usual one are coded as this


def coded(vectors: np.ndarray, usual: float, lift: bool) -> np.ndarray:
    """Vectors as half-precision codes with one more component.

    Lifted by it, vectors up to the ``usual`` length have the same length in the
    graph, so that the largest inner products are also the smallest distances.
    Longer ones keep their direction and are not lifted; queries only need theirs.
    """
    norm = np.sqrt(np.square(vectors / np.abs(vectors).max(axis=1, keepdims=True)).sum(axis=1)) * np.abs(vectors).max(axis=1)
    scaled = vectors / norm[:, None] * (np.minimum(norm / usual, OUTLIER) if lift else np.ones(len(vectors)))[:, None]
    extra = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1))) if lift else np.zeros(len(scaled))
    return np.column_stack([scaled, extra]).astype(np.float16)


def as_binary(codes: np.ndarray) -> pa.Array:
    width = codes.shape[1] * codes.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(codes), [None, pa.py_buffer(np.ascontiguousarray(codes))]).cast(pa.binary())


def from_binary(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 1), np.float32)
    raw = np.frombuffer(b"".join(column.to_pylist()), np.float16)
    return raw.reshape(len(column), -1).astype(np.float32)


def lists(ids: np.ndarray, offered: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """Rows of equally long lists."""
    offsets = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * offered.shape[1])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.ListArray.from_arrays(offsets, pa.array(offered.ravel())),
         pa.ListArray.from_arrays(offsets, pa.array(scores.ravel().astype(np.float32)))], ["id", "ids", "scores"])


def best_of(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest scores of every row."""
    count = min(count, scores.shape[-1])
    return np.argpartition(-scores, count - 1, axis=-1)[..., :count]


def start_leaves(points: DataFrame, count: int, width: int, tables: int, leaf_rows: int, keep: int, seed: int) -> DataFrame:
    """First neighbours: the nearest among the rows on the same side of some random planes, for several sets of planes."""
    bits = int(max(0, np.ceil(np.log2(max(1, count) / leaf_rows))))
    planes = np.random.default_rng(seed).normal(size=(tables, bits, width)).astype(np.float32)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = from_binary(pa.chunked_array([batch.column(1)]))
            for table in range(tables if len(batch) else 0):
                side = (code @ planes[table].T > 0) @ (1 << np.arange(bits, dtype=np.int64)) + (table << bits)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(side.astype(np.int64))], ["id", "code", "leaf"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "leaf", leaf_rows):
            leaf = table["leaf"].to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(np.diff(leaf)) + 1, [len(leaf)]])
            for low, high in zip(edges, edges[1:], strict=False):
                part = table.slice(low, high - low)
                ids, code = part["id"].to_numpy(), from_binary(part["code"])
                for row in range(0, len(ids) if len(ids) > 1 else 0, 512):
                    score = code[row:row + 512] @ code.T
                    own = np.arange(len(score))
                    score[own, row + own] = -np.inf
                    best = best_of(score, min(keep, len(ids) - 1))
                    yield lists(ids[row:row + 512], ids[best], np.take_along_axis(score, best, 1))

    placed = points.mapInArrow(sides, "id long, code binary, leaf long")
    # a crowded leaf becomes several, which the joins of the graph connect; all others are compared whole
    parts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * leaf_rows)).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")) * (tables << bits) + F.col("leaf")
    return (placed.join(F.broadcast(parts), "leaf").select("id", "code", part.alias("leaf"))
            .repartition("leaf").sortWithinPartitions("leaf").mapInArrow(within, LISTS))


def keep_best(known: DataFrame | None, found: DataFrame, count: int) -> DataFrame:
    """Merge all lists of an id into one with the ``count`` best distinct entries.

    ``added`` marks entries that the ``known`` lists lack and that better them:
    one that merely takes the place of an entry with the same score does not.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "id", 20_000):
            lengths = table["ids"].combine_chunks().value_lengths().to_numpy()
            key, group = np.unique(table["id"].to_numpy(), return_inverse=True)
            group, old = np.repeat(group, lengths), np.repeat(table["old"].to_numpy(), lengths)
            ids = table["ids"].combine_chunks().flatten().to_numpy()
            scores = table["scores"].combine_chunks().flatten().to_numpy()
            worst = np.full(len(key), np.inf, np.float32)
            np.minimum.at(worst, group[old], scores[old])
            worst[np.bincount(group[old], minlength=len(key)) < count] = -np.inf
            # an entry found again has the same score but for rounding, so repeats are looked up by id
            again = np.lexsort((-scores, ids, group))
            first = np.flatnonzero(np.concatenate([[True], (np.diff(ids[again]) != 0) | (np.diff(group[again]) != 0)])[:len(again)])
            if len(first):
                old = np.logical_or.reduceat(old[again], first)
            group, ids, scores = (column[again[first]] for column in (group, ids, scores))
            order = np.lexsort((ids, -scores, group))
            group, ids, scores, old = group[order], ids[order], scores[order], old[order]
            stays = np.arange(len(group)) - np.searchsorted(group, np.arange(len(key)))[group] < count
            sizes = np.bincount(group[stays], minlength=len(key))
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            added = ~old & (scores > worst[group])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), *(pa.ListArray.from_arrays(offsets, pa.array(column[stays])) for column in (ids, scores, added))],
                ["id", "ids", "scores", "added"])

    rows = found.select("id", "ids", "scores", F.lit(False).alias("old"))
    if known is not None:
        rows = rows.union(known.select("id", "ids", "scores", F.lit(True)))
    return rows.repartition("id").sortWithinPartitions("id").mapInArrow(merge, LISTS + ", added array<boolean>")


def meet(rows: DataFrame, count: int) -> DataFrame:
    """At every ``centre``, score those who ask against those who offer; each asker gets its ``count`` best there."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "centre", 4000):
            code, ids = from_binary(table["code"]), table["id"].to_numpy()
            asks, offers = table["asks"].to_numpy(), table["offers"].to_numpy()
            _, group = np.unique(table["centre"].to_numpy(), return_inverse=True)
            for low in range(0, group[-1] + 1, BLOCK_CENTRES):
                start, end = np.searchsorted(group, [low, low + BLOCK_CENTRES])
                asker, offer = start + np.flatnonzero(asks[start:end]), start + np.flatnonzero(offers[start:end])
                if not len(asker) or not len(offer):
                    continue
                first, sizes = np.searchsorted(group[offer], group[asker]), np.bincount(group[offer], minlength=group[-1] + 1)[group[asker]]
                width = int(sizes.max())
                for part in range(0, len(asker), 2000):
                    who, place = asker[part:part + 2000], first[part:part + 2000, None] + np.arange(width)
                    there = np.arange(width) < sizes[part:part + 2000, None]
                    other = offer[np.minimum(place, len(offer) - 1)]
                    value = np.matmul(code[other], code[who][:, :, None])[:, :, 0]
                    value[~there | (ids[other] == ids[who][:, None])] = -np.inf
                    best = best_of(value, count)
                    value = np.take_along_axis(value, best, 1)
                    whole = np.isfinite(value)
                    sizes_here = whole.sum(axis=1)
                    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes_here)]).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[who]),
                         pa.ListArray.from_arrays(offsets, pa.array(ids[np.take_along_axis(other, best, 1)][whole])),
                         pa.ListArray.from_arrays(offsets, pa.array(value[whole]))], ["id", "ids", "scores"])

    return rows.select("centre", "id", "code", "asks", "offers").repartition("centre").sortWithinPartitions("centre").mapInArrow(score, LISTS)


def links_of(graph: DataFrame) -> DataFrame:
    """One row for each link, as ``centre`` and ``id``."""
    return graph.select(F.col("id").alias("centre"), F.explode("ids").alias("id"))


def sampled_links(graph: DataFrame, members: int, turn: int) -> DataFrame:
    """Up to ``members`` of each node's neighbours in either direction, drawn anew in every turn.

    Nodes without a link that the last turn added are left out.
    """
    links = graph.select(F.col("id").alias("centre"), F.explode(F.arrays_zip("ids", "added")).alias("x")).select(
        "centre", F.col("x.ids").alias("id"), "x.added")
    both = links.union(links.select(F.col("id").alias("centre"), F.col("centre").alias("id"), "added"))
    node = Window.partitionBy("centre")
    # a pair linked both ways has one draw, so it takes one place
    place = F.dense_rank().over(node.orderBy(F.xxhash64("centre", "id", F.lit(turn)), "id"))
    drawn = both.withColumns({"place": place, "active": F.max("added").over(node)})
    return drawn.where((F.col("place") <= members) & F.col("active")).select("centre", "id").distinct()


def neighbour_graph(
    points: DataFrame, count: int, width: int, neighbours: int = 40, members: int = 40, settled: float = 0.01,
    tables: int = 8, leaf_rows: int = 512, found_per_turn: int = 8, seed: int = 3,
) -> DataFrame:
    """The graph of every point's nearest neighbours (``id``, ``ids``, ``scores``), improved by NN-descent.

    In each turn the neighbours of a node meet there, so that every point is
    compared with neighbours of its neighbours, and keeps the best.  Only nodes
    with a link that the last turn made hold a meeting.  Turns follow until one
    betters at most the share ``settled`` of all entries; an entry that merely
    takes the place of one with the same score betters nothing.
    """
    graph = stored(keep_best(None, start_leaves(points, count, width, tables, leaf_rows, neighbours // 2, seed), neighbours), "graph")
    for turn in itertools.count():
        rows = sampled_links(graph, members, turn).join(points, "id").withColumns({"asks": F.lit(True), "offers": F.lit(True)})
        graph = stored(keep_best(graph, meet(rows, found_per_turn), neighbours), "graph")
        entries, new = graph.agg(F.sum(F.size("ids")), F.sum(F.size(F.filter("added", lambda x: x)))).first()
        if (new or 0) <= settled * (entries or 0):
            return graph


def search_graph(points: DataFrame, graph: DataFrame, queries: DataFrame, width: int = 96,
                 offered: int = 80) -> DataFrame:
    """Greedy search: each query (``id``, ``code``) repeatedly asks the neighbours of the best nodes it knows.

    Queries are nodes of the graph and start from their own neighbours.  The
    search ends when no answer betters what any query knows.  A node
    offers up to ``offered`` others, the nearest of those linked to or from it.
    Returns their ``width`` best nodes as ``id``, ``ids`` and ``scores``.
    """
    links = graph.select("id", F.explode(F.arrays_zip("ids", "scores")).alias("x")).select("id", "x.ids", "x.scores")
    both = links.union(links.select("ids", "id", "scores")).select("id", F.array("ids").alias("ids"), F.array("scores").alias("scores"))
    linked = stored(keep_best(None, both, offered), "search-graph")
    # the graph's own scores are for lifted vectors, so a query first asks at its node and at that node's neighbours
    start = queries.select("id").join(graph, "id", "left").select("id", F.array_append(F.coalesce("ids", F.array()), F.col("id")).alias("ids"))
    fresh, pool = stored(start, "start"), None
    while pool is None or not fresh.isEmpty():
        asks = links_of(fresh).select(F.col("id").alias("centre"), F.col("centre").alias("id"))
        offers = links_of(linked.join(asks.select(F.col("centre").alias("id")), "id", "left_semi")).join(points, "id").withColumns(
            {"asks": F.lit(False), "offers": F.lit(True)})
        asks = asks.join(queries, "id").withColumns({"asks": F.lit(True), "offers": F.lit(False)})
        pool = stored(keep_best(pool, meet(offers.unionByName(asks), 20), width), "pool")
        added = F.filter(F.arrays_zip("ids", "added"), lambda x: x["added"])["ids"]
        fresh = pool.select("id", added.alias("ids")).where(F.size("ids") > 0)
    return pool


def nearest_neighbours(
    df: DataFrame,
    is_query: Callable[[Column], Column],
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    leaf_rows: int = 512,
) -> DataFrame:
    """The ``k`` rows of largest inner product for every row whose id satisfies ``is_query``.

    Candidates are all rows but the query's own.  They are found by greedy
    search in an NN-descent graph and ranked by their inner product in double
    precision, ties by smaller id.  Equal vectors are one node of the graph,
    which starts from leaves of about ``leaf_rows`` nodes.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's ``id_col`` and
    ``score``; fewer than ``k`` rows only where there are fewer candidates.
    Vectors that cannot be compared (see :func:`usable_vectors`) take no part.
    """
    usable = stored(usable_vectors(df, id_col, vector_col).withColumn("id", F.col("id").cast("long")), "vectors")
    distinct = stored(usable.groupBy("vector").agg(F.min("id").alias("point")), "points")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, usual, width = distinct.agg(F.count("*"), F.percentile_approx(norm, 0.99), F.max(F.size("vector"))).first()
    kinds = "query_id long, rank int, " + f"`{id_col}` long, score double"
    if not count:
        return df.sparkSession.createDataFrame([], kinds)

    def code(lift: bool):
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    codes = coded(matrix(batch.column(1)), usual, lift)
                    yield pa.RecordBatch.from_arrays([batch.column(0), as_binary(codes)], ["id", "code"])
        return encode

    members = usable.join(distinct, "vector")
    asking = members.where(is_query(F.col("id"))).select(F.col("id").alias("query_id"), "point")
    points = stored(distinct.select(F.col("point").alias("id"), "vector").mapInArrow(code(True), "id long, code binary"), "codes")
    queries = stored(distinct.join(asking.select("point").distinct(), "point").select(F.col("point").alias("id"), "vector")
                     .mapInArrow(code(False), "id long, code binary"), "queries")
    graph = neighbour_graph(points, count, width + 1, leaf_rows=leaf_rows)
    pool = search_graph(points, graph, queries)

    # the smallest ids of equal vectors are enough: others would lose every tie
    smallest = first_rows(members.select(F.col("point").alias("node"), "id"), "node", ["id"], k + 1)
    nodes = pool.select(F.col("id").alias("point"), F.explode(F.slice("ids", 1, 2 * k)).alias("node")).union(
        queries.select("id", "id"))
    dot = F.aggregate(F.zip_with("vector", "other", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    scored = (nodes.join(distinct.select(F.col("point").alias("node"), F.col("vector").alias("other")), "node")
              .join(distinct, "point").select("point", "node", dot.alias("score")))
    best = first_rows(scored.join(smallest, "node"), "point", [F.desc("score"), "id"], k + 1)
    pairs = asking.join(best.select("point", "id", "score"), "point").where("id <> query_id")
    ranked = first_rows(pairs, "query_id", [F.desc("score"), "id"], k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def first_rows(df: DataFrame, key: str, order: list, count: int) -> DataFrame:
    """The first ``count`` rows of each key, numbered in the column ``rank``."""
    number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("rank", number).where(F.col("rank") <= count)
