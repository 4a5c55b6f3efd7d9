"""Near-duplicate texts by SimHash fingerprints, joined through a binary trie."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, lowest_linked
from tillroll.llm.storage import stored
from tillroll.llm.text import flat_bytes, joined_words, slices, word_spans

SEED = 42
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
DEPTHS = (0, 2, 4, 6, 8, 10, 12, 14, 16, 18, 20)
PAIRS_AT_ONCE = 200_000


def fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of each row's words; rows without words have zero."""
    result = np.zeros(len(column), np.uint64)
    digest = xxhash.xxh64_intdigest
    for start, end in slices(column):
        data, offsets = flat_bytes(column.slice(start, end - start))
        starts, ends, first = word_spans(data, offsets)
        if not len(starts):
            continue
        joined, at = joined_words(LOWER[data], starts, ends)
        rows = np.flatnonzero(np.diff(first))
        counts = np.maximum(1, np.diff(first)[rows] - shingle + 1)
        edges = np.cumsum(counts) - counts
        begin = np.arange(counts.sum()) + np.repeat(first[:-1][rows] - edges, counts)
        stop = np.minimum(begin + shingle, np.repeat(first[1:][rows], counts))
        view = memoryview(joined)
        hashes = np.array([digest(view[a:b], SEED) for a, b in zip(at[begin].tolist(), (at[stop] - 1).tolist(), strict=True)],
                          np.uint64)
        ones = np.empty((len(rows), 64), np.int64)
        for i, (a, n) in enumerate(zip(edges.tolist(), counts.tolist(), strict=True)):
            ones[i] = np.unpackbits(hashes[a:a + n].view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0)
        bits = np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little")
        result[start + rows] = bits.view(np.uint64)[:, 0]
    return result


def trie_links(values: np.ndarray, left: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in ``values`` whose bits differ in at most ``budget`` places.

    The first ``left`` values form one node of a binary trie and the rest
    another (or none: then the node is joined with itself); each part is
    sorted.  Both nodes are descended together, a bit at a time; a pair of
    children is dropped once its paths differ in more bits than allowed.
    """
    found = []
    n = len(values)
    roots = (0, left, left, n, 0) if left < n else (0, n, 0, n, 0)
    stack = [(0, np.array([roots], np.int64))]
    ones = {}
    while stack:
        depth, pairs = stack.pop()
        small = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2]) <= 16
        if small.any() or depth == 64:
            small |= depth == 64
            a0, a1, b0, b1, _ = pairs[small].T
            width, size = b1 - b0, (a1 - a0) * (b1 - b0)
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            a = np.repeat(a0, size) + inner // np.repeat(width, size)
            b = np.repeat(b0, size) + inner % np.repeat(width, size)
            near = (a < b) & (np.bitwise_count(values[a] ^ values[b]) <= budget)
            found.append((a[near], b[near]))
            pairs = pairs[~small]
        if not len(pairs):
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1)).astype(np.int64)])
        a0, a1, b0, b1, apart = pairs.T
        a_mid, b_mid = a1 - (ones[depth][a1] - ones[depth][a0]), b1 - (ones[depth][b1] - ones[depth][b0])
        same = (a0 == b0) & (a1 == b1)
        children = np.concatenate([
            np.stack([a0, a_mid, b0, b_mid, apart], 1), np.stack([a_mid, a1, b_mid, b1, apart], 1),
            np.stack([a0, a_mid, b_mid, b1, apart + 1], 1),
            np.stack([a_mid, a1, b0, b_mid, apart + 1], 1)[~same]])
        children = children[(children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3])
                            & (children[:, 4] <= budget)]
        stack += [(depth + 1, children[i:i + PAIRS_AT_ONCE]) for i in range(0, len(children), PAIRS_AT_ONCE)]
    return (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))


def node_depth(order: DataFrame, limit: int) -> int:
    """The smallest trie depth at which no node holds more than ``limit`` fingerprints."""
    nodes = order.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("depth"), _prefix("value", d).alias("node")) for d in DEPTHS])).alias("x"))
    largest = nodes.groupBy("x").count().groupBy("x.depth").agg(F.max("count").alias("most")).collect()
    return min([r["depth"] for r in largest if r["most"] <= limit], default=DEPTHS[-1])


def _prefix(value: str, depth: int):
    return F.shiftrightunsigned(value, 64 - depth) if depth else F.lit(0).cast("long")


def fingerprint_links(prints: DataFrame, max_bits: int, node_rows: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that join all those within ``max_bits`` bits.

    The top of the trie is descended in Spark: a fingerprint goes to every pair
    of nodes, its own one included, whose paths differ in at most ``max_bits``
    bits.  Tasks descend each pair further and keep, of the links in it, one
    per fingerprint, which connects the same ones.
    """
    depth = node_depth(prints, node_rows)
    near = [m for m in range(1 << depth) if m.bit_count() <= max_bits]
    node = _prefix("value", depth)
    pair = F.explode(F.array(*[F.lit(m).cast("long") for m in near])).alias("mask")
    dealt = prints.select("value", node.alias("node"), pair).select(
        "value", F.least("node", F.col("node").bitwiseXOR(F.col("mask"))).alias("low"), "mask")

    def descend(table: pa.Table) -> pa.Table:
        values = np.sort(table["value"].to_numpy().view(np.uint64))
        mask = table["mask"][0].as_py()
        top = np.uint64(mask.bit_length() - 1 + 64 - depth) if mask else None
        side = (values >> top) & np.uint64(1) if mask else np.zeros(len(values), np.uint64)
        left = int((side == 0).sum())
        if mask and left in (0, len(values)):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        values = np.concatenate([values[side == 0], values[side == 1]])
        root = lowest_linked(len(values), *trie_links(values, left, max_bits))
        linked = np.flatnonzero(root != np.arange(len(values)))
        return pa.table({"a": values[linked].view(np.int64), "b": values[root[linked]].view(np.int64)})

    return dealt.groupBy("low", "mask").applyInArrow(descend, "a long, b long")


def group_near_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 2,
    node_rows: int = 50_000,
) -> DataFrame:
    """Fingerprint every text and group those linked by near fingerprints.

    A fingerprint bit is one if it is set in over half of the XXH64 hashes of
    the text's word shingles (ASCII capitals lowered; a shorter text is one
    shingle; no words give zero).  Texts are linked when at most ``max_bits``
    bits differ.  Equal fingerprints are joined as one, so a group of copies
    costs as much as one text.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id``, the
    smallest id reachable through links.  Null texts count as empty, rows that
    share an id stay apart rows, null ids never name a group (a group of null
    ids alone has a null component), and an empty table gives no rows.
    """

    @F.arrow_udf("long")
    def fingerprint(text: pa.Array) -> pa.Array:
        return pa.array(fingerprints(text, shingle).view(np.int64))

    prints = stored(df.select(F.col(id_col).alias("id"), fingerprint.asNondeterministic()(F.col(text_col)).alias("value")),
                    "fingerprints")
    distinct = prints.groupBy("value").agg(F.min("id").alias("lowest"))
    components = connected_components(fingerprint_links(distinct.select("value"), max_bits, node_rows))
    member = distinct.join(components.withColumnRenamed("node", "value"), "value", "left").select(
        "value", "lowest", F.coalesce("component", "value").alias("component"))
    named = member.join(member.groupBy("component").agg(F.min("lowest").alias("component_id")), "component")
    return prints.join(named.select("value", "component_id"), "value").select(
        F.col("id").alias(id_col), F.col("value").alias("fingerprint"), "component_id")
