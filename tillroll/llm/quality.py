"""Text quality from a small convolutional network over bytes, trained and run in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.text import flat_bytes, slices

WIDTH, STRIDE = 8, 4
CHUNK, STEP = 512, 384  # bytes of a chunk, and from one chunk's start to the next one's
POSITIONS = (CHUNK - WIDTH) // STRIDE + 1
CHUNKS_AT_ONCE = 512


@dataclass
class ByteConvNet:
    """``filters[j, b]`` is what byte b adds to every filter at place j of a window."""

    filters: np.ndarray  # WIDTH x 256 x filters
    bias: np.ndarray
    weights: np.ndarray  # for the mean and the maximum of the pooled filters over the chunks
    offset: float


def chunk_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every chunk, and the number of chunks per row: the whole row is covered, an empty one once."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - CHUNK) // STEP) + 1)
    order = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(offsets[:-1], counts) + order * STEP, counts


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of all rows as a matrix of bytes, zero after a row's end."""
    starts, counts = chunk_starts(offsets)
    ends = np.repeat(offsets[1:], counts)
    padded = np.concatenate([data, np.zeros(CHUNK, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[starts]
    chunks[np.arange(CHUNK) >= (ends - starts)[:, None]] = 0
    return chunks, counts


def convolve(net: ByteConvNet, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's largest response in every chunk, and the window where it lies."""
    span = STRIDE * (POSITIONS - 1) + 1
    total = net.filters[0][chunks[:, 0:span:STRIDE]]
    for j in range(1, WIDTH):
        total += net.filters[j][chunks[:, j:j + span:STRIDE]]
    where = total.argmax(axis=1)
    best = np.take_along_axis(total, where[:, None, :], axis=1)[:, 0, :]
    return np.maximum(best + net.bias, 0), where


def combine(pooled: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the mean and the maximum over its chunks."""
    edges = np.cumsum(counts) - counts
    return np.add.reduceat(pooled, edges, axis=0) / counts[:, None], np.maximum.reduceat(pooled, edges, axis=0)


def probability(net: ByteConvNet, column: pa.Array) -> np.ndarray:
    """The network's probability for each row's whole text; null counts as empty."""
    scores = np.zeros(len(column))
    for start, end in slices(column, 1 << 20):
        data, offsets = flat_bytes(column.slice(start, end - start))
        chunks, counts = cut_chunks(data, offsets)
        pooled = np.concatenate([convolve(net, chunks[i:i + CHUNKS_AT_ONCE])[0]
                                 for i in range(0, len(chunks), CHUNKS_AT_ONCE)])
        logit = np.concatenate(combine(pooled, counts), axis=1) @ net.weights + net.offset
        scores[start:end] = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return scores


def labelled_sample(
    texts: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 3000,
) -> DataFrame:
    """About ``sample_rows`` texts with their labels, both labels in equal parts, drawn by a hash of the id.

    Ids are drawn before any text is read, so only drawn texts are moved.  An
    id with several labels counts with the larger one, one with several texts
    with the first in order; null ids and labels other than 0 and 1 are left out.
    """
    known = (labels.select(F.col(id_col).alias(id_col), F.col(label_col).cast("int").alias(label_col))
             .where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias(label_col)))
    sizes = {r[label_col]: r["n"] for r in known.groupBy(label_col).agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for label, n in sizes.items():
        share = F.when(F.col(label_col) == label, min(1.0, sample_rows / 2 / n)).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    found = texts.select(id_col, text_col).join(F.broadcast(drawn), id_col)  # about sample_rows ids at any size
    return stored(found.groupBy(id_col, label_col).agg(F.min(text_col).alias(text_col)), "labelled-texts")


def train_byte_network(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 3000,
    filters: int = 12,
    epochs: int = 6,
    seed: int = 7,
) -> ByteConvNet:
    """Train on about ``sample_rows`` labelled rows, both labels in equal parts, drawn by a hash of the text.

    Rows without a label are left out.  Texts are read whole in random order;
    each step updates the filters at the windows that won the pooling (Adam).
    With one label or none in the sample, every text gets that label's share.
    """
    rows = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                           F.col(label_col).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = {k: min(1.0, sample_rows / 2 / n) for k, n in sizes.items()}
    sample = rows.where(drawn < F.when(F.col("label") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0)))
    table = sample.orderBy("label", F.xxhash64("text")).toArrow()
    random = np.random.default_rng(seed)
    net = ByteConvNet(random.normal(0, 0.1, (WIDTH, 256, filters)).astype(np.float32), np.zeros(filters, np.float32),
                      np.zeros(2 * filters, np.float32), 0.0)
    labels = table["label"].to_numpy().astype(np.float32)
    if len(sizes) < 2 or len(np.unique(labels)) < 2:
        known = sum(sizes.values())
        mean = (sizes.get(1, 0) + 0.5) / (known + 1)
        net.offset = float(np.log(mean / (1 - mean)))
        return net
    net.weights = random.normal(0, 0.1, 2 * filters).astype(np.float32)
    texts = table["text"].combine_chunks()
    params = [net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for i in range(0, len(order), 32):
            pick = order[i:i + 32]
            step += 1
            grads = gradients(net, params[3], texts.take(pa.array(pick)), labels[pick])
            for p, g, (m, v) in zip(params, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
            net.offset = float(params[3][0])
    return net


def gradients(net: ByteConvNet, offset: np.ndarray, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss of a few texts for filters, bias, weights and offset."""
    data, offsets = flat_bytes(texts)
    chunks, counts = cut_chunks(data, offsets)
    parts = [convolve(net, chunks[i:i + CHUNKS_AT_ONCE]) for i in range(0, len(chunks), CHUNKS_AT_ONCE)]
    pooled, where = (np.concatenate(x) for x in zip(*parts, strict=True))
    mean, top = combine(pooled, counts)
    features = np.concatenate([mean, top], axis=1)
    error = (1 / (1 + np.exp(-np.clip(features @ net.weights + offset, -30, 30))) - labels) / len(labels)
    count = pooled.shape[1]
    row = np.repeat(np.arange(len(labels)), counts)
    back = (error[:, None] * net.weights[:count] / counts[:, None])[row]
    back += (error[:, None] * net.weights[count:])[row] * (pooled == top[row])
    back *= pooled > 0
    chunk, unit = np.nonzero(back)
    moved = np.zeros_like(net.filters)
    for j in range(WIDTH):
        np.add.at(moved[j], (chunks[chunk, where[chunk, unit] * STRIDE + j], unit), back[chunk, unit])
    return [moved, back.sum(axis=0), features.T @ error, np.array([error.sum()], np.float32)]


def score_quality(df: DataFrame, net: ByteConvNet, text_col: str = "text") -> DataFrame:
    """Add ``quality_score``, the probability (0 to 1) that a text is of quality 1.

    Learned filters run over overlapping chunks that cover the whole text; the
    largest response per chunk is averaged and maximised over the chunks.
    Null and empty texts are scored like any other, from padding alone.  A
    column of that name is replaced.
    """

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(probability(net, text))

    return df.withColumn("quality_score", score.asNondeterministic()(F.col(text_col)))
