"""Packing of tokenised examples into training sequences under several limits at once."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import IS_SPACE, encode_chunks, flat_bytes, slices

CACHED_CHUNKS = 150_000
_tokenizers: dict[str, ChunkTokenizer] = {}


class ChunkTokenizer:
    """Byte-level BPE that tokenises each distinct chunk of text once.

    A token never spans a space that a visible character follows, so a text
    may be cut before such spaces and the ids joined again.  Ids of chunks
    already met are kept; the memory for them is bounded.  Texts that hold a
    special token are not cut, as it changes how white space before it is read.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.token_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        self.known: dict[bytes, bytes] = {}
        self.cached_chunks = CACHED_CHUNKS
        # a visible character for certain: no white space, nor a first byte of Unicode white space
        self.visible = ~IS_SPACE
        self.visible[[0xC2, 0xE1, 0xE2, 0xE3]] = False

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, one after another, and the offsets of each row in them."""
        data, offsets = flat_bytes(column)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 0x20) & self.visible[data[1:]] if len(data) > 1 else False
        for token in self.special:
            for row in pc.indices_nonzero(pc.fill_null(pc.match_substring(column, token), False)).to_pylist():
                cut[offsets[row]:offsets[row + 1]] = False
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        return encode_chunks(data, bounds, offsets, self._ids)

    def _ids(self, chunks: list[bytes]) -> list[bytes]:
        known = self.known
        found = list(map(known.get, chunks))
        new = [c for c, ids in zip(chunks, found, strict=True) if ids is None]
        together = b"\n".join(new)
        special = [token.encode() for token in self.special if token.encode() in together]
        visible = self.visible.tobytes()
        spaced, alone = [], []
        for c in new:
            joins = len(c) > 1 and c[0] == 0x20 and visible[c[1]] and not (special and any(token in c for token in special))
            (spaced if joins else alone).append(c)
        fresh = {}
        for i in range(0, len(spaced), 4096):
            part = spaced[i:i + 4096]
            ids = np.array(self._encode([b"".join(part)])[0], np.uint32)
            ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(c) for c in part]), "left") + 1
            raw, start = ids.tobytes(), 0
            for chunk, end in zip(part, (4 * ends).tolist(), strict=True):
                fresh[chunk] = raw[start:end]
                start = end
        for i in range(0, len(alone), 256):
            part = alone[i:i + 256]
            fresh.update((c, np.array(ids, np.uint32).tobytes()) for c, ids in zip(part, self._encode(part), strict=True))
        found = [fresh[c] if ids is None else ids for c, ids in zip(chunks, found, strict=True)]
        if len(known) < self.cached_chunks:
            known.update(fresh)
        return found

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        encoded = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [e.ids for e in encoded]


def chunk_tokenizer(path: str, cached_chunks: int = CACHED_CHUNKS) -> ChunkTokenizer:
    """The tokenizer of ``path``, loaded once per Python worker."""
    if path not in _tokenizers:
        _tokenizers[path] = ChunkTokenizer(path)
    _tokenizers[path].cached_chunks = cached_chunks
    return _tokenizers[path]


class Packer:
    """Fills one sequence after another from a bounded pool of waiting pieces.

    The next piece is the one whose needs point most in the direction of what
    is left: the largest dot product of the piece's (tokens, segments,
    loss-bearing tokens) with the sequence's remaining room, each as a share
    of its limit.  When no waiting piece fits whole, the best one is cut.
    """

    def __init__(self, limits: tuple[int, int, int], pool: int, first_sequence: int):
        self.limits = np.array(limits, np.int64)
        self.pool, self.sequence = pool, first_sequence
        self.waiting: list[tuple] = []  # (key, ids, position in the example, where its loss starts, tokens of the example)
        self.tokens = 0  # of all waiting pieces
        self.needs = np.zeros((2 * max(pool, limits[0]) + 2, 3), np.int64)
        self.placed: list[tuple] = []

    def _need(self, ids: np.ndarray, start: int, loss_from: int) -> tuple[int, int, int]:
        return len(ids), 1, len(ids) - min(len(ids), max(0, loss_from - start))

    def _fitting(self, ids: np.ndarray, start: int, loss_from: int, room: np.ndarray) -> int:
        """How many tokens from the front fit into ``room``."""
        free = max(0, loss_from - start)
        return int(min(len(ids), room[0], free + room[2])) if room[1] > 0 else 0

    def add(self, key, ids: np.ndarray, loss_from: int) -> None:
        total, start = len(ids), 0
        while total - start >= self.limits[0]:
            n = self._fitting(ids[start:], start, loss_from, self.limits)
            self._place(key, ids[start:start + n], start, total, 0, self._need(ids[start:start + n], start, loss_from)[2])
            self.sequence += 1
            start += n
        if start < total:
            self._wait(key, ids[start:].copy(), start, loss_from, total)
        if len(self.waiting) >= 2 * self.pool and self.tokens >= 2 * self.limits[0]:
            self.fill(self.pool)

    def _wait(self, key, ids: np.ndarray, start: int, loss_from: int, total: int) -> None:
        self.needs[len(self.waiting)] = self._need(ids, start, loss_from)
        self.waiting.append((key, ids, start, loss_from, total))
        self.tokens += len(ids)

    def _take(self, i: int) -> tuple:
        """Remove a waiting piece; the last one moves into its place."""
        piece, last = self.waiting[i], self.waiting.pop()
        self.tokens -= len(piece[1])
        if i < len(self.waiting):
            self.waiting[i] = last
            self.needs[i] = self.needs[len(self.waiting)]
        return piece

    def _place(self, key, ids: np.ndarray, start: int, total: int, offset: int, loss: int) -> None:
        self.placed.append((key, start, len(ids), ids.astype("<u4").tobytes(), total, self.sequence, offset, loss))

    def fill(self, leave: int) -> None:
        """Close sequences until at most ``leave`` pieces wait, or too few tokens to fill another one."""
        while len(self.waiting) > leave and (leave == 0 or self.tokens >= self.limits[0]):
            room, offset = self.limits.copy(), 0
            while self.waiting and room[0] > 0 and room[1] > 0:
                needs = self.needs[:len(self.waiting)]
                score = (needs / self.limits) @ (room / self.limits)
                fits = (needs <= room).all(axis=1)
                best = int(np.argmax(np.where(fits, score, -1.0) if fits.any() else score))
                key, ids, start, loss_from, total = self._take(best)
                n = self._fitting(ids, start, loss_from, room)
                if n == 0:  # the room for loss-bearing tokens is used up
                    self._wait(key, ids, start, loss_from, total)
                    break
                need = self._need(ids[:n], start, loss_from)
                self._place(key, ids[:n], start, total, offset, need[2])
                room -= need
                offset += n
                if n < len(ids):
                    self._wait(key, ids[n:], start + n, loss_from, total)
            self.sequence += 1

    def take_placed(self) -> list[tuple]:
        placed, self.placed = self.placed, []
        return placed


PIECE_FIELDS = ("start long, length long, ids binary, example_tokens long, "
                "sequence_id long, offset long, loss_tokens long")


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    end_id: int = 1,
    max_tokens: int = 2048,
    max_segments: int = 256,
    max_loss_tokens: int | None = None,
    pool: int = 256,
    cached_chunks: int = CACHED_CHUNKS,
) -> DataFrame:
    """Pack tokenised texts into sequences of at most ``max_tokens`` tokens.

    An example is its prompt (which bears no loss), its text and ``end_id``.
    A sequence holds at most ``max_tokens`` tokens, ``max_segments`` pieces and
    ``max_loss_tokens`` loss-bearing tokens.  Examples are cut where that saves
    padding; every token lies in exactly one piece.  The packing runs inside
    the tasks that read the rows, without a shuffle, and pads only where a
    limit other than the tokens binds or a task's rows end.  Each Python worker
    keeps the ids of about ``cached_chunks`` words, some 200 bytes each.

    Returns one row per piece: ``id_col``, ``start`` (tokens of the example
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``example_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``loss_tokens``.  Null texts and prompts count as empty, ids may be null or
    repeated, further columns are ignored, and an empty table gives no rows.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    id_type = examples.schema[id_col].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chunk_tokenizer(tokenizer_file, cached_chunks)
        packer = Packer(limits, pool, TaskContext.get().partitionId() << 33)
        names = ["id", "start", "length", "ids", "example_tokens", "sequence_id", "offset", "loss_tokens"]
        kinds = None

        def placed() -> Iterator[pa.RecordBatch]:
            if rows := packer.take_placed():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            for start, end in slices(batch.column(1), 4 << 20):
                part = batch.slice(start, end - start)
                ids, ends = tokenizer.encode(part.column(1))
                ask, ask_ends = tokenizer.encode(part.column(2)) if prompt_col else (ids[:0], np.zeros_like(ends))
                for i, key in enumerate(part.column(0).to_pylist()):
                    prompt = ask[ask_ends[i]:ask_ends[i + 1]]
                    example = np.concatenate([prompt, ids[ends[i]:ends[i + 1]], np.array([end_id], np.uint32)])
                    packer.add(key, example, len(prompt))
                yield from placed()
        packer.fill(0)
        yield from placed()

    chosen = [F.col(id_col).alias("id"), F.col(text_col).alias("text")]
    if prompt_col:
        chosen.append(F.col(prompt_col).alias("prompt"))
    packed = examples.select(*chosen).mapInArrow(pack, f"id {id_type.simpleString()}, {PIECE_FIELDS}")
    return packed.withColumnRenamed("id", id_col)
