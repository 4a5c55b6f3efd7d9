"""SentencePiece encoding and decoding by matching all pieces against a batch of words at once."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import encode_chunks, flat_bytes, ragged, slices

SPACE = "▁"  # stands for a space in pieces
WORDS_AT_ONCE = 250_000  # bytes of distinct words matched together
SLICE = 4 << 20
CACHED_WORDS = 300_000
TOKENS_AT_ONCE = 200_000  # decoded together, also within one long text


@dataclass
class PieceTable:
    """The pieces of a BPE model, as arrays.

    ``order`` is a piece's place among all merges (earlier is smaller), and
    ``first`` and ``second`` are the two pieces whose merge makes it (-1 for
    single characters).  ``pairs`` holds every mergeable pair of pieces as one
    sorted number, ``merged`` the order of the result.  The last entry stands
    for a character without a piece, which is encoded as its bytes.
    """

    alphabet: np.ndarray  # characters of the pieces, sorted
    letters: np.ndarray  # pieces x longest: places in the alphabet from 1, then zeros
    lengths: np.ndarray
    ids: np.ndarray
    order: np.ndarray
    first: np.ndarray
    second: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    inside: np.ndarray  # character pairs that occur inside a piece, as one sorted number
    byte_ids: np.ndarray
    spelled: list[bytes]  # the bytes that each id stands for
    known: dict[bytes, bytes] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"known": {}}


def merge_word(word: str, order: dict[str, int]) -> tuple[list[str], tuple[str, str] | None]:
    """Plain BPE: merge the earliest pair, the leftmost of equals, until none is left; also the last pair merged."""
    parts, last = list(word), None
    while len(parts) > 1:
        at = min(range(len(parts) - 1), key=lambda i: order.get(parts[i] + parts[i + 1], len(order)))
        if parts[at] + parts[at + 1] not in order:
            break
        last = (parts[at], parts[at + 1])
        parts[at:at + 2] = ["".join(last)]
    return parts, last


def load_pieces(model_file: str) -> PieceTable:
    """Read a SentencePiece BPE model with byte fallback and a leading space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    texts = [model.id_to_piece(i) for i in range(size)]
    normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    if any(SPACE in texts[i].lstrip(SPACE) for i in normal):
        raise ValueError("pieces that reach over the end of a word are not supported")
    normal.sort(key=lambda i: (-model.get_score(i), i))
    order = {texts[i]: n for n, i in enumerate(normal)}
    split = {texts[i]: merge_word(texts[i], order) for i in normal}
    whole = [i for i in normal if len(split[texts[i]][0]) == 1]  # others can never come out of the merges
    place = {texts[i]: n for n, i in enumerate(whole)}
    alphabet = np.array(sorted({ord(c) for t in place for c in t}), np.uint32)
    longest = max(map(len, place))
    letters = np.zeros((len(whole), longest), np.int32)
    pairs, inside = {}, set()
    for text, n in place.items():
        points = np.searchsorted(alphabet, np.array([ord(c) for c in text])) + 1
        letters[n, :len(text)] = points
        inside.update((points[:-1].astype(np.int64) * (len(alphabet) + 1) + points[1:]).tolist())
        for cut in range(1, len(text)):
            if text[:cut] in place and text[cut:] in place:
                pairs[place[text[:cut]] * (len(whole) + 1) + place[text[cut:]]] = order[text]
    keys = np.array(sorted(pairs), np.int64)
    halves = np.array([[place.get(h, -1) for h in split[t][1] or ("", "")] for t in place] + [[-1, -1]])
    byte_ids = np.zeros(256, np.uint32)
    spelled = []
    for i, text in enumerate(texts):
        if model.is_byte(i):
            byte_ids[int(text[3:5], 16)] = i
        spelled.append(bytes([int(text[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                       else text.replace(SPACE, " ").encode())
    return PieceTable(
        alphabet, letters, np.append(letters.astype(bool).sum(axis=1), 1), np.append(np.array(whole), 0).astype(np.uint32),
        np.append(np.array([order[t] for t in place]), -1), halves[:, 0], halves[:, 1], keys,
        np.array([pairs[k] for k in keys.tolist()], np.int64), np.array(sorted(inside), np.int64), byte_ids, spelled)


def stay_apart(table: PieceTable, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether BPE leaves two neighbouring pieces as they are.

    Goes back in time: while the later made of the two is taken apart, the
    parts that touch must not have had an earlier merge with each other than
    the one that used them up.
    """
    apart = np.ones(len(left), bool)
    active, limit = np.arange(len(left)), np.full(len(left), np.iinfo(np.int64).max)
    left, right = left.astype(np.int64), right.astype(np.int64)
    while len(active):
        key = left * len(table.lengths) + right
        at = np.minimum(np.searchsorted(table.pairs, key), len(table.pairs) - 1)
        joined = (table.pairs[at] == key) & (table.merged[at] < limit)
        apart[active[joined]] = False
        a_made, b_made = table.first[left] >= 0, table.first[right] >= 0
        more = ~joined & (a_made | b_made)
        active, left, right, a_made, b_made = (x[more] for x in (active, left, right, a_made, b_made))
        undo_left = a_made & (~b_made | (table.order[left] > table.order[right]))
        # equal merges run from the left: a merge across the border comes before an equal one on its right
        limit = np.where(undo_left, table.order[left], table.order[right] + 1)
        left, right = np.where(undo_left, table.second[left], left), np.where(undo_left, right, table.first[right])
    return apart


def occurrences(table: PieceTable, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every piece and place where it occurs in the text, from a suffix array and two binary searches per piece."""
    longest = table.letters.shape[1]
    rank, covered = letters.astype(np.int64), 1
    while covered < longest:
        after = np.zeros_like(rank)
        after[:-covered] = rank[covered:] + 1
        rank = np.unique(rank * (rank.max() + 2) + after, return_inverse=True)[1]
        covered *= 2
    suffixes = np.argsort(rank, kind="stable")
    padded = np.concatenate([letters, np.zeros(longest, letters.dtype)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, longest)
    used = table.letters > 0
    column = np.arange(len(used))

    def bound(after: bool) -> np.ndarray:
        low, high = np.zeros(len(used), np.int64), np.full(len(used), len(suffixes))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            difference = np.where(used, windows[suffixes[np.minimum(middle, len(suffixes) - 1)]] - table.letters, 0)
            sign = difference[column, (difference != 0).argmax(axis=1)]
            below = (sign <= 0) if after else (sign < 0)
            low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
        return low

    first, last = bound(False), bound(True)
    return np.repeat(column.astype(np.int32), last - first), suffixes[ragged(first, last - first)].astype(np.int32)


def encode_words(table: PieceTable, words: list[bytes]) -> list[bytes]:
    """The ids of each word, packed as 32-bit numbers, exactly as BPE merges would give them."""
    raw = np.frombuffer(b"".join(words), np.uint8)
    heads = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    word_at = heads[np.concatenate([[0], np.cumsum([len(w) for w in words])])]
    points = np.frombuffer(raw.tobytes().decode().replace(" ", SPACE).encode("utf-32-le"), np.uint32)
    place = np.minimum(np.searchsorted(table.alphabet, points), len(table.alphabet) - 1)
    letters = np.where(table.alphabet[place] == points, place + 1, 0).astype(np.int32)
    size, none = len(letters), len(table.lengths) - 1

    # text falls apart where two characters never meet inside a piece
    meeting = letters[:-1].astype(np.int64) * (len(table.alphabet) + 1) + letters[1:]
    begins = np.ones(size, bool)
    begins[1:] = table.inside[np.minimum(np.searchsorted(table.inside, meeting), len(table.inside) - 1)] != meeting
    begins[word_at[:-1]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], size)
    segment = np.cumsum(begins) - 1

    piece, start = occurrences(table, letters)
    end = start + table.lengths[piece]
    fits = end <= ends[segment[start]]
    unknown = np.flatnonzero(letters == 0)
    piece, start, end = (np.concatenate([x[fits], y]) for x, y in (
        (piece, np.full(len(unknown), none)), (start, unknown), (end, unknown + 1)))
    level = end - starts[segment[start]]
    by_level = np.argsort(level.astype(np.uint16) if level.max() < 65536 else level, kind="stable")
    piece, start, end, level = piece[by_level], start[by_level], end[by_level], level[by_level]
    edges = np.concatenate([[0], np.flatnonzero(np.diff(level)) + 1, [len(level)]])
    last = np.full(size + 1, none)  # the piece that ends the encoding of a segment's text up to here
    for low, high in zip(edges.tolist(), edges[1:].tolist(), strict=False):
        begin, p = start[low:high], piece[low:high]
        good = begins[begin]
        inner = np.flatnonzero(~good)
        good[inner] = stay_apart(table, last[begin[inner]], p[inner])
        last[end[low:high][good]] = p[good]

    chosen = np.full(size, -1)
    at, open_ = ends.copy(), np.arange(len(ends))
    while len(open_):
        token = last[at[open_]]
        at[open_] -= table.lengths[token]
        chosen[at[open_]] = token
        open_ = open_[at[open_] > starts[open_]]
    where = np.flatnonzero(chosen >= 0)
    token = chosen[where]
    head = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
    spread = np.where(token == none, head[where + 1] - head[where], 1)
    ids = np.repeat(table.ids[token], spread)
    bytewise = np.repeat(token == none, spread)
    ids[bytewise] = table.byte_ids[raw[ragged(head[where], np.where(token == none, spread, 0))]]
    packed = ids.astype(np.uint32).tobytes()
    cuts = (4 * np.concatenate([[0], np.cumsum(spread)])[np.searchsorted(where, word_at)]).tolist()
    return [packed[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def encode(table: PieceTable, column: pa.Array) -> pa.Array:
    """The ids of every row as a list; null and empty rows have none."""

    def ids_of(words: list[bytes]) -> list[bytes]:
        new = [w for w in words if w not in table.known]
        part = np.cumsum([len(w) for w in new]) // WORDS_AT_ONCE
        edges = np.searchsorted(part, np.arange(part[-1] + 2)).tolist() if new else []
        fresh = {}
        for low, high in zip(edges, edges[1:], strict=False):
            if low < high:
                fresh.update(zip(new[low:high], encode_words(table, new[low:high]), strict=True))
        found = [fresh[w] if w in fresh else table.known[w] for w in words]
        if len(table.known) < CACHED_WORDS:
            table.known.update(fresh)
        return found

    parts = []
    for start, stop in slices(column, SLICE):
        data, offsets = flat_bytes(pc.replace_substring(column.slice(start, stop - start), SPACE, " "))
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        cut[offsets] = True
        ids, ends = encode_chunks(data, np.flatnonzero(cut), offsets, ids_of)
        parts.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def decode(table: PieceTable, ids: pa.Array) -> pa.Array:
    """The text of every list of ids, without the space that encoding put in front."""
    sizes = np.array([len(x) for x in table.spelled])
    places, spelled = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(table.spelled), np.uint8)
    tokens = ids.flatten().to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
    texts, whole, begun = [], 0, []  # rows decoded so far, and the parts of the one that goes on
    for start in range(0, len(tokens), TOKENS_AT_ONCE):
        part = tokens[start:start + TOKENS_AT_ONCE]
        raw = spelled[ragged(places[part], sizes[part])].tobytes()
        stop = int(np.searchsorted(ends, start + len(part), "right")) - 1  # rows that end within this part
        cuts = np.concatenate([[0], np.cumsum(sizes[part])])[ends[whole + 1:stop + 1] - start].tolist()
        for low, high in zip([0, *cuts], cuts, strict=False):
            texts.append(b"".join([*begun, raw[low:high]]).decode("utf-8", "replace").removeprefix(" "))
            begun = []
        begun.append(raw[cuts[-1] if cuts else 0:])
        whole = stop
    texts += [""] * (len(ids) - len(texts))
    return pa.array(texts, pa.string())


def add_piece_ids(df: DataFrame, table: PieceTable, text_col: str = "text") -> DataFrame:
    """Add ``piece_ids``, the text's SentencePiece ids (null and empty texts: none), replacing such a column."""

    @F.arrow_udf("array<int>")
    def encoded(text: pa.Array) -> pa.Array:
        return encode(table, text)

    return df.withColumn("piece_ids", encoded.asNondeterministic()(F.col(text_col)))


def add_decoded_text(df: DataFrame, table: PieceTable, ids_col: str = "piece_ids") -> DataFrame:
    """Add ``decoded_text``, the text that a list of ids stands for (null: empty), replacing such a column."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        return decode(table, ids)

    return df.withColumn("decoded_text", decoded.asNondeterministic()(F.col(ids_col)))
