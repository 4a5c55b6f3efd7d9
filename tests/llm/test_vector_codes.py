"""Vector codes against a plain computation, on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from tillroll.llm import queries
from tillroll.llm.vector_codes import encode_vectors, scaled_vectors, train_codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, code string, position int"


def plain_codes(rows: dict[int, list[int]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by Lloyd's algorithm in whole Python numbers."""
    width = len(next(iter(rows.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in rows.items()}
    books = [[cut[i][p] for i in sorted(rows)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else e for k, e in enumerate(books[p])]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def vectors(count: int, size: int) -> list:
    rng = np.random.default_rng(count)
    rows = [(i, rng.normal(0, 0.2, size).tolist(), int(i % 3) or None, "clash", 1) for i in range(count)]
    rows += [(count + i, rows[count // 2][1], 7, "clash", 1) for i in range(40)]  # a group of equal vectors
    odd = [None, [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1), [0.0] * size]
    return rows + [(count + 100 + i, v, None, None, None) for i, v in enumerate(odd)]


def test_codes_of_embeddings_equal_plain_computation(spark, tmp_path):
    rows = vectors(400, 32)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    sound = {r[0]: [math.floor(256 * float(np.float32(x))) for x in r[1]] for r in rows
             if r[1] and all(x is not None and math.isfinite(x) for x in r[1])}
    expected, books = plain_codes(sound, 16, 64, 2)
    labels = {r[0]: r[2] for r in rows}
    got = {r.vec_id: r for r in queries.embedding_codes(spark, str(tmp_path)).collect()}
    assert got.keys() == sound.keys()
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    for i, r in got.items():
        assert (r.code, r.error) == expected[i] and r.codebooks_sha256 == digest
        assert r.label_error == sum(e for j, (_, e) in expected.items() if labels[j] == labels[i])


def test_more_rounds_fewer_entries_and_few_rows(spark):
    for count, entries in ((60, 5), (3, 64)):
        rows = vectors(count, 8)[:count]
        frame = scaled_vectors(spark.createDataFrame(rows, SCHEMA), "embedding", 100)
        books = train_codebooks(frame, "vec_id", parts=4, entries=entries, rounds=4)
        expected, plain = plain_codes({r.vec_id: r.scaled for r in frame.collect()}, 4, entries, 4)
        assert books.tolist() == plain
        coded = encode_vectors(frame, books)
        assert coded.columns == ["vec_id", "embedding", "label", "position", "code", "error"]
        assert {r.vec_id: (r.code.hex(), r.error) for r in coded.collect()} == expected


def test_empty_tables_and_unfit_vectors(spark):
    empty = scaled_vectors(spark.createDataFrame([], SCHEMA), "embedding", 256)
    assert encode_vectors(empty, train_codebooks(empty, "vec_id")).collect() == []
    mixed = spark.createDataFrame([(1, [1.0] * 16, 1, "", 1), (2, [1.0] * 32, 1, "", 1)], SCHEMA)
    with pytest.raises(ValueError, match="same length"):
        train_codebooks(scaled_vectors(mixed, "embedding", 256), "vec_id")
    huge = spark.createDataFrame([(1, [1e30] * 16, 1, "", 1)], SCHEMA)
    with pytest.raises(Exception, match="too large"):
        scaled_vectors(huge, "embedding", 256).collect()
