"""Periodic runs of words against brute force, on made-up texts."""

import random
import re

import numpy as np
import pytest

from tillroll.llm.periodic_runs import add_periodic_runs, find_runs, lyndon_lengths


def brute_force_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Maximal stretches of every period, each kept under its smallest."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= 2 * period:
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((*k, p) for k, p in found.items() if k[1] >= least)


def ranked(symbols: list[int]) -> np.ndarray:
    return np.unique(np.array(symbols, np.int64), return_inverse=True)[1]


@pytest.mark.parametrize("seed", range(5))
def test_lyndon_words_and_runs_of_random_symbols(seed):
    draw = random.Random(seed)
    for _ in range(300):
        symbols = ranked(draw.choices(range(draw.randint(1, 4)), k=draw.randint(0, 40)))
        s = symbols.tolist()
        assert lyndon_lengths(symbols).tolist() == [
            next((j for j in range(i + 1, len(s)) if s[j:] <= s[i:]), len(s)) - i for i in range(len(s))]
        assert [tuple(r) for r in find_runs(symbols, 2).tolist()] == brute_force_runs(s, 2)


@pytest.mark.parametrize("least_length", [2, 7, 12])
def test_runs_and_collapsed_texts_equal_brute_force(spark, least_length):
    draw = random.Random(least_length)
    phrase = "the water is wide and the boat is small".split()
    texts = [None, "", " \t\n", "one", "ha " * 3000, " ".join(map(str, range(3000))), "é " * 11 + "b", "x" * 50_000]
    for _ in range(120):
        words = draw.choices(phrase, k=draw.randint(0, 40))
        period = draw.choices(phrase, k=draw.randint(1, 9))
        words += period * draw.randint(1, 6) + period[:draw.randint(0, len(period))] + draw.choices(phrase, k=draw.randint(0, 9))
        texts += [draw.choice(["  ", "\n", " "]).join(words)] * draw.randint(1, 2)
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = add_periodic_runs(frame, least_length=least_length)
    assert found.columns == ["doc_id", "text", "runs", "collapsed_text"] and found.limit(0).count() == 0
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        expected = brute_force_runs(words, least_length)
        assert r.text == texts[r.doc_id] and [tuple(x) for x in r.runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)
