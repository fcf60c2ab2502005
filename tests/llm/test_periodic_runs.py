"""Runs of repeated words against a search of every period; all texts are made up."""

from __future__ import annotations

import random

import numpy as np

from quotelake.llm.periodic_runs import find_runs, repeated_runs, word_numbers


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that repeats at some distance and at no smaller one."""
    runs = []
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            stretch = words[start:start + length]
            if length >= max(24, 3 * period) and not any(
                    stretch[d:] == stretch[:-d] for d in range(1, period)):
                runs.append((start, length, period))
            i = max(i, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive_words(rng: random.Random) -> list[int]:
    """Random words, cut-off repeats of short blocks, and passages copied from further up."""
    words: list[int] = []
    letters, size = rng.choice([1, 2, 3, 50]), rng.choice([20, 60, 300])
    while len(words) < size:
        block = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 7, 8, 9, 10, 11, 12, 15, 20, 33]))]
        if rng.random() < 0.3:
            block = block * 2 + [rng.randrange(letters)] + block
        kind = rng.randrange(3)
        if kind == 0:
            words += block
        elif kind == 1:
            words += (block * 9)[:rng.randrange(5 * len(block) + 1)]
        else:
            start = rng.randrange(len(words) + 1)
            words += words[start:start + rng.randrange(60)] or [0]
    return words


def test_all_runs_are_found():
    rng, found = random.Random(11), 0
    for _ in range(2500):
        words = repetitive_words(rng)
        expected = plain_runs(words)
        assert find_runs(word_numbers([str(w).encode() for w in words])) == expected
        found += len(expected)
    assert found > 1000


def test_long_texts_take_few_comparisons():
    same = np.zeros(300_000, dtype=np.int64)
    assert find_runs(same) == [(0, 300_000, 1)]
    assert find_runs(np.tile(np.arange(100_000), 3)) == [(0, 300_000, 100_000)]
    assert find_runs(np.tile(np.arange(100_000), 3)[:-1]) == []


def test_report_of_odd_rows(spark):
    block = [f"w{i}" for i in range(9)]
    texts = {1: None, 2: "", 3: " \n", 4: "one two", 5: "ha " * 24, 6: "ha " * 23,
             7: "a\x1fb " + "\t".join(block * 3) + " \u00a0end", 8: "x y " * 12 + "stop " + "z " * 30}
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in texts.items()],
                                 "doc_id long, text string, n_runs int, found int")
    got = {r.doc_id: r for r in repeated_runs(docs.union(docs), with_text=True).collect()}
    assert repeated_runs(docs.union(docs)).count() == 16
    assert [got[i].n_runs for i in range(1, 9)] == [0, 0, 0, 0, 1, 0, 1, 2]
    assert got[1].start is None and got[1].collapsed == "" and got[4].collapsed == "one two"
    assert (got[5].start, got[5].length, got[5].period, got[5].exponent_milli) == (0, 24, 1, 24000)
    assert got[5].collapsed == "ha"
    # Neither the control character nor the no-break space separates words.
    assert (got[7].start, got[7].length, got[7].period) == (1, 27, 9)
    assert (got[8].start, got[8].period) == (25, 1) and got[8].collapsed == "x y stop z"
    assert repeated_runs(docs.limit(0)).count() == 0
