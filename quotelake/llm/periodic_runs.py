"""Runs of repeated words: stretches of a text that repeat one block three times or more.

A run is a stretch of words in which words ``period`` apart are identical, the period being the
smallest such distance.  It has at least 24 words and three periods, and no word next to it
continues it.

1. Seed.  A run of period q agrees with itself, shifted by q, in at least max(24 - q, 2 q) words.
   For each range of periods, the k-grams of the guaranteed length are indexed, and every
   occurrence in a text is paired with the next one.  The ranges are so narrow that in a run of
   period q the next occurrence always lies q words on: two shorter steps would make the k-gram,
   and with it the run, repeat at a smaller distance.
2. Extend.  From a seed, the two occurrences are compared word by word in both directions.
3. A table of the furthest word covered per distance skips all other seeds of the same stretch.

Words are separated by space, tab, line feed, vertical tab, form feed and return.  Null and empty
texts have no words and no runs.  The work on a text grows with its length, not with the number
of pairs of equal words.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_PERIODS = 24, 3
MIN_OVERLAP = 16  # words in which every run agrees with itself, shifted by its period
RUN_TYPE = ("n_runs long, start long, length long, period long, exponent_milli long, "
            "runs_sha256 string, collapsed_sha256 string, collapsed string")

Run = tuple[int, int, int]  # start, length, period


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Equal words get equal numbers."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))


def joined_ranks(ranks: np.ndarray, width: int, wanted: int) -> np.ndarray:
    """Numbers of all stretches of ``wanted`` words, from those of ``width`` (at least half)."""
    places = ranks.size - (wanted - width)
    pairs = ranks[:places] * (ranks.max() + 1) + ranks[wanted - width:]
    return np.unique(pairs, return_inverse=True)[1]


def seeds(numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, distances) of k-grams and their next occurrence, one range of periods at a time."""
    ranks, width = numbers, 1
    low, k = 1, MIN_OVERLAP
    while low * MIN_PERIODS <= numbers.size and k < numbers.size:
        while 2 * width <= k:
            ranks, width = joined_ranks(ranks, width, 2 * width), 2 * width
            if int(ranks.max()) + 1 == ranks.size:  # nothing of this length occurs twice
                return
        grams = joined_ranks(ranks, width, k) if k > width else ranks
        order = np.argsort(grams, kind="stable")
        again = grams[order[1:]] == grams[order[:-1]]
        places, distances = order[:-1][again], np.diff(order)[again]
        high = 2 * k // 3
        fitting = (distances >= low) & (distances <= high)
        by_place = np.argsort(places[fitting])
        yield places[fitting][by_place], distances[fitting][by_place]
        low = high + 1
        k = max(k, 2 * low)


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading elements that are equal; looks no more than twice as far."""
    done, step = 0, 64
    size = min(a.size, b.size)
    while done < size:
        differs = np.flatnonzero(a[done:min(done + step, size)] != b[done:min(done + step, size)])
        if differs.size:
            return done + int(differs[0])
        done, step = done + step, 2 * step
    return size


def find_runs(numbers: np.ndarray) -> list[Run]:
    """All runs of a text, by start and then period."""
    runs = []
    for places, distances in seeds(numbers):
        covered: dict[int, int] = {}
        for place, period in zip(places.tolist(), distances.tolist()):
            if place < covered.get(period, 0):
                continue
            ahead = agreeing(numbers[place:numbers.size - period], numbers[place + period:])
            back = agreeing(numbers[:place][::-1], numbers[:place + period][::-1][:place])
            covered[period] = place + ahead
            length = back + ahead + period
            if length >= max(MIN_WORDS, MIN_PERIODS * period):
                runs.append((place - back, length, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The text with the first period of each run only, its words joined by one space."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def report(text: str | None, with_text: bool) -> tuple:
    """The values of RUN_TYPE for one text."""
    words = (text or "").encode("utf-8", "replace").split()
    runs = find_runs(word_numbers(words)) if len(words) >= MIN_WORDS else []
    top = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    kept = collapsed(words, runs)
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (len(runs), *(top or (None,) * 3), 1000 * top[1] // top[2] if top else None,
            sha256(listed.encode()).hexdigest(), sha256(kept).hexdigest(),
            kept.decode() if with_text else None)


def repeated_runs(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per document: doc_id, the number of runs, and of the run with most repeats (then the
    first, then the shortest period) start, length, period and 1000 times length / period; digests
    of all runs and of the text without repeats; with ``with_text`` that text itself.

    Other columns of ``docs`` are not read.  A document without runs has nulls for its top run.
    """
    names = [field.split()[0] for field in RUN_TYPE.split(", ")]

    @F.pandas_udf(RUN_TYPE)
    def runs_of(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([report(t, with_text) for t in texts], columns=names)
        return rows.astype({n: "Int64" for n in names[:5]})

    found = docs.select("doc_id", runs_of("text").alias("found"))
    return found.select("doc_id", *(f"found.{n}" for n in names if with_text or n != "collapsed"))
