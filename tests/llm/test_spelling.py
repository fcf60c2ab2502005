"""Near words against a comparison of all pairs; the words are made up."""

from __future__ import annotations

import random
from collections import Counter

from quotelake.llm import spelling


def near(a: str, b: str) -> bool:
    """One letter inserted, deleted or replaced."""
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return a != b and len(long) - len(short) <= 1 and short[same + (len(short) == len(long)):] == long[same + 1:]


def expected(counts: Counter) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    friends = {w: [v for v in words if near(v, w)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(friends[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(friends[w]), words.get(form[w])) for w, n in words.items()}


def corpus(rng: random.Random, size: int) -> Counter:
    """Words with few letters, many of them one or two edits apart."""
    counts: Counter = Counter()
    for _ in range(size):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(4, 9)))
        for _ in range(rng.randrange(4)):
            counts[word] += rng.choice([1, 3, 7, 40])
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "ÿz", "b"]) + word[i + rng.randrange(2):] or "a"
    return counts


def as_texts(spark, counts: Counter):
    # Every text is a word, its repeats in other case, and something that is no letter.
    rows = [(" ".join([w.upper() if w.isascii() else w] + [w] * (n - 1)) + ", 7!", "x")
            for w, n in counts.items()]
    return spark.createDataFrame(rows + [(None, "x"), ("", "x"), ("12", None)], "text string, word string")


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_variants_equal_all_pairs(spark):
    counts = corpus(random.Random(3), 500)
    want = expected(counts)
    assert sum(r[4] for r in want) > 500 and any(r[1] != r[2] for r in want if r[1])
    assert rows(spelling.spelling_variants(as_texts(spark, counts))) == want


def test_large_groups_are_cut_without_losing_a_pair(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_GROUP_LETTERS", 12)
    counts = corpus(random.Random(4), 150)
    assert rows(spelling.spelling_variants(as_texts(spark, counts))) == expected(counts)


def test_very_long_and_missing_words(spark):
    long = "ab" * 60_000
    counts = Counter({long: 3, long[:-1]: 8, long[1:]: 3, "x" * 70_000: 5})
    assert rows(spelling.spelling_variants(as_texts(spark, counts))) == expected(counts)
    assert spelling.spelling_variants(as_texts(spark, Counter({"abcd": 9, "abcde": 2}))).count() == 0
    assert spelling.spelling_variants(as_texts(spark, Counter()).limit(0)).count() == 0
