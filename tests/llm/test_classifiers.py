"""Held-out accuracy of the trained classifiers on small made-up corpora."""

import random

import numpy as np
import pytest

from quotelake.llm import quality_cnn, toxicity
from quotelake.llm.labelled import labelled_texts

SYLLABLES = ["ka", "lo", "mi", "ren", "tas", "vo", "ped", "su", "nal", "gri"]


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def test_misspelt_insults_are_recognised():
    rng = random.Random(1)
    examples = []
    for i in range(500):
        words = prose(rng, rng.randint(20, 200))
        if i % 4 == 0:
            for _ in range(2 + len(words) // 40):
                words[rng.randrange(len(words))] = rng.choice(["blockhead", "nitwit", "dimwit"])
        examples.append((" ".join(words), int(i % 4 == 0)))
    model = toxicity.fit(examples)
    clean = [model.score(" ".join(prose(rng, 80))) for _ in range(40)]
    rude = [model.score(" ".join(prose(rng, 60) + ["blokhead", "nitwitt", "dimwitz"] * 2))
            for _ in range(40)]
    assert np.mean(np.array(clean) < toxicity.THRESHOLD) > 0.95
    assert np.mean(np.array(rude) >= toxicity.THRESHOLD) > 0.95
    assert 0 <= model.score("") <= 1 and 0 <= model.score("\ud800 " * 10) <= 1


def test_marks_and_shouting_are_junk():
    rng = random.Random(2)

    def text(junk: bool) -> str:
        words = prose(rng, rng.randint(30, 300))
        return " ".join(w.upper() + "!!" if junk else w for w in words) + "."

    model = quality_cnn.fit([(text(i % 3 == 0), int(i % 3 != 0)) for i in range(300)])
    assert all(model.score(text(False)) >= quality_cnn.THRESHOLD for _ in range(40))
    assert all(model.score(text(True)) < quality_cnn.THRESHOLD for _ in range(40))
    assert 0 <= model.score("") <= 1


def test_chunks_cover_every_byte():
    for size in (0, 1, 511, 512, 513, 896, 897, 5000):
        data = bytes(rng % 255 + 1 for rng in range(size))
        rows = quality_cnn.chunks(data)
        rebuilt = rows[0].tobytes() + b"".join(
            r[quality_cnn.CHUNK - quality_cnn.STRIDE:].tobytes() for r in rows[1:])
        assert rebuilt.rstrip(b"\0") == data


@pytest.mark.parametrize("most", [0, 5, 1000])
def test_samples_are_bounded_and_skip_nulls(spark, most):
    docs = spark.createDataFrame([(i % 40, f"text {i}" * 50) for i in range(80)] + [(None, "x"), (1, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    got = labelled_texts(docs, labels, "toxic", 4, 2, most)
    assert len(got) <= most and all(len(t) >= 300 and y in (0, 1) for t, y in got)
    assert most < 1000 or len(got) > 40
