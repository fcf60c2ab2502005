"""Near-duplicates and benchmark containment against brute force over all pairs."""

import random

import numpy as np

from quotelake.llm import decontaminate, near_duplicates as near

WORDS = [f"w{i}" for i in range(3000)]


def brute_similarity(a, b) -> float:
    a, b = dict(zip(*a)), dict(zip(*b))
    every = set(a) | set(b)
    return sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in every)
               for i in set(a) & set(b))


def test_signatures_estimate_the_exact_similarity():
    rng, errors = np.random.default_rng(0), []
    for _ in range(60):
        a, b = (np.unique(rng.integers(1, 30, n).astype(np.uint64), return_counts=True)
                for n in (20, 30))
        exact = brute_similarity(a, b)
        assert abs(near.probability_jaccard(a, b) - exact) < 1e-9
        errors.append(exact - (near.prob_minhash(*a, 400) == near.prob_minhash(*b, 400)).mean())
    assert abs(np.mean(errors)) < 0.01


def made_up_documents() -> list[tuple]:
    rng = random.Random(11)
    rows, originals = [], [[rng.choice(WORDS) for _ in range(rng.randint(30, 120))]
                           for _ in range(12)]
    for words in originals:
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append(" ".join(copy))
    rows += ["few words", "few words", "Few  WORDS", None, "", " \n", rows[0], rows[0]]
    return [(i, t, "x") for i, t in enumerate(rows)] + [(0, rows[0], "x"), (0, rows[0], "x")]


def brute_classes(rows) -> dict[int, int]:
    bags = [near.bag(t) for _, t, _ in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if near.probability_jaccard(bags[i], bags[j]) >= near.SIMILAR:
                parent[root(i)] = root(j)
    smallest: dict[int, int] = {}
    for i, row in enumerate(rows):
        smallest[root(i)] = min(smallest.get(root(i), row[0]), row[0])
    return {row[0]: smallest[root(i)] for i, row in enumerate(rows)}


def test_classes_match_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = near.near_duplicates(docs).collect()
    expected = brute_classes(rows)
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got} == expected
    kept = near.without_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(expected.values()))


def test_close_pairs_are_found_among_thousands_of_looser_copies(spark):
    rng = random.Random(5)

    def edited(words, changes):
        words = list(words)
        for place in rng.sample(range(len(words)), changes):
            words[place] = rng.choice(WORDS)
        return words

    original = rng.sample(WORDS, 100)
    texts = [edited(original, rng.choice([2, 3, 4, 5, 6, 8, 12])) for _ in range(2500)]
    texts += [edited(words, 1) for words in texts[:150]]
    bags = [near.bag(" ".join(words)) for words in texts]
    assert all((counts == 1).all() for _, counts in bags)  # so plain Jaccard similarity applies
    runs, column, texts_with = np.unique(np.concatenate([r for r, _ in bags]),
                                         return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(bags)), [r.size for r, _ in bags])
    common = texts_with[column] > 1
    has = np.zeros((len(bags), int((texts_with > 1).sum())), dtype=np.float32)
    has[row[common], (np.cumsum(texts_with > 1) - 1)[column[common]]] = 1
    shared, sizes = has @ has.T, np.array([r.size for r, _ in bags])
    linked = shared / (sizes[:, None] + sizes - shared) >= near.SIMILAR
    expected = np.arange(len(bags))
    while True:
        smaller = np.where(linked | np.eye(len(bags), dtype=bool), expected, len(bags)).min(axis=1)
        if (smaller == expected).all():
            break
        expected = smaller

    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()}
    assert got == dict(enumerate(expected.tolist()))

    # Without the exact step, hardly a link is missed, and no false one is made.
    fast = {r.doc_id: r.class_id for r in near.near_duplicates(docs, exact=False).collect()}
    a, b = np.nonzero(np.triu(linked, 1))
    assert np.mean([fast[i] == fast[j] for i, j in zip(a, b)]) >= 0.95
    assert all(expected[i] == expected[c] for i, c in fast.items())


def test_texts_are_compared_only_if_they_can_be_similar_from_their_first_common_run(spark, monkeypatch):
    # Texts as numbered runs.  A and B have 85 of 100 in common, too few; the runs in which they differ
    # are no one's own, since C and D have them too.  F is A without five runs.
    common = [*range(101, 186)]
    runs = {"A": [*range(1, 16), *common], "B": [*range(16, 31), *common], "C": [*range(1, 16), *range(201, 286)],
            "D": [*range(16, 31), *range(301, 386)], "E": [*common, *range(401, 461)],
            "F": [*range(1, 16), *common[:80]]}
    bags = spark.createDataFrame([(name.encode(), (r, [1] * len(r))) for name, r in runs.items()],
                                 near.StructType().add("text_key", "binary").add("bag", near.BAG_TYPE))
    texts = bags.select("text_key", near.F.col("text_key").alias("class"))
    compared, compare = [], near.similar_pairs

    def noted(pairs, bags):
        compared.append({frozenset(bytes(key).decode() for key in row) for row in pairs.collect()})
        return compare(pairs, bags)

    monkeypatch.setattr(near, "similar_pairs", noted)
    links = near.remaining_links(texts, near.rare_runs(texts, bags), bags, exact=True)
    assert [(bytes(r.a), bytes(r.b)) for r in links.collect()] == [(b"A", b"F")]
    assert compared == [{frozenset("AF")}]


def test_benchmark_items_match_brute_force(spark):
    rng = random.Random(4)
    items = [[rng.choice(WORDS) for _ in range(n)] for n in (5, 9, 20, 40, 150, 400)]
    texts = []
    for words in items:
        for change in (0, 1, 4, 12):
            part = list(words)
            for _ in range(change):
                part[rng.randrange(len(part))] = "changed"
            around = [rng.choice(WORDS) for _ in range(600)]
            texts.append(" ".join(around[:300] + part + around[300:]))
    texts += [None, "", "Few words", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    bench = spark.createDataFrame(
        [(i, " ".join(w).upper() + ".") for i, w in enumerate(items)]
        + [(90, None), (91, "..."), (92, "few words"), (0, " ".join(items[0]).upper() + ".")],
        "item_id long, text string")

    def runs(text):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    expected = {(d.doc_id, b.item_id) for d in docs.collect() for b in bench.collect()
                if runs(b.text) and len(runs(b.text) & runs(d.text)) >= 0.8 * len(runs(b.text))}
    found = decontaminate.contained_items(docs, bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    left = {r.doc_id for r in decontaminate.without_benchmark(docs, bench).collect()}
    assert left == set(range(len(texts))) - {d for d, _ in expected}
    assert "Python" not in found._jdf.queryExecution().toString()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near.near_duplicates(none).count() == 0
    assert decontaminate.contained_items(none, items).count() == 0
