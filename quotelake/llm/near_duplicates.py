"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A text is the bag of its runs of five words, each weighted by how often it occurs.  Two texts
are near-duplicates if the probability Jaccard similarity of their bags is 0.8 or more.  (With
equal weights this is the ordinary Jaccard similarity.)

1. ``ProbMinHash``: every run emits a Poisson process of arrivals at its weight's rate, each
   landing in a random register; a register keeps the run that arrived first.  A run stops once
   its arrivals are later than every register's.  Two signatures agree in a register with the
   probability Jaccard similarity.
2. Signatures are cut into bands.  Texts that agree in a whole band share a bucket.
3. In every shared bucket all texts are compared with one centre, exactly, on their bags.  The
   work is linear in the bucket's size, and links are joined into classes.
4. Where the texts of a bucket then lie in different classes, those texts are bucketed again by
   every two bands, which near-duplicates share (0.9994 at a similarity of 0.8) and texts with
   a common passage hardly ever do, and compared with the centres of these smaller buckets.
5. Texts whose buckets are mixed even then are compared by their rarest runs, of which near-duplicates
   always share one.  Of a run that few texts have, all pairs of texts are compared.  Of a run that
   many have, each text is compared with a few that depart little from what the crowd has in common,
   drawn anew for every run.  Near-duplicates that share no rarer run differ from the crowd each in
   its own way, so such a text mostly lies closer to either than they to each other, and joins them.

6. Texts that still meet others outside their class are compared with all of those that share one of
   their rarest runs, so that no link of a crowd is missed.  Pairs that differ too much in the runs
   before the first common one are left out.

Steps 1 to 5 are linear in the number of texts.  Step 6 grows with the square of what they leave apart:
few texts of most crowds, but many of one whose similarity lies just below 0.8.  ``exact=False`` leaves
it out and may miss a few links there.

Equal texts are one text throughout: a group of copies costs one signature in the buckets.
Texts without words (null and empty ones too) count as equal to each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from quotelake.llm.hashing import mix, shingle_hashes, word_hashes
from quotelake.llm.tables import read_table, stored

RUN_WORDS = 5
SIMILAR = 0.8
BANDS, ROWS = 25, 5  # a pair at 0.8 shares a band with probability 0.99995
FEW_TEXTS = 32  # up to here, all texts of a rare run are compared with each other
HUBS = 4  # texts of any other rare run that the rest is compared with
SALTED_TEXTS = 500  # texts of one run that a task compares with the others that have it
MAX_BROADCAST_ROWS = 1_000_000  # keys of 24 bytes each
BAG_TYPE = StructType([StructField("runs", ArrayType(LongType())),
                       StructField("counts", ArrayType(LongType()))])
SKETCH_SCHEMA = "text_key binary, row bigint, buckets array<bigint>"


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of words, as sorted hashes, and their counts."""
    return np.unique(shingle_hashes(word_hashes((text or "").lower()), RUN_WORDS),
                     return_counts=True)


def prob_minhash(elements: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The element that arrives first in each register; zeros if there are no elements."""
    first = np.full(registers, np.inf)
    winner = np.zeros(registers, dtype=np.uint64)
    live, rates, clock, drawn = elements, weights.astype(np.float64), np.zeros(elements.size), 0
    while live.size:
        # Few elements draw more arrivals at once, so that a pass or two end them.
        batch = max(1 if live.size > 8 * registers else 2, 8 * registers // live.size)
        number = np.arange(drawn + 1, drawn + batch + 1, dtype=np.uint64)
        noise = mix(live[:, None] + number * np.uint64(0x9E3779B97F4A7C15))
        gap = -np.log(((noise >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52)
        times = clock[:, None] + np.cumsum(gap, axis=1) / rates[:, None]
        # The 12 bits that the gap does not use choose the register.
        place = ((noise & np.uint64(4095)).astype(np.int64).ravel() * registers) >> 12
        flat = times.ravel()
        sooner = np.flatnonzero(flat < first[place])
        sooner = sooner[np.argsort(-flat[sooner], kind="stable")]  # the earliest is written last
        first[place[sooner]] = flat[sooner]
        winner[place[sooner]] = np.repeat(live, batch)[sooner]
        going = times[:, -1] < first.max()
        live, rates, clock = live[going], rates[going], times[going, -1]
        drawn += batch
    return winner


def buckets(text: str | None) -> np.ndarray:
    """One hash per band of the text's signature."""
    runs, counts = bag(text)
    bands = prob_minhash(runs, counts, BANDS * ROWS).reshape(BANDS, ROWS)
    total = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        total = mix(total) + bands[:, i]
    return mix(total).view(np.int64)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum over shared elements i of 1 / sum over all j of max(a_j / a_i, b_j / b_i)."""
    if not a[0].size or not b[0].size:
        return float(a[0].size == b[0].size)
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    x, y = a[1][in_a].astype(np.float64), b[1][in_b].astype(np.float64)
    if not x.size:
        return 0.0
    # Element j is measured by a's weights where a_j/b_j > a_i/b_i, else by b's.
    ratio = x / y
    order = np.argsort(ratio)
    ratio, x, y = ratio[order], x[order], y[order]
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    above = np.searchsorted(ratio, ratio, side="right")
    x_above = only_a + x.sum() - np.concatenate([[0], np.cumsum(x)])[above]
    y_below = only_b + np.concatenate([[0], np.cumsum(y)])[above]
    return float((1 / (x_above / x + y_below / y)).sum())


def text_key() -> Column:
    """128 bits that stand for a text; texts without words share the key of the empty text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return F.unhex(F.md5(F.when(text.rlike(r"[^ \t-\r]"), text).otherwise("").cast("binary")))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Rows with the key of their text and a hash of their id, which together find one row."""
    return docs.select(text_key().alias("text_key"), F.xxhash64("doc_id").alias("row"), "text")


def sketch(docs: DataFrame) -> DataFrame:
    """The buckets of every row's text."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["text_key", "row"]].assign(buckets=[buckets(t) for t in frame["text"]])

    return keyed_rows(docs).mapInPandas(run, SKETCH_SCHEMA)


@F.pandas_udf(BAG_TYPE)
def word_bag(texts: pd.Series) -> pd.DataFrame:
    """Column function: the text's distinct runs of words and their counts."""
    bags = [bag(t) for t in texts]
    return pd.DataFrame({"runs": [runs.view(np.int64) for runs, _ in bags],
                         "counts": [counts for _, counts in bags]})


@F.pandas_udf(DoubleType())
def bag_similarity(a: pd.DataFrame, b: pd.DataFrame) -> pd.Series:
    return pd.Series([probability_jaccard((x, m), (y, n)) for x, m, y, n in zip(
        a["runs"], a["counts"], b["runs"], b["counts"])], dtype="float64")


def connected(links: DataFrame) -> DataFrame:
    """Classes of linked nodes: (node, class), the class being its smallest node.

    ``links``: (a, b).  Alternates between hanging each node's larger and smaller neighbours
    on its smallest one; the links shrink to stars around the class in a few passes.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                           F.col("root").alias("b")))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(lowest.select("a", F.col("root").alias("b"))))
        links = stored(small.where("a <> b").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("class")).union(
                links.select("b", "b").distinct())
        before = state


def small_side(rows: DataFrame) -> DataFrame:
    """Row keys for a join with whole texts: broadcast up to a checked number of rows, so that
    the texts stay where they are, and shuffled beyond it."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def shared_buckets(sketches: DataFrame, keys: Column) -> DataFrame:
    """(bucket, text_key, row) for the buckets that hold at least two texts."""
    members = sketches.select("text_key", "row", F.explode(keys).alias("bucket"))
    shared = (members.groupBy("bucket").agg(F.min("text_key").alias("low"),
                                            F.max("text_key").alias("high"))
              .where("low <> high").select("bucket"))
    return stored(members.join(shared, "bucket").groupBy("bucket", "text_key")
                  .agg(F.min("row").alias("row")), "shared-buckets")


def band_pairs() -> Column:
    """A bucket for every two bands: texts share one if they agree in both bands."""
    return F.flatten(F.transform(F.slice("buckets", 1, BANDS - 1), lambda b, i: F.transform(
        F.slice("buckets", i + 2, BANDS), lambda c: F.xxhash64(b, c))))


def unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of the buckets whose texts lie in different classes, each with its bucket's
    centre.  Every bucket draws its own, so a text meets many centres."""
    placed = members.join(classes, "text_key")
    draw = F.struct(F.xxhash64("text_key", "bucket"), F.col("text_key"), F.col("class"))
    centres = (placed.groupBy("bucket").agg(
        F.min(draw).alias("centre"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("low <> high").select("bucket", F.col("centre.text_key").alias("centre"),
                                     F.col("centre.class").alias("centre_class")))
    return placed.join(centres, "bucket")


def new_links(members: DataFrame, classes: DataFrame, bags: DataFrame) -> DataFrame:
    """Links (a, b) between classes, found by comparing each text with its buckets' centres."""
    pairs = unsettled(members, classes).where("class <> centre_class")
    return similar_pairs(pairs.select("text_key", F.col("centre").alias("other")), bags)


def similar_pairs(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """Those of the pairs (text_key, other) that are near-duplicates, as links (a, b)."""
    pairs = pairs.select(F.least("text_key", "other").alias("a"),
                         F.greatest("text_key", "other").alias("b")).distinct()
    compared = (pairs.join(bags.toDF("a", "bag_a"), "a").join(bags.toDF("b", "bag_b"), "b")
                # Few bytes but much work: keep Spark from merging the partitions.
                .repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
                .where(bag_similarity("bag_a", "bag_b") >= SIMILAR))
    return stored(compared.select("a", "b"), "found-links")


def rare_runs(texts: DataFrame, bags: DataFrame) -> DataFrame:
    """The rarest runs of each of the texts (text_key, class), as far as other classes have them too,
    with the weight of the text's runs ``before`` it in the order of all runs.

    Near-duplicates have at least 0.8 of either text's weight in common.  In any order of all
    runs, the first common one thus comes before the last 0.8 of both texts' weight.
    """
    runs = stored(texts.join(bags, "text_key").select(
        "text_key", "class", F.explode(F.arrays_zip("bag.runs", "bag.counts")).alias("run"))
        .select("text_key", "class", F.col("run.runs").alias("run"),
                F.col("run.counts").alias("weight")), "runs")
    spread = (runs.groupBy("run").agg(F.count(F.lit(1)).alias("n_texts"), F.min("class").alias("low"),
                                      F.max("class").alias("high"))
              .where("n_texts > 1").select("run", "n_texts", (F.col("low") != F.col("high")).alias("mixed")))
    text = Window.partitionBy("text_key")
    before = text.orderBy(F.coalesce("n_texts", F.lit(1)), "run").rowsBetween(
        Window.unboundedPreceding, -1)
    own = F.col("n_texts").isNull()
    return stored(runs.join(spread, "run", "left").select(
        "*", F.coalesce(F.sum("weight").over(before), F.lit(0)).alias("before"),
        F.sum("weight").over(text).alias("total"), F.count("run").over(text).alias("n_runs"),
        F.sum(F.when(own, F.col("weight")).otherwise(0)).over(text).alias("own_weight"),
        F.count_if(~own).over(text).alias("n_common"))
        .where(F.col("before") <= (1 - SIMILAR + 1e-9) * F.col("total")).where("mixed")
        .drop("class", "mixed", "weight"), "rare-runs")


def remaining_links(texts: DataFrame, rare: DataFrame, bags: DataFrame, exact: bool) -> DataFrame:
    """Links (a, b) between texts (text_key, class) of different classes, by their ``rare_runs``.

    Each rare run of a text gives at most FEW_TEXTS + HUBS pairs, however many texts have it;
    with ``exact``, one for every text that has it.
    """
    placed = rare.join(texts, "text_key")
    # In the largest class of a run's texts nothing has to be compared with each other.
    spread = (placed.groupBy("run", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("run")
              .agg(F.sum("n").alias("n_placed"), F.max(F.struct("n", "class")).alias("main"))
              .select("run", F.col("main.class").alias("main"),
                      (F.col("n_placed") - F.col("main.n")).alias("n_others")).where("n_others > 0"))
    rare = stored(placed.join(spread, "run"), "placed-runs")
    few = F.lit(True) if exact else F.col("n_texts") <= FEW_TEXTS

    def can_be_similar(apart: str) -> Column:
        """Whether a run's texts a and b can be, if neither has the weight ``apart`` of the other."""
        def shared_share(x: str, y: str) -> Column:
            """At most this share of x's weight lies in runs that y has, too."""
            missing = F.greatest(F.col(f"{x}.{apart}"), F.col(f"{x}.n_runs") - F.col(f"{y}.n_common"))
            return 1 - missing / F.col(f"{x}.total")

        # With shares p and q in common, the similarity is at most 1 / (1/p + 1/q - 1).
        return ((F.col("a.run") == F.col("b.run")) & (F.col("a.class") != F.col("b.class"))
                & (1 / shared_share("a", "b") + 1 / shared_share("b", "a") <= 1 + 1 / SIMILAR + 1e-9))

    # A run of many classes is dealt to several tasks.
    salts = F.ceil(F.col("n_others") / SALTED_TEXTS)
    a = rare.where(few & (F.col("class") != F.col("main"))).withColumn(
        "salt", F.pmod(F.xxhash64("text_key"), salts)).alias("a")
    b = rare.where(few).withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1))).alias("b")
    # It suffices to find a pair by the first run in common, before which the two share nothing.
    pairs = a.join(b, can_be_similar("before") & (F.col("a.salt") == F.col("b.salt"))
                   & ((F.col("b.class") == F.col("b.main")) | (F.col("a.text_key") < F.col("b.text_key")))
                   ).select("a.text_key", F.col("b.text_key").alias("other"))
    if not exact:
        # Texts with about equal shares of runs of their own count as equally close to the crowd.
        own_share = F.floor(F.col("own_weight") / F.col("total") * 20)
        draw = F.xxhash64("text_key", "run")
        hubs = rare.where(~few).groupBy("run", F.pmod(draw, F.lit(HUBS))).agg(F.min_by(
            F.struct("text_key", "class", "own_weight", "total", "n_runs", "n_common"),
            F.struct(own_share, draw)).alias("hub")).select("run", "hub.*")
        pairs = pairs.union(rare.where(~few).alias("a").join(
            hubs.alias("b"), can_be_similar("own_weight")).select(
            "a.text_key", F.col("b.text_key").alias("other")))
    return similar_pairs(pairs, bags)


def text_classes(docs: DataFrame, exact: bool) -> DataFrame:
    """(node, class) for every distinct text, by key, that shares a bucket with another."""
    sketches = stored(sketch(docs), "signatures")
    members = shared_buckets(sketches, F.col("buckets"))
    texts = stored(members.groupBy("text_key").agg(F.min("row").alias("row")), "shared-texts")
    bags = stored(keyed_rows(docs).join(small_side(texts), ["text_key", "row"]).dropDuplicates(["text_key"])
                  .select("text_key", word_bag("text").alias("bag")), "bags")

    def joined(classes: DataFrame, links: DataFrame) -> DataFrame:
        """The classes after those that the links (a, b) connect have become one."""
        a, b = (classes.select(F.col("text_key").alias(end), F.col("class").alias(f"class_{end}")) for end in "ab")
        found = connected(links.join(a, "a").join(b, "b").select(
            F.col("class_a").alias("a"), F.col("class_b").alias("b"))).toDF("class", "joined")
        return stored(classes.join(found, "class", "left").select(
            "text_key", F.coalesce("joined", "class").alias("class")), "classes")

    classes = texts.select("text_key", F.col("text_key").alias("class"))
    classes = joined(classes, new_links(members, classes, bags))
    # Texts that merely have a passage in common also meet in a bucket, and may hide a link
    # between two of its other texts.  They rarely agree in two bands; near-duplicates do.
    open_texts = stored(unsettled(members, classes).select("text_key", "row").distinct(), "open")
    closer = shared_buckets(sketches.join(open_texts, ["text_key", "row"]).dropDuplicates(
        ["text_key"]), band_pairs())
    classes = joined(classes, new_links(closer, classes, bags))
    # What a few comparisons a text have joined need not be compared pair by pair.
    rare = None
    for all_pairs in (False, True) if exact else (False,):
        mixed = stored(unsettled(members, classes).select("text_key", "class").distinct(), "mixed")
        if mixed.isEmpty():
            break
        if rare is None:  # the texts of a later pass are some of the first one's
            rare = rare_runs(mixed, bags)
        classes = joined(classes, remaining_links(mixed, rare, bags, all_pairs))
    return classes.withColumnRenamed("text_key", "node")


def class_names(docs: DataFrame, exact: bool = True) -> DataFrame:
    """(key, class_id, first_key) per distinct text: the smallest doc_id of its class, and the
    key of the text that has it."""
    ids = docs.groupBy(text_key().alias("key")).agg(F.min("doc_id").alias("id"))
    named = (ids.join(text_classes(docs, exact), F.col("key") == F.col("node"), "left")
             .select("key", "id", F.coalesce("class", "key").alias("class")))
    heads = named.groupBy("class").agg(F.min(F.struct("id", "key")).alias("first"))
    return named.join(heads, "class").select(
        "key", F.col("first.id").alias("class_id"), F.col("first.key").alias("first_key"))


def near_duplicates(docs: DataFrame, exact: bool = True) -> DataFrame:
    """One row (doc_id, class_id) per document; equal class ids mark near-duplicates."""
    return (docs.select("doc_id", text_key().alias("key"))
            .join(class_names(docs.select("doc_id", "text"), exact), "key").select("doc_id", "class_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all its columns."""
    names = class_names(docs.select("doc_id", "text"))
    rows = docs.select(F.xxhash64("doc_id").alias("__row"), text_key().alias("__key"))
    heads = names.where("key = first_key").select(
        F.col("key").alias("__key"), F.xxhash64("class_id").alias("__row"), F.lit(1).alias("head"))
    rows = stored(rows.groupBy("__key", "__row").count().join(heads, ["__key", "__row"], "left"),
                  "heads")
    kept = docs.withColumns({"__row": F.xxhash64("doc_id"), "__key": text_key()}).join(
        small_side(rows.where("head IS NULL").select("__key", "__row")), ["__key", "__row"],
        "left_anti")
    if not rows.where("head = 1 AND count > 1").isEmpty():  # the same row several times
        kept = kept.dropDuplicates(["__key", "__row"])
    return kept.select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every stored document."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates(docs.select("doc_id", "text")).select("doc_id", "class_id")
