"""Finding benchmark items inside documents: MinHash containment search, then an exact check.

Texts are compared by their distinct runs of five words (letters, marks and digits, in lower
case).  An item is contained in a document if at least 0.8 of its runs occur there.

Items are partitioned by size.  Each is reduced to a sketch, the smallest hashes of its runs;
the size class sets how many, and how many of them a document must share to be a candidate, so
that a contained item is missed less than once in a thousand times and classes of up to 16 runs
never miss.  Candidates are then checked on all runs of both texts.

Documents never leave their partition for the search: the sketches are broadcast, in blocks of
bounded size, and the documents read once per block.  Everything runs on DataFrame functions.

Null, empty and wordless texts match nothing.  A text of fewer than five words is one run of
all its words, so a shorter item is found in documents that consist of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.tables import read_table, stored

RUN_WORDS = 5
CONTAINED = 0.8
# Size classes: (largest number of runs, hashes in the sketch, shared hashes of a candidate).
SIZE_CLASSES = [(16, 16, None), (128, 24, 12), (None, 48, 28)]
MAX_BROADCAST_ROWS = 1_000_000  # sketch hashes per broadcast, 16 bytes each


def word_runs(text: str) -> Column:
    """Hashes of all runs of five words of a text column, in order and with repeats."""
    def runs(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - RUN_WORDS + 1, F.lit(1)))
        return F.transform(starts, lambda _, i: F.xxhash64(
            *(F.get(words, i + k) for k in range(RUN_WORDS))))

    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    # As a lambda's argument the words are split and hashed once per text, not once per run.
    return F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), runs)[0]


def by_size(runs: Column, of_class) -> Column:
    """A value that depends on the size class of an item."""
    out = F.lit(of_class(*SIZE_CLASSES[-1][1:]))
    for most, hashes, shared in reversed(SIZE_CLASSES[:-1]):
        out = F.when(F.size(runs) <= most, of_class(hashes, shared)).otherwise(out)
    return out


def sketched(benchmark: DataFrame) -> DataFrame:
    """Distinct items with their runs, sketch and number of shared hashes that make a candidate."""
    items = benchmark.select("item_id", "text").dropDuplicates().withColumn(
        "item_runs", F.array_distinct(word_runs("text")))
    runs = F.col("item_runs")
    every = F.ceil(CONTAINED * F.size(runs))  # the whole item is its sketch: an exact bound
    return items.where(F.size(runs) > 0).select(
        F.xxhash64("item_id", "text").alias("__item"), "item_id", "item_runs",
        F.slice(F.array_sort(runs), 1, by_size(runs, lambda hashes, _: hashes)).alias("sketch"),
        F.coalesce(by_size(runs, lambda _, shared: F.lit(shared).cast("long")), every)
        .alias("needed"))


def candidates(keyed: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs (__row, __item) whose sketch hits suffice.  ``keyed``: __row, text."""
    hashes = items.select("__item", "needed", F.explode("sketch").alias("__hash"))
    blocks = 1 + hashes.count() // MAX_BROADCAST_ROWS
    # The outer form keeps Spark from filtering on the array, which would compute it again.
    probes = keyed.select("__row", F.explode_outer(word_runs("text")).alias("__hash"))
    found = [probes.join(F.broadcast(hashes.where(F.pmod("__item", F.lit(blocks)) == b)), "__hash")
             for b in range(blocks)]
    return (reduce(DataFrame.union, found).distinct().groupBy("__row", "__item", "needed")
            .agg(F.count(F.lit(1)).alias("__hits")).where("__hits >= needed")
            .select("__row", "__item"))


def with_row_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("__row", F.xxhash64("doc_id", "text"))


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per distinct document and item contained in it, with the share found.

    ``__row`` is the key that ``with_row_key`` gives the document.
    """
    items = stored(sketched(benchmark), "benchmark-sketches")
    keyed = with_row_key(docs.select("doc_id", "text").where("text IS NOT NULL"))
    pairs = stored(candidates(keyed.select("__row", "text"), items), "benchmark-candidates")
    suspects = keyed.join(pairs.select("__row").distinct(), "__row").dropDuplicates(["__row"])
    shared = F.size(F.array_intersect("__runs", "item_runs"))
    return (suspects.select("__row", "doc_id", word_runs("text").alias("__runs"))
            .join(pairs, "__row").join(items.select("__item", "item_id", "item_runs"), "__item")
            .select("__row", "doc_id", "item_id", shared.cast("long").alias("shared_runs"),
                    F.size("item_runs").cast("long").alias("item_runs"))
            .withColumn("containment", F.col("shared_runs") / F.col("item_runs"))
            .where(F.col("containment") >= CONTAINED))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, all columns unchanged."""
    leaks = stored(contained_items(docs, benchmark).select("__row").distinct(), "leaks")
    return with_row_key(docs).join(leaks, "__row", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all stored documents for all benchmark items."""
    return contained_items(read_table(spark, tables_dir, "documents"),
                           read_table(spark, tables_dir, "benchmark")).drop("__row")
