"""Bounded samples of labelled texts for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """CRC-32 of the id's decimal text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                   most: int) -> list[tuple[str, int]]:
    """At most ``most`` (text, label) pairs outside the held-out fold, in a fixed random order.

    Texts come whole.  Rows with a null id, text or label teach nothing and are skipped.
    """
    usable = (labels.where(F.col(label).isin(0, 1) & (fold("doc_id", folds) != held_out))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = (docs.select("doc_id", "text").where("text IS NOT NULL").join(usable, "doc_id")
             .select("doc_id", "label", "text")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most))
    return [(r.text, r.label) for r in texts.collect()]
