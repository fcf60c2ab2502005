"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, so there is no ring
table to keep.  When a shard is appended, one row in ``n + 1`` moves, and only into the
new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.tables import read_table

SHARDS = 24
ROWS_PER_RANGE = 20_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards of unsigned 64-bit keys, after Lamping and Veach's jump consistent hash."""
    keys = keys.astype(np.uint64)
    shard = np.full(keys.size, -1, dtype=np.int64)
    following = np.zeros(keys.size, dtype=np.int64)
    moving = np.arange(keys.size)
    while moving.size:
        shard[moving] = following[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        following[moving] = ((shard[moving] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        moving = moving[following[moving] < shards]
    return shard


def shard_of(key, shards: int):
    """Column: the shard (0 .. shards-1) of a hashed key column."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(dtype=np.int64), shards), dtype="int32")

    return jump(key)


def assign_shards(rows: DataFrame, key: str, shards: int, column: str = "shard") -> DataFrame:
    """All rows with their shard.  Equal keys share a shard, null keys too.

    An existing column of that name is replaced.
    """
    return rows.withColumn(column, shard_of(F.xxhash64(key), shards))


def number_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """Give the rows of every shard gapless numbers from 0, in column ``slot``, which they must not have yet.

    Equal rows are first counted, so that a row repeated any number of times is one row of
    the shuffle.  The distinct rows of a shard are spread over hash ranges that grow in number
    with the data; each range is numbered alone and shifted by the sizes of those before it.
    """
    columns = rows.columns
    counted = rows.groupBy(columns).agg(F.count(F.lit(1)).alias("__copies"))
    ranges = max(1, rows.count() // ROWS_PER_RANGE)
    ranged = counted.withColumn("__range", F.pmod(F.xxhash64(*columns), F.lit(ranges)))
    before = Window.partitionBy(shard).orderBy("__range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(shard, "__range").agg(F.sum("__copies").alias("__size"))
               .select(F.col(shard).alias("__shard"), F.col("__range").alias("__offset_range"),
                       F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset")))
    inside = Window.partitionBy(shard, "__range").orderBy(*columns).rowsBetween(
        Window.unboundedPreceding, -1)
    return (ranged.withColumn("__before", F.coalesce(F.sum("__copies").over(inside), F.lit(0)))
            .join(offsets, (F.col(shard) == F.col("__shard"))
                  & (F.col("__range") == F.col("__offset_range")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(0).cast("long"),
                                                       F.col("__copies") - 1)))
            .select(*columns, (F.col("__offset") + F.col("__before") + F.col("__copy"))
                    .alias("slot")))


def write_shards(rows: DataFrame, key: str, shards: int, path: str) -> None:
    """Write every row below ``path``, one folder ``shard=N`` per shard."""
    assign_shards(rows, key, shards).write.partitionBy("shard").parquet(path)


def shard_listing(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: size, text checksum, shard, slot, and its shard if one were appended.

    The size is the text's UTF-8 bytes plus 8 for the key; a null text counts as no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    slots = number_slots(assign_shards(sized, "doc_id", shards))
    return assign_shards(slots, "doc_id", shards + 1, "grown_shard").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the stored documents into 24 shards."""
    return shard_listing(read_table(spark, tables_dir, "documents"))
