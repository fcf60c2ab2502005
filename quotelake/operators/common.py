"""Small DataFrame helpers used across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the output keeps the left keys once."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def pick_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (NULL is one value): the row with the greatest ``order``.

    ``order`` compares as a tuple, each column descending with NULL lowest, so a
    NULL wins only when no other value exists.  The row's columns come back
    unchanged and in their original order.

    This is a grouped ``max`` over a struct rather than ``row_number`` over a
    window: the aggregate combines map-side, so a key holding a large share of
    the rows is reduced before the shuffle instead of landing in one task.
    """
    columns = df.columns
    carried = list(order) + [c for c in columns if c not in keys and c not in order]
    winner = F.max(F.struct(*[F.col(f"`{c}`") for c in carried])).alias("__winner")
    out = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(winner)
    return out.select(*[F.col(f"`{k}`") for k in keys],
                      *[F.col("__winner").getField(c).alias(c) for c in carried]).select(
        *[F.col(f"`{c}`") for c in columns])
