"""Reading the stored tables, and SQL fragments shared by the reference queries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.prices import NUMBER_PATTERN

UTC = dt.timezone.utc
# The daily job runs at 08:37:44 Amsterdam time, which is 07:37:44 UTC in winter.
RUN_TIME = dt.time(7, 37, 44)
# Instant of the last daily run the stored feed covers.
LAST_RUN = dt.datetime(2024, 3, 29, 7, 37, 44, tzinfo=UTC)
# Clock used when one batch is merged into the stored history.
MERGE_AT = dt.datetime(2024, 4, 1, tzinfo=UTC)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def sql_number(column: str) -> str:
    """DuckDB form of ``functions.prices.to_number``."""
    return (f"(CASE WHEN regexp_matches(trim({column}), '{NUMBER_PATTERN}') "
            f"THEN TRY_CAST(trim({column}) AS DOUBLE) END)")


def sql_run_at(column: str) -> str:
    """DuckDB: the first daily run instant (07:37:44 UTC) at or after a TIMESTAMPTZ."""
    shifted = f"(timezone('UTC', {column}) - INTERVAL '7 hours 37 minutes 44 seconds')"
    return (f"timezone('UTC', CASE WHEN {shifted} = date_trunc('day', {shifted}) "
            f"THEN timezone('UTC', {column}) ELSE date_trunc('day', {shifted}) "
            f"+ INTERVAL '1 day 7 hours 37 minutes 44 seconds' END)")
