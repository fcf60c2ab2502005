"""Reading input tables and keeping working tables in the cluster's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

import quotelake

from quotelake.session import work_dir


# Python workers get their rows in Arrow batches of this size.  Both sides hold several times as much
# while they convert one, and the JVM keeps the buffers of the largest it has sent.
BATCH_SETTING, BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table.  Python workers are told where this package lies, so that a session
    started from any folder finds it, provided it is installed at the same path everywhere.
    The session sends them small batches from now on."""
    spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    package = os.path.dirname(os.path.dirname(os.path.abspath(quotelake.__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", package)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a working table below ``spark.checkpoint.dir`` and read it back.

    The files outlive a lost executor, so later stages never recompute what led to
    them.  They stay until the owner of that folder clears it.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
