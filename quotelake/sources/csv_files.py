"""CSV drop folders: files read as a stream of numbered lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_csv_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of new CSV files under ``folder``, to be numbered batch by batch (``numbered_lines``).

    file_name is the path relative to ``folder`` and modified the file's time of change.  Large files
    are read in splits; split tells where one starts.  A final line break does not make an extra
    empty line.
    """
    prefix = re.escape(folder.strip("/") + "/")
    # Paths come as URIs, in which a plus sign is no space.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return (spark.readStream.format("text").option("lineSep", "\n")
            .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
            .select(F.regexp_replace(path, "^.*?" + prefix, "").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("split"),
                    F.regexp_replace("value", "\r$", "").alias("line"),
                    F.col("_metadata.file_modification_time").alias("modified")))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, modified), line_no counting from 1 in every file.

    A task reads a split from start to end, so rising row ids give a line's place in its split.  The
    lines in earlier splits are added from one count per split.
    """
    rows = lines.withColumn("row", F.monotonically_increasing_id())
    splits = rows.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("lines"), F.min("row").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0))
                                                  - F.col("first") + 1).alias("shift"))
    return rows.join(starts, ["file_name", "split"]).select(
        "file_name", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line", "modified")


def read_csv_stream(spark: SparkSession, folder: str, schema, date_format: str = "yyyy-MM-dd",
                    ) -> DataFrame:
    """New CSV files as rows of the fixed schema, header lines skipped.

    This is the plain file stream for producers that need no line numbers;
    fields bind by position and unparsable values become NULL.
    """
    return (spark.readStream.schema(schema).option("header", True)
            .option("dateFormat", date_format).csv(folder))
