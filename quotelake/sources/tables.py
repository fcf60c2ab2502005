"""Where an environment keeps its tables and checkpoints, and their catalog entries.

Tables are folders under one root, in the environment's table format; the catalog exposes them
as ``<env>_<layer>.<name>`` so that users can query them with SQL.  Library jobs read the folders
with fixed schemas and never infer them.

A set of tables with the checkpoints of the streams between them is a *generation*.  A reset starts
an empty one; ``rewrite`` copies all rows to a new one, in few files or another format.  Folders that
are no longer used stay on storage, and ``retired_folders`` lists them for the operator.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quotelake import schemas as S

# Shuffled bytes that a rewrite puts in one file; the files themselves come out smaller.
FILE_BYTES = "256m"
ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Nothing waits for Hadoop's marker of a finished write, and small writes take a fifth longer with it.
NO_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

LAYERS = ("bronze", "silver", "gold")

# Stored tables: name -> (layer, schema, partition columns)
TABLES = {
    "messages": ("bronze", S.LANDED_SCHEMA, ["year_month", "part"]),
    "quotes": ("silver", S.PARSED_SCHEMA, ["part"]),
    "close_versions": ("silver", S.VERSION_SCHEMA, ["part"]),
    "close_snapshots": ("silver", S.SNAPSHOT_SCHEMA, ["slot"]),
    "enriched_quotes": ("silver", S.ENRICHED_SCHEMA, ["part"]),
}
# Tables of optional stages, created when a stage is first used.
OPTIONAL_TABLES = {
    "quarantine": ("silver", S.QUARANTINE_SCHEMA, ["part"]),
    "close_revisions": ("silver", S.REVISION_SCHEMA, ["trade_year", "part"]),
    "price_alerts": ("gold", S.ALERT_SCHEMA, ["part"]),
}
ALL_TABLES = TABLES | OPTIONAL_TABLES

# One row per generation after the first, in the order they were started.
GENERATION_SCHEMA = StructType([
    StructField("number", LongType()), StructField("generation", StringType()),
    StructField("landing", StringType()), StructField("table_format", StringType()),
    StructField("first_batch", LongType())])
# One row per folder that a reset or rewrite left behind; ``rows`` is NULL for checkpoints.
RETIRED_SCHEMA = StructType([
    StructField("generation", LongType()), StructField("kind", StringType()),
    StructField("name", StringType()), StructField("path", StringType()),
    StructField("rows", LongType())])


@dataclass(frozen=True)
class PipelineConfig:
    """Locations of one environment (dev, prod, ...) below a shared ``root``.

    ``table_format`` is the format of a new environment's tables.  The other fields follow the
    register of generations below ``root`` (see ``current_generation``): ``generation`` names the
    tables and the checkpoints of the streams between them, ``landing`` the position in the topic,
    and ``first_batch`` the number that those streams count their batches from.
    """

    root: str
    env: str = "dev"
    generation: str = "g0"
    landing: str = "l0"
    topic: str = "index-quotes"
    table_format: str = "parquet"
    first_batch: int = 0

    @property
    def home(self) -> str:
        return os.path.join(self.root, self.env)

    @property
    def base(self) -> str:
        return os.path.join(self.home, self.generation)

    def table_path(self, name: str) -> str:
        return os.path.join(self.base, "tables", name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.base, "checkpoints", name)

    def landing_path(self, name: str) -> str:
        return os.path.join(self.home, "landing", self.landing, name)

    def schema_name(self, layer: str) -> str:
        return f"{self.env}_{layer}"

    def qualified(self, name: str) -> str:
        layer = ALL_TABLES[name][0] if name in ALL_TABLES else VIEWS[name][0]
        return f"{self.schema_name(layer)}.{name}"


def read_stored(spark: SparkSession, cfg: PipelineConfig, name: str) -> DataFrame:
    """A stored table read by path with its fixed schema."""
    return spark.read.schema(ALL_TABLES[name][1]).format(cfg.table_format).load(cfg.table_path(name))


def read_part(spark: SparkSession, cfg: PipelineConfig, name: str, number: int) -> DataFrame | None:
    """The rows that one batch wrote to a table partitioned by batch alone, None if it wrote none.
    Only its folder is listed, so this takes no longer as the table grows."""
    path, schema = cfg.table_path(name), ALL_TABLES[name][1]
    try:
        return (spark.read.schema(schema).format(cfg.table_format).option("basePath", path)
                .load(os.path.join(path, f"part={number}")))
    except AnalysisException:  # there is no such folder
        return None


def read_stored_stream(spark: SparkSession, cfg: PipelineConfig, name: str) -> DataFrame:
    """A stored table as a stream of newly written rows."""
    return (spark.readStream.schema(ALL_TABLES[name][1]).format(cfg.table_format)
            .load(cfg.table_path(name)))


def write_part(df: DataFrame, cfg: PipelineConfig, name: str) -> None:
    """Write rows to the partitions they name, replacing what those held.

    Every batch has partitions of its own, so a batch written twice adds nothing.
    """
    _, schema, partitions = ALL_TABLES[name]
    (df.select(*schema.fieldNames()).write.mode("overwrite").format(cfg.table_format)
     .options(partitionOverwriteMode="dynamic", **NO_MARKER).partitionBy(*partitions).save(cfg.table_path(name)))


def _register(spark: SparkSession, cfg: PipelineConfig, name: str, schema: StructType) -> DataFrame:
    path = os.path.join(cfg.home, name)
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _append(spark: SparkSession, cfg: PipelineConfig, name: str, schema: StructType, rows: list) -> None:
    (spark.createDataFrame(rows, schema).coalesce(1).write.mode("append")
     .parquet(os.path.join(cfg.home, name)))


def current_generation(spark: SparkSession, cfg: PipelineConfig) -> PipelineConfig:
    """The configuration of the last reset or rewrite, unchanged if there was none."""
    last = (_register(spark, cfg, "generations", GENERATION_SCHEMA).orderBy(F.desc("number")).first())
    if last is None:
        return cfg
    return replace(cfg, generation=last["generation"], landing=last["landing"],
                   table_format=last["table_format"], first_batch=last["first_batch"])


def ensure_layers(spark: SparkSession, cfg: PipelineConfig) -> None:
    """Create the environment's three schemas if they do not exist."""
    for layer in LAYERS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {cfg.schema_name(layer)}")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, cfg: PipelineConfig, name: str) -> None:
    """Create an empty typed table unless it exists, and register it in the catalog."""
    _, schema, partitions = ALL_TABLES[name]
    (spark.createDataFrame([], schema).write.mode("ignore").format(cfg.table_format)
     .partitionBy(*partitions).save(cfg.table_path(name)))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {cfg.qualified(name)} ({_ddl(schema)}) "
              f"USING {cfg.table_format} PARTITIONED BY ({', '.join(partitions)}) "
              f"LOCATION '{cfg.table_path(name)}'")


def refresh(spark: SparkSession, cfg: PipelineConfig, name: str, part: int | None = None) -> None:
    """Make the catalog see files written to a table's folder since it last listed it.

    With ``part`` only that partition is registered; otherwise the folder is scanned for new ones.
    """
    partitions = ALL_TABLES[name][2]
    if part is not None and len(partitions) == 1:
        spark.sql(f"ALTER TABLE {cfg.qualified(name)} ADD IF NOT EXISTS "
                  f"PARTITION ({partitions[0]} = {part})")
    else:
        spark.sql(f"MSCK REPAIR TABLE {cfg.qualified(name)}")
    spark.catalog.refreshTable(cfg.qualified(name))


# Catalog views: name -> (layer, SQL over the catalog tables of the environment)
def _history_sql(cfg: PipelineConfig) -> str:
    return f"""
SELECT symbol, trade_date, close, adj_close, valid_to IS NULL AS is_current, valid_from, valid_to
FROM (SELECT *, CASE WHEN symbol IS NOT NULL
                     THEN lead(valid_from) OVER (PARTITION BY symbol ORDER BY batch_id)
                END AS valid_to
      FROM {cfg.qualified('close_versions')})"""


def _current_sql(cfg: PipelineConfig) -> str:
    snapshots = cfg.qualified("close_snapshots")
    return f"""
SELECT symbol, close, adj_close FROM {snapshots}
WHERE batch_id = (SELECT max(batch_id) FROM {snapshots})"""


def _gold_sql(cfg: PipelineConfig) -> str:
    from quotelake.functions.prices import NUMBER_PATTERN

    def number(c: str) -> str:
        return f"CASE WHEN trim({c}) RLIKE '{NUMBER_PATTERN}' THEN try_cast(trim({c}) AS DOUBLE) END"
    return f"""
SELECT symbol, trade_date, close, adj_close, latest_close, latest_adj_close,
       {number('latest_close')} - {number('close')} AS close_diff
FROM {cfg.qualified('enriched_quotes')}"""


def _traced_gold_sql(cfg: PipelineConfig) -> str:
    return _gold_sql(cfg).replace("SELECT symbol", "SELECT partition, offset, symbol", 1)


VIEWS = {
    "close_history": ("silver", _history_sql),
    "current_close": ("silver", _current_sql),
    "close_diff": ("gold", _gold_sql),
    "traced_close_diff": ("gold", _traced_gold_sql),
}


def publish_view(spark: SparkSession, cfg: PipelineConfig, name: str) -> None:
    """Store (or replace) a view; it is evaluated whenever it is read."""
    sql = VIEWS[name][1](cfg)
    spark.sql(f"CREATE OR REPLACE VIEW {cfg.qualified(name)} AS {sql}")


def setup(spark: SparkSession, cfg: PipelineConfig) -> None:
    """Schemas, tables and views of an environment; safe to run again."""
    ensure_layers(spark, cfg)
    for name in TABLES:
        ensure_table(spark, cfg, name)
    for name in VIEWS:
        publish_view(spark, cfg, name)


def is_stored(spark: SparkSession, cfg: PipelineConfig, name: str) -> bool:
    """Whether the environment has this table."""
    try:
        read_stored(spark, cfg, name)
    except AnalysisException:  # there is no such folder
        return False
    return True


def tables_in_use(spark: SparkSession, cfg: PipelineConfig) -> list[str]:
    """The five tables, and those of the optional stages that the environment has used."""
    return [*TABLES, *(name for name in OPTIONAL_TABLES if is_stored(spark, cfg, name))]


def read_current_close(spark: SparkSession, cfg: PipelineConfig, before: int | None = None,
                       columns: list[str] = S.SNAPSHOT_COLUMNS) -> DataFrame:
    """The newest snapshot (of those written before a batch), empty if there is none."""
    snapshots = read_stored(spark, cfg, "close_snapshots")
    if before is not None:
        snapshots = snapshots.where(F.col("batch_id") < before)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == F.lit(newest).cast("long")).select(*columns)


def _retire(spark: SparkSession, cfg: PipelineConfig, with_landing: bool) -> int:
    """Note the folders of the current generation as no longer used; returns its number."""
    last = _register(spark, cfg, "generations", GENERATION_SCHEMA).agg(F.max("number")).first()[0]
    number = last or 1
    rows = []
    for name in tables_in_use(spark, cfg):
        held = (read_current_close(spark, cfg) if name == "close_snapshots"
                else read_stored(spark, cfg, name)).count()
        rows.append((number, "table", name, cfg.table_path(name), held))
    rows.append((number, "checkpoints", "streams", cfg.checkpoint("").rstrip("/"), None))
    if with_landing:
        rows.append((number, "checkpoints", "topic", cfg.landing_path("").rstrip("/"), None))
    _append(spark, cfg, "retired", RETIRED_SCHEMA, rows)
    return number


def _switch(spark: SparkSession, old: PipelineConfig, new: PipelineConfig, number: int) -> None:
    """Record a new generation and let the catalog's tables and views follow it."""
    _append(spark, new, "generations", GENERATION_SCHEMA,
            [(number, new.generation, new.landing, new.table_format, new.first_batch)])
    for name in ALL_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {old.qualified(name)}")
    setup(spark, new)
    for name in tables_in_use(spark, new):
        ensure_table(spark, new, name)


def _new_name(kind: str) -> str:
    return f"{kind}{uuid.uuid4().hex[:10]}"


def reset(spark: SparkSession, cfg: PipelineConfig) -> PipelineConfig:
    """Drop all tables and start from empty tables and fresh checkpoints.

    The next run reprocesses the whole backlog of the topic, which is not touched.  Folders of
    the old generation are left for the operator to archive or remove.  Returns the configuration
    to use from now on, which later processes find through ``current_generation``.
    """
    cfg = current_generation(spark, cfg)
    number = _retire(spark, cfg, with_landing=True) + 1
    fresh = replace(cfg, generation=_new_name("g"), landing=_new_name("l"), first_batch=0)
    _switch(spark, cfg, fresh, number)
    return fresh


def rewrite(spark: SparkSession, cfg: PipelineConfig, skip_stored: Callable[[PipelineConfig], None],
            table_format: str | None = None) -> PipelineConfig:
    """Copy all tables to a new generation, in few large files and, if given, another format.

    Rows, column types and the month partitions stay.  The position in the topic stays, too, and
    ``skip_stored`` moves the streams between the tables past the copied rows, so the next run
    takes new messages only.  A rewrite that stops halfway has changed nothing.
    """
    cfg = current_generation(spark, cfg)
    last = read_stored(spark, cfg, "close_versions").agg(F.max("batch_id")).first()[0]
    new = replace(cfg, generation=_new_name("g"), table_format=table_format or cfg.table_format,
                  first_batch=max(last or 0, cfg.first_batch))
    names = tables_in_use(spark, cfg)
    usual_size = spark.conf.get(ADVISORY_SIZE)
    spark.conf.set(ADVISORY_SIZE, FILE_BYTES)
    try:
        for name in names:
            partitions, rows = ALL_TABLES[name][2], read_stored(spark, cfg, name)
            if "part" in partitions:
                rows = rows.withColumn("part", F.lit(-1).cast("long"))
            # Small files are merged and large ones cut by their size.
            write_part(rows.hint("rebalance", *partitions), new, name)
    finally:
        spark.conf.set(ADVISORY_SIZE, usual_size)
    skip_stored(new)
    number = _retire(spark, cfg, with_landing=False) + 1
    _switch(spark, cfg, new, number)
    for name in names:
        refresh(spark, new, name)
    return new


def stored_files(spark: SparkSession, cfg: PipelineConfig) -> DataFrame:
    """Rows, data files and their total size per table, and per month of the landing table."""
    found = []
    for name in tables_in_use(spark, cfg):
        month = F.col("year_month") if name == "messages" else F.lit(None).cast("string")
        files = read_stored(spark, cfg, name).groupBy(
            month.alias("year_month"), F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("size")).agg(F.count(F.lit(1)).alias("rows"))
        found.append(files.groupBy("year_month").agg(
            F.sum("rows").alias("rows"), F.count("path").alias("data_files"), F.sum("size").alias("data_bytes"))
            .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, found)


def retired_folders(spark: SparkSession, cfg: PipelineConfig) -> DataFrame:
    """Folders that no run uses any more: generation, kind, name, path, rows.

    Generations count from 1.  ``rows`` is what a table held when it was left behind.
    """
    return _register(spark, cfg, "retired", RETIRED_SCHEMA)
