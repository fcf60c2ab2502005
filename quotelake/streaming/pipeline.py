"""Orchestration of the daily refresh: one call per scheduled run."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from quotelake.functions.timeutil import from_micros, to_micros
from quotelake.schemas import PART
from quotelake.sources import tables as T
from quotelake.streaming import stages

UTC = dt.timezone.utc
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
RUN_SCHEMA = StructType([StructField("number", LongType()), StructField("at_us", LongType()),
                         StructField("finished", BooleanType())])


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path."""
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())


class RunLog:
    """The last run that landed messages: its instant, and whether all its stages were finished.

    Two slots take turns, so a process that dies while it writes one leaves the other.  An empty file
    beside a slot's row, which its next run removes with the row, marks the run as finished.
    """

    def __init__(self, spark: SparkSession, cfg: T.PipelineConfig):
        self.spark, self.folder = spark, os.path.join(cfg.base, "runs")
        for slot in range(2):
            spark.createDataFrame([], RUN_SCHEMA).write.mode("ignore").parquet(self._slot(slot))
        rows = spark.read.schema(RUN_SCHEMA).parquet(self._slot(0), self._slot(1))
        last = rows.orderBy(F.desc("number")).first()
        self.number, self.at, self.finished = (
            (last["number"], from_micros(last["at_us"]), last["finished"]) if last else (0, None, True))
        self.finished = self.finished or file_system(spark, self.folder).exists(self._mark())

    def _slot(self, number: int) -> str:
        return os.path.join(self.folder, f"slot{number % 2}")

    def _mark(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self._slot(self.number), "_finished"))

    def landed(self, at: dt.datetime) -> None:
        self.number, self.at, self.finished = self.number + 1, at, False
        row = self.spark.range(1).select(
            F.lit(self.number).cast("long").alias("number"), F.lit(to_micros(self.at)).cast("long").alias("at_us"),
            F.lit(self.finished).alias("finished"))
        row.coalesce(1).write.mode("overwrite").options(**T.NO_MARKER).parquet(self._slot(self.number))

    def finish(self) -> None:
        file_system(self.spark, self.folder).create(self._mark(), True).close()
        self.finished = True


class DailyRefresh:
    """The refresh of one environment, from topic messages to the gold view.

    ``source`` builds the topic stream (Kafka or a message folder).  Each
    ``run`` lands new messages, then parses them and updates history and snapshot
    side by side (two consumers of the landing table with their own
    checkpoints), and then enriches the new quotes from the snapshot.  A run with no new
    input leaves every table as it was.
    Gold is a stored view over the enriched table and needs no step.
    With ``resend_window``, payloads sent again within that time never land.
    With ``clean``, unusable messages go to a quarantine table, and spellings of one symbol count
    as one.  Choose both for an environment's first run; changing them later takes a reset.
    With ``revisions``, every trading day's close is kept with its later corrections; with
    ``alert_percent``, quotes that jump by more from the close known before their run are listed.

    Every stage resumes from its checkpoint, so a new instance over the same
    configuration continues where a stopped one left off, in the tables of
    the last reset or rewrite.  What a stopped run had landed is finished first, as a batch of
    its own with that run's instant.
    """

    def __init__(self, spark: SparkSession, cfg: T.PipelineConfig,
                 source: Callable[[SparkSession], DataFrame],
                 resend_window: dt.timedelta | None = None, clean: bool = False,
                 revisions: bool = False, alert_percent: float | None = None):
        self.spark = spark
        self.source = source
        # Every stream lists its table's folders, one a batch: a task a core, not a task a folder.
        spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)
        # Cached rows of a batch would otherwise keep a task and a file for every shuffle partition.
        spark.conf.set(CACHED_PARTITIONS, True)
        # On a local or mounted disk Spark's usual way to write a checkpoint file starts several shell
        # commands, which takes longer than the rest of a stream's bookkeeping.
        local = file_system(spark, cfg.root).getUri().getScheme() == "file"
        if local and spark.conf.get(CHECKPOINT_FILES, None) is None:
            spark.conf.set(CHECKPOINT_FILES, PLAIN_FILES)
        self.resend_window = resend_window
        self._follow(T.current_generation(spark, cfg))
        # An environment keeps the optional tables that it has, whoever runs it.
        self.clean = clean or T.is_stored(spark, self.cfg, "quarantine")
        self.revisions = revisions or T.is_stored(spark, self.cfg, "close_revisions")
        self.alert_percent = alert_percent
        T.setup(spark, self.cfg)

    def _follow(self, cfg: T.PipelineConfig) -> None:
        self.cfg = cfg
        self.log = RunLog(self.spark, cfg)

    def land(self, at: dt.datetime | None = None) -> None:
        """Land what the topic holds now, as the messages of the run at ``at``."""
        stages.land_messages(self.source(self.spark), self.cfg, self.resend_window).awaitTermination()
        with ThreadPoolExecutor(max_workers=1) as pool:
            seen = pool.submit(T.refresh, self.spark, self.cfg, "messages")
            self.log.landed(at or dt.datetime.now(UTC))
        seen.result()

    def parse(self) -> None:
        parse = stages.parse_usable if self.clean else stages.parse_landed
        parse(self.spark, self.cfg).awaitTermination()

    def update_history(self, at: dt.datetime | None = None) -> None:
        """Update history and snapshot, with the clock at ``at`` or else the run's instant."""
        stages.track_history(self.spark, self.cfg, lambda: at or self.log.at, self.consumers()["history"],
                             self.alert_percent).awaitTermination()

    def revise(self) -> None:
        stages.track_revisions(self.spark, self.cfg, lambda: self.log.at).awaitTermination()

    def consumers(self) -> dict[str, str]:
        """The streams between the stored tables: checkpoint name and table read."""
        found = stages.CLEAN_CONSUMERS if self.clean else stages.CONSUMERS
        return found | ({"revisions": "messages"} if self.revisions else {})

    def enrich(self) -> None:
        stages.enrich_quotes(self.spark, self.cfg).awaitTermination()

    def process(self) -> None:
        """Take landed messages through parsing, history and enrichment."""
        # Consumers of the landing table are independent and drain side by side.
        # Leaving the block waits for all, so none is left running if another fails.
        if self.clean:
            self.parse()
        with ThreadPoolExecutor(max_workers=3) as pool:
            consumers = [pool.submit(stage) for stage, wanted in (
                (self.parse, not self.clean), (self.update_history, True), (self.revise, self.revisions))
                if wanted]
        for consumer in consumers:
            consumer.result()
        self.enrich()
        self.log.finish()

    def finish_stopped_run(self) -> None:
        if not self.log.finished:
            self.process()

    def run(self, at: dt.datetime | None = None) -> None:
        """One scheduled run with clock ``at`` (the wall clock when omitted)."""
        self.finish_stopped_run()
        self.land(at)
        self.process()

    def reset(self) -> None:
        """Empty the five tables and start over with fresh checkpoints."""
        self._follow(T.reset(self.spark, self.cfg))

    def rewrite(self, table_format: str | None = None) -> None:
        """Move all rows to new tables, in few large files and, if given, another table format."""
        self.finish_stopped_run()
        self._follow(T.rewrite(self.spark, self.cfg, lambda cfg: stages.skip_stored(
            self.spark, cfg, self.consumers()), table_format))

    # Reading results
    def table(self, name: str) -> DataFrame:
        """A stored table, or the current closes, without the columns that organise its storage."""
        if name == "current_close":
            return T.read_current_close(self.spark, self.cfg)
        return T.read_stored(self.spark, self.cfg, name).drop(PART.name)

    def history(self) -> DataFrame:
        return stages.history(self.spark, self.cfg)

    def gold(self) -> DataFrame:
        return self.spark.table(self.cfg.qualified("close_diff"))
