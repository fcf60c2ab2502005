"""One function per stage of the daily refresh.

Each stage drains the input available now and stops (``availableNow``), resuming from its own
checkpoint on the next run, so a run with no new input writes nothing.  Every batch has a part of
its own in the tables it writes and replaces that part if it is processed again, so a stage that
stopped between writing and recording its progress leaves no trace.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.timeutil import from_micros, ts_lit
from quotelake.operators.common import pick_latest
from quotelake.operators.enrich import enrich
from quotelake.operators.messages import (canonical_quotes, decode_envelope, parse_quotes,
                                          quarantine_reasons)
from quotelake.operators.revisions import changed_closes, price_jumps
from quotelake.operators.scd2 import chain
from quotelake.sources.tables import (PipelineConfig, ensure_table, read_current_close, read_part,
                                      read_stored, read_stored_stream, refresh, write_part)
from quotelake.streaming.resend import without_resends

SNAPSHOT_ROW = ["symbol", "trade_date", "close", "adj_close"]
# Among one batch's rows of a symbol the newest trade date wins (NULL last), then
# the latest delivery.
WINNER_ORDER = ["trade_date", "timestamp", "partition", "offset"]

Clock = Callable[[], dt.datetime]
# Streams between the stored tables, each with a checkpoint of its name: the table it reads.
CONSUMERS = {"quotes": "messages", "history": "messages", "enriched": "quotes"}
# With unusable messages in quarantine, the history follows the usable ones.
CLEAN_CONSUMERS = CONSUMERS | {"history": "quotes"}


def part(number: int) -> F.Column:
    return F.lit(number).cast("long").alias("part")


def _drain(stream: DataFrame, checkpoint: str, name: str,
           handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .queryName(name).trigger(availableNow=True).start())


def together(*steps: Callable[[], object]) -> list:
    """Results of steps that do not need each other, run side by side: a small batch leaves most cores
    idle.  All have ended when this returns or raises."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        running = [pool.submit(step) for step in steps]
    return [step.result() for step in running]


def consume(spark: SparkSession, cfg: PipelineConfig, name: str, source: str,
            handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Hand the rows that were written to a stored table since the last call to ``handle``, with
    the number of their batch.  ``name`` is the consumer's checkpoint."""
    return _drain(read_stored_stream(spark, cfg, source), cfg.checkpoint(name), f"{cfg.env}-{name}",
                  lambda batch, batch_id: handle(batch, cfg.first_batch + batch_id))


def skip_stored(spark: SparkSession, cfg: PipelineConfig, consumers: dict[str, str]) -> None:
    """Let every consumer take the rows stored so far as seen, without reading them."""
    for name, source in consumers.items():
        consume(spark, cfg, name, source, lambda batch, number: None).awaitTermination()


def land_messages(messages: DataFrame, cfg: PipelineConfig,
                  resend_window: dt.timedelta | None = None) -> StreamingQuery:
    """Append topic messages, unchanged, to the raw table partitioned by UTC month.

    With ``resend_window``, payloads sent again within that time are left out.
    A large batch is written as a file a core even if the topic gives it in one piece, since the
    streams that read it, and parse every message, start a task a file.
    """
    def store(kept: DataFrame, batch_id: int) -> None:
        write_part(decode_envelope(kept).select("*", part(batch_id)).hint("rebalance"), cfg, "messages")

    def land(batch: DataFrame, batch_id: int) -> None:
        if resend_window is None:
            store(batch, batch_id)
            return
        batch = batch.persist()
        try:
            kept = without_resends(batch, batch_id, cfg, resend_window // dt.timedelta(microseconds=1))
            store(kept, batch_id)
        finally:
            batch.unpersist()

    return _drain(messages, cfg.landing_path("checkpoint"), f"{cfg.env}-bronze", land)


def reparse_month(spark: SparkSession, cfg: PipelineConfig, month: str) -> DataFrame:
    """Quote rows of the messages landed in one ``yyyy-MM`` month of message time.

    The month is the landing table's partition column, so only that
    partition's files are read.
    """
    landed = read_stored(spark, cfg, "messages").where(F.col("year_month") == month)
    return parse_quotes(landed, "partition", "offset")


def parse_landed(spark: SparkSession, cfg: PipelineConfig) -> StreamingQuery:
    """Parse newly landed payloads into quote rows, row for row, appending them."""
    def parse(batch: DataFrame, number: int) -> None:
        quotes = parse_quotes(batch, "partition", "offset", "timestamp")
        write_part(quotes.select("*", part(number)), cfg, "quotes")
        refresh(spark, cfg, "quotes", number)

    return consume(spark, cfg, "quotes", "messages", parse)


def parse_usable(spark: SparkSession, cfg: PipelineConfig) -> StreamingQuery:
    """Parse newly landed payloads; usable quotes go to the parsed table under their canonical
    symbol, all other messages to the quarantine with their reason."""
    ensure_table(spark, cfg, "quarantine")

    def split(batch: DataFrame, number: int) -> None:
        judged = canonical_quotes(quarantine_reasons(batch)).persist()
        try:
            for name, rows in (("quotes", judged.where("reason IS NULL")),
                               ("quarantine", judged.where("reason IS NOT NULL"))):
                write_part(rows.select("*", part(number)), cfg, name)
                refresh(spark, cfg, name, number)
        finally:
            judged.unpersist()

    return consume(spark, cfg, "quotes", "messages", split)


def batch_versions(batch: DataFrame, batch_id: int, at: dt.datetime) -> DataFrame:
    """One version per symbol group of a batch: its newest row, stamped with the clock."""
    winners = pick_latest(batch, ["symbol"], WINNER_ORDER)
    return winners.select("symbol", "trade_date", "close", "adj_close",
                          ts_lit(at).alias("valid_from"),
                          F.lit(batch_id).cast("long").alias("batch_id"))


def batch_instant(spark: SparkSession, cfg: PipelineConfig, batch_id: int,
                  clock: Clock) -> dt.datetime:
    """The clock's instant, or that of the first attempt if a batch is retried after its write."""
    written = read_part(spark, cfg, "close_versions", batch_id)
    stamped = written and written.select(F.unix_micros("valid_from").alias("micros")).first()
    return from_micros(stamped["micros"]) if stamped else clock()


def next_snapshot(before: DataFrame, versions: DataFrame) -> DataFrame:
    """The snapshot after a batch: its versions replace those of their symbols, and versions without
    a symbol are added."""
    kept = before.join(versions.select("symbol"), "symbol", "left_anti")
    return kept.unionByName(versions.select(*before.columns))


def track_history(spark: SparkSession, cfg: PipelineConfig, clock: Clock, source: str = "messages",
                  alert_percent: float | None = None) -> StreamingQuery:
    """Turn each batch of newly landed messages into versions of the close history, and bring
    the snapshot of current closes up to date.

    The clock is read once per batch, so every version of a batch shares it,
    and a retried batch keeps it.  The snapshot follows from the one before and the batch alone.
    ``source`` is the table of messages, or that of quotes parsed from them.  With
    ``alert_percent``, quotes that jumped by more since the snapshot before are listed.
    """
    if alert_percent is not None:
        ensure_table(spark, cfg, "price_alerts")

    def track(batch: DataFrame, number: int) -> None:
        at, before = together(lambda: batch_instant(spark, cfg, number, clock),
                              lambda: read_current_close(spark, cfg, number, SNAPSHOT_ROW))
        rows = (parse_quotes(batch, *WINNER_ORDER[1:]) if source == "messages" else batch).select(
            *WINNER_ORDER[1:], "symbol", "trade_date", "close", "adj_close")
        versions = batch_versions(rows, number, at).persist()

        def store(name: str, found: DataFrame) -> None:
            write_part(found.select("*", part(number)), cfg, name)
            refresh(spark, cfg, name, number)

        steps = [lambda: store("close_versions", versions),
                 lambda: refresh_current(spark, cfg, number, before, versions)]
        if alert_percent is not None:
            alerts = price_jumps(rows, before.drop("adj_close"), alert_percent).select("*", ts_lit(at).alias("run_at"))
            steps.append(lambda: store("price_alerts", alerts))
        try:
            together(*steps)
        finally:
            versions.unpersist()

    return consume(spark, cfg, "history", source, track)


def track_revisions(spark: SparkSession, cfg: PipelineConfig, clock: Clock) -> StreamingQuery:
    """Add a revision for every trading day of a symbol whose close or adjusted close is new or
    differs from the newest revision.

    Only the years that a batch has quotes of are read, so the cost of a run does not follow
    the age of the table.
    """
    ensure_table(spark, cfg, "close_revisions")

    def revise(batch: DataFrame, number: int) -> None:
        latest = pick_latest(parse_quotes(batch, *WINNER_ORDER[1:]).select(
            *WINNER_ORDER[1:], "symbol", "trade_date", "close", "adj_close")
            .where("symbol IS NOT NULL AND trade_date IS NOT NULL"), ["symbol", "trade_date"], WINNER_ORDER[1:])
        latest = latest.withColumn("trade_year", F.year("trade_date")).persist()
        try:
            years = [r["trade_year"] for r in latest.select("trade_year").distinct().collect()]
            stored = read_stored(spark, cfg, "close_revisions").where(F.col("trade_year").isin(years))
            found = changed_closes(latest, stored.where(F.col("part") < number))
            write_part(found.select("*", ts_lit(clock()).alias("valid_from"),
                                    F.lit(number).cast("long").alias("batch_id"), part(number)),
                       cfg, "close_revisions")
            refresh(spark, cfg, "close_revisions")
        finally:
            latest.unpersist()

    return consume(spark, cfg, "revisions", "messages", revise)


def refresh_current(spark: SparkSession, cfg: PipelineConfig, number: int, before: DataFrame,
                    versions: DataFrame) -> None:
    """Write the snapshot after one batch of the history, from the snapshot before it."""
    # Merged, since every batch would otherwise add its files to those of the snapshot before.
    snapshot = next_snapshot(before, versions).hint("rebalance")
    write_part(snapshot.select("*", F.lit(number).cast("long").alias("batch_id"),
                               F.lit(number % 2).cast("long").alias("slot")), cfg, "close_snapshots")
    refresh(spark, cfg, "close_snapshots", number % 2)


def history(spark: SparkSession, cfg: PipelineConfig) -> DataFrame:
    """The close history: versions chained per symbol in batch order."""
    versions = read_stored(spark, cfg, "close_versions")
    return chain(versions, order="batch_id").select(
        "symbol", "trade_date", "close", "adj_close", "is_current", "valid_from", "valid_to")


def enrich_quotes(spark: SparkSession, cfg: PipelineConfig) -> StreamingQuery:
    """Append newly parsed quotes joined with the snapshot as it is now.

    It runs after that run's snapshot refresh; rows written earlier keep the close of their own run.
    """
    # Found while the stream starts.
    pool = ThreadPoolExecutor(max_workers=1)
    latest = pool.submit(read_current_close, spark, cfg)
    pool.shutdown(wait=False)

    def attach(batch: DataFrame, number: int) -> None:
        enriched = enrich(batch, latest.result(),
                          ["partition", "offset", "symbol", "trade_date", "close", "adj_close"])
        write_part(enriched.select("*", part(number)), cfg, "enriched_quotes")
        refresh(spark, cfg, "enriched_quotes", number)

    return consume(spark, cfg, "enriched", "quotes", attach)
