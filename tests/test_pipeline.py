"""The daily refresh end to end on a hand-worked two-run feed.

The quotes below are made up for the test; they exercise an older row in a
batch, duplicates of one symbol and date, a late trade date, an unchanged
redelivery, a non-numeric price and NULL symbols.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quotelake.schemas import MESSAGE_SCHEMA
from quotelake.sources.tables import PipelineConfig
from quotelake.sources.topic import read_message_folder
from quotelake.streaming.pipeline import DailyRefresh
from quotelake.streaming.producer import publish_csv_folder

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 2, 1, tzinfo=UTC)
T1 = dt.datetime(2024, 2, 2, tzinfo=UTC)
FEED = [  # (run, seq, symbol, trade_date, close)
    (0, 1, "AAA", "2024-01-02", "10.0"), (0, 2, "AAA", "2024-01-03", "11.0"),
    (0, 3, "AAA", "2024-01-03", "12.0"), (0, 4, "BBB", "2024-01-05", "50.0"),
    (0, 5, "CCC", "2024-01-02", "7.0"), (0, 6, None, "2024-01-02", "1.0"),
    (1, 7, "AAA", "2024-01-04", "15.0"), (1, 8, "BBB", "2024-01-01", "40.0"),
    (1, 9, "CCC", "2024-01-02", "7.0"), (1, 10, "DDD", "2024-01-04", "null"),
    (1, 11, None, "2024-01-03", "2.0"),
]
D = dt.date.fromisoformat
HISTORY = {
    ("AAA", D("2024-01-03"), "12.0", False, T0, T1), ("AAA", D("2024-01-04"), "15.0", True, T1, None),
    ("BBB", D("2024-01-05"), "50.0", False, T0, T1), ("BBB", D("2024-01-01"), "40.0", True, T1, None),
    ("CCC", D("2024-01-02"), "7.0", False, T0, T1), ("CCC", D("2024-01-02"), "7.0", True, T1, None),
    ("DDD", D("2024-01-04"), "null", True, T1, None), (None, D("2024-01-02"), "1.0", True, T0, None),
    (None, D("2024-01-03"), "2.0", True, T1, None),
}
GOLD = sorted([
    ("AAA", D("2024-01-02"), "10.0", "12.0", 2.0), ("AAA", D("2024-01-03"), "11.0", "12.0", 1.0),
    ("AAA", D("2024-01-03"), "12.0", "12.0", 0.0), ("BBB", D("2024-01-05"), "50.0", "50.0", 0.0),
    ("CCC", D("2024-01-02"), "7.0", "7.0", 0.0), ("AAA", D("2024-01-04"), "15.0", "15.0", 0.0),
    ("BBB", D("2024-01-01"), "40.0", "40.0", 0.0), ("CCC", D("2024-01-02"), "7.0", "7.0", 0.0),
    ("DDD", D("2024-01-04"), "null", "null", None)], key=repr)


def _deliver(spark, folder: str, run: int, later: int = 0) -> None:
    """Messages of one run; ``later`` moves their offsets and minutes, as when sent again."""
    rows = []
    for r, seq, symbol, date, close in FEED:
        if r != run:
            continue
        seq += later
        body = {"Index": symbol, "Date": date, "Close": close, "Adj Close": close}
        value = json.dumps({k: v for k, v in body.items() if v is not None}).encode()
        stamp = dt.datetime(2024, 1, 31, tzinfo=UTC) + dt.timedelta(days=run, minutes=seq)
        rows.append((None, value, "quotes", 0, seq, stamp, 0))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def _utc(v):
    return v.astimezone(UTC) if isinstance(v, dt.datetime) else v


def _history(job):
    return {tuple(_utc(v) for v in (r.symbol, r.trade_date, r.close, r.is_current,
                                     r.valid_from, r.valid_to)) for r in job.history().collect()}


def _gold(job):
    return sorted([(r.symbol, r.trade_date, r.close, r.latest_close, r.close_diff)
                   for r in job.gold().collect()], key=repr)


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="pipeline-test-")
    return os.path.join(root, "topic"), os.path.join(root, "env")


def _job(spark, topic, env_root, env):
    return DailyRefresh(spark, PipelineConfig(root=env_root, env=env),
                        lambda s: read_message_folder(s, topic))


def test_two_runs_give_the_worked_history_and_gold(spark, folders):
    topic, env_root = folders
    job = _job(spark, topic, env_root, "worked")
    _deliver(spark, topic, 0)
    job.run(T0)
    _deliver(spark, topic, 1)
    job.run(T1)
    assert _history(job) == HISTORY
    assert _gold(job) == GOLD
    snapshot = {tuple(r) for r in job.table("current_close").collect()}
    assert ("AAA", "15.0", "15.0") in snapshot and len(snapshot) == 6

    # An idle run changes nothing.
    job.run(T1 + dt.timedelta(hours=1))
    assert _history(job) == HISTORY and _gold(job) == GOLD

    # A history batch retried after its write, before its commit, adds nothing.
    commits = glob.glob(os.path.join(job.cfg.checkpoint("history"), "commits", "[0-9]*"))
    last = max(commits, key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    job.update_history(T1 + dt.timedelta(hours=5))  # it keeps its first instant
    assert _history(job) == HISTORY


def test_restart_resumes_and_reset_replays_as_one_batch(spark, folders):
    topic, env_root = folders
    job = _job(spark, topic, env_root, "restarted")
    _deliver(spark, topic, 0)
    job.run(T0)
    job = DailyRefresh(spark, job.cfg, job.source)
    _deliver(spark, topic, 1)
    job.run(T1)
    assert _history(job) == HISTORY and _gold(job) == GOLD

    at = dt.datetime(2024, 3, 1, tzinfo=UTC)
    job.reset()
    job = _job(spark, topic, env_root, "restarted")  # as a later process would
    assert job.history().count() == 0
    job.run(at)
    replayed = _history(job)
    assert {(s, c) for s, _, c, *_ in replayed} == {
        ("AAA", "15.0"), ("BBB", "50.0"), ("CCC", "7.0"), ("DDD", "null"), (None, "2.0")}
    assert all(cur and start == at and end is None for _, _, _, cur, start, end in replayed)


def test_checkpoints_on_a_local_disk_are_written_as_plain_files(spark, folders):
    setting = "spark.sql.streaming.checkpointFileManagerClass"
    spark.conf.unset(setting)
    _job(spark, *folders, "plain")
    assert spark.conf.get(setting).endswith(".FileSystemBasedCheckpointFileManager")


def test_a_run_is_marked_finished_without_a_spark_job(spark, folders):
    topic, env_root = folders
    job = _job(spark, topic, env_root, "marked")
    for run in range(2):
        job.log.landed(T0)
        assert not _job(spark, topic, env_root, "marked").log.finished
        spark.sparkContext.setJobGroup("finish", "")
        job.log.finish()
        spark.sparkContext.setJobGroup("other", "")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("finish")
        assert _job(spark, topic, env_root, "marked").log.finished
    job.log.landed(T1)  # in the slot of the first run
    log = _job(spark, topic, env_root, "marked").log
    assert (log.number, log.at, log.finished) == (3, T1, False)


def test_quotes_of_an_interrupted_run_get_its_close(spark, folders):
    topic, env_root = folders
    job = _job(spark, topic, env_root, "interrupted")
    _deliver(spark, topic, 0)
    job.land()
    job.parse()
    job.update_history(T0)
    _deliver(spark, topic, 1)
    job = _job(spark, topic, env_root, "interrupted")
    job.run(T1)
    assert _history(job) == HISTORY and _gold(job) == GOLD


def test_resent_quotes_stay_out_of_every_table(spark, folders):
    topic, env_root = folders
    job = DailyRefresh(spark, PipelineConfig(root=env_root, env="resent"),
                       lambda s: read_message_folder(s, topic), resend_window=dt.timedelta(hours=72))
    os.makedirs(topic)
    job.run(T0)  # nothing has arrived yet
    _deliver(spark, topic, 0)
    job.run(T0)
    history, gold = _history(job), _gold(job)
    assert len(history) == 4 and len(gold) == 5
    _deliver(spark, topic, 0, later=100)
    job.run(T1)
    assert _history(job) == history and _gold(job) == gold
    assert job.table("messages").count() == 6


def test_a_failed_stage_leaves_no_query_running(spark, folders, monkeypatch):
    topic, env_root = folders
    job = _job(spark, topic, env_root, "failed")
    _deliver(spark, topic, 0)

    def fail():
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(job, "parse", fail)
    with pytest.raises(RuntimeError, match="made up"):
        job.run(T0)
    assert not [q for q in spark.streams.active if q.name.startswith("failed-")]
    monkeypatch.undo()
    _deliver(spark, topic, 1)
    job.run(T1)
    assert _history(job) == HISTORY and _gold(job) == GOLD


def test_published_files_decide_by_line_order(spark, folders):
    topic, env_root = folders
    drop = os.path.join(os.path.dirname(topic), "drop")
    os.makedirs(drop)
    # Two closes of one day, made up for the test; the later line holds the lower one.
    with open(os.path.join(drop, "a b+c.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("A,B,C,D,E,F,G,H\r\nAAA,2024-01-02,1,1,1,4,4,4\r\nAAA,2024-01-02,1,1,1,3,3,3\r\n")
    publish_csv_folder(spark, drop, os.path.join(env_root, "producer"),
                       message_folder=topic).awaitTermination()
    headers = {bytes(h.value) for r in spark.read.parquet(topic).collect() for h in r.headers}
    assert headers == {b"a b+c.csv", b"2", b"3"}
    job = _job(spark, topic, env_root, "published")
    job.run(T0)
    assert [r.close for r in job.history().collect()] == ["3"]
    assert {r.volume for r in job.table("quotes").collect()} == {"4", "3"}
    assert job.table("messages").where("partition IS NULL OR year_month IS NULL").isEmpty()


def test_month_reparse_reads_one_partition(spark, folders):
    topic, env_root = folders
    job = _job(spark, topic, env_root, "monthly")
    _deliver(spark, topic, 0)
    _deliver(spark, topic, 1)
    job.land()
    from quotelake.streaming.stages import reparse_month
    january = reparse_month(spark, job.cfg, "2024-01")
    plan = january._sc._jvm.PythonSQLUtils.explainString(
        january._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(year_month" in plan and "2024-01" in plan
    assert {r.offset for r in january.collect()} == set(range(1, 7))
    assert {r.offset for r in reparse_month(spark, job.cfg, "2024-02").collect()} == set(range(7, 12))


def test_a_large_delivery_in_one_file_lands_in_several(spark, tmp_path):
    topic = str(tmp_path / "topic")
    # Made-up bodies that do not compress, so that the batch is worth several tasks.
    values = F.concat_ws("", *(F.sha2(F.concat("id", F.lit(f"/{i}")), 512) for i in range(8))).cast("binary")
    (spark.range(20_000).coalesce(1).select(
        F.lit(None).cast("binary").alias("key"), values.alias("value"), F.lit("quotes").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(T0).alias("timestamp"),
        F.lit(0).alias("timestampType")).write.parquet(topic))
    job = DailyRefresh(spark, PipelineConfig(root=str(tmp_path), env="large"),
                       lambda s: read_message_folder(s, topic))
    job.land(T0)
    landed = job.table("messages")
    assert landed.count() == 20_000
    assert len(landed.inputFiles()) > 1


def test_small_run_writes_one_file_of_versions(spark, folders):
    topic, env_root = folders
    job = _job(spark, topic, env_root, "fewfiles")
    _deliver(spark, topic, 0)
    job.run(T0)
    written = job.table("close_versions").select("symbol", "_metadata.file_path").collect()
    assert len(written) > 1 and len({row["file_path"] for row in written}) == 1
