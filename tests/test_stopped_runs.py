"""Runs that stop at any stage, and tables that move to other folders, leave the same results."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quotelake.sources.tables import TABLES, retired_folders
from tests.test_pipeline import GOLD, HISTORY, T0, T1, _deliver, _gold, _history, _job, folders


def forget_last_batch(checkpoint: str) -> None:
    """Leave a checkpoint as if the process had died before it recorded the last batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


STOPS = {
    "landed": [], "parsed": ["parse"], "history": ["update_history"],
    "both": ["parse", "update_history"], "enriched": ["parse", "update_history", "enrich"],
}


@pytest.mark.parametrize("stop", STOPS)
def test_next_run_finishes_a_stopped_one(spark, folders, stop):
    topic, env_root = folders
    job = _job(spark, topic, env_root, f"stop{stop}")
    _deliver(spark, topic, 0)
    job.land(T0)
    for stage in STOPS[stop]:
        getattr(job, stage)()
    if stop == "enriched":  # written, but not recorded
        forget_last_batch(job.cfg.checkpoint("enriched"))
    if stop == "history":
        forget_last_batch(job.cfg.checkpoint("history"))
    _deliver(spark, topic, 1)
    job = _job(spark, topic, env_root, f"stop{stop}")  # as the next day's process would
    job.run(T1)
    assert _history(job) == HISTORY and _gold(job) == GOLD
    assert job.table("quotes").count() == 11
    snapshot = sorted(job.table("current_close").collect(), key=repr)
    assert [(r.symbol, r.close) for r in snapshot if r.symbol] == [
        ("AAA", "15.0"), ("BBB", "40.0"), ("CCC", "7.0"), ("DDD", "null")]
    assert sorted(r.close for r in snapshot if not r.symbol) == ["1.0", "2.0"]


@pytest.mark.parametrize("table_format", ["orc", None])
def test_tables_move_and_streams_carry_on(spark, folders, table_format):
    topic, env_root = folders
    env = f"moved{table_format}".lower()
    job = _job(spark, topic, env_root, env)
    _deliver(spark, topic, 0)
    job.run(T0)
    old = job.cfg
    before = {name: sorted(map(repr, job.table(name).collect())) for name in TABLES}
    job.rewrite(table_format)
    assert {name: sorted(map(repr, job.table(name).collect())) for name in TABLES} == before
    job = _job(spark, topic, env_root, env)  # a later process with the original settings
    assert job.cfg.table_format == (table_format or "parquet") and job.cfg.base != old.base
    job.run(T0 + dt.timedelta(hours=1))
    assert job.table("quotes").count() == 6 and len(_history(job)) == 4
    _deliver(spark, topic, 1)
    job.run(T1)
    job.rewrite()
    assert _history(job) == HISTORY and _gold(job) == GOLD
    assert spark.table(f"{env}_silver.current_close").count() == 6
    assert spark.table(f"{env}_bronze.messages").where("year_month = '2024-01'").count() == 6
    files = [f for _, _, fs in os.walk(job.cfg.table_path("quotes")) for f in fs if f.startswith("part-")]
    assert len(files) == 1 and files[0].endswith("orc" if table_format else "parquet")


def test_folders_left_behind_are_listed_with_their_rows(spark, folders):
    topic, env_root = folders
    job = _job(spark, topic, env_root, "listed")
    assert retired_folders(spark, job.cfg).count() == 0
    _deliver(spark, topic, 0)
    job.run(T0)
    first = job.cfg
    job.rewrite("orc")
    _deliver(spark, topic, 1)
    job.run(T1)
    job.reset()
    rows = retired_folders(spark, _job(spark, topic, env_root, "listed").cfg).collect()
    held = {(r.generation, r.name): r.rows for r in rows if r.kind == "table"}
    assert held == {
        (1, "messages"): 6, (1, "quotes"): 6, (1, "close_versions"): 4, (1, "close_snapshots"): 4,
        (1, "enriched_quotes"): 5, (2, "messages"): 11, (2, "quotes"): 11, (2, "close_versions"): 9,
        (2, "close_snapshots"): 6, (2, "enriched_quotes"): 9}
    # The position in the topic outlasts a rewrite, but not a reset.
    assert sorted((r.generation, r.name) for r in rows if r.kind == "checkpoints") == [
        (1, "streams"), (2, "streams"), (2, "topic")]
    assert {r.path for r in rows if r.generation == 1} == {
        *(first.table_path(t) for t in TABLES), os.path.join(first.base, "checkpoints")}
    assert all(os.path.isdir(r.path) and not r.path.startswith(job.cfg.base) for r in rows)
