"""Re-send dedupe and the CSV producer on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from quotelake.schemas import MESSAGE_SCHEMA
from quotelake.sources.tables import PipelineConfig
from quotelake.sources.topic import read_message_folder
from quotelake.streaming.pipeline import DailyRefresh
from quotelake.streaming.producer import number_new_lines, publish_csv_folder

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _resends(rows, window=dt.timedelta(hours=72)):
    """Brute force: a message is a re-send if an earlier copy lies within the window."""
    out = set()
    for value, part, off, ts in rows:
        if not value:
            continue
        for v2, p2, o2, t2 in rows:
            if v2 == value and (t2, p2, o2) < (ts, part, off) and t2 >= ts - window:
                out.add((part, off))
    return out


def _message(row):
    value, part, off, ts = row
    return (None, value, "t", part, off, ts, 0)


def _job(spark, root, env):
    topic = os.path.join(root, "topic")
    os.makedirs(topic, exist_ok=True)
    return topic, DailyRefresh(spark, PipelineConfig(root=os.path.join(root, "env"), env=env),
                               lambda s: read_message_folder(s, topic), resend_window=dt.timedelta(hours=72))


def _landed(job):
    return sorted((r.partition, r.offset) for r in job.table("messages").collect())


def test_resend_dedupe_matches_brute_force(spark):
    hours = [0, 1, 60, 120, 300, 300, 301, 10, 80, 400, 71.5, 143.9, 144.1]
    values = [b"a", b"b", b"a", b"a", b"a", b"a", b"", None, b"b", b"b", b"c", b"c", b"c"]
    rows = [(values[i], i % 2, i, BASE + dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    topic, job = _job(spark, tempfile.mkdtemp(prefix="resend-test-"), "resendtest")
    # Deliver in three runs, each holding the messages of its time range.
    for lo, hi in ((0, 100), (100, 350), (350, 1000)):
        part = [_message(r) for r in rows if lo <= (r[3] - BASE).total_seconds() / 3600 < hi]
        spark.createDataFrame(part, MESSAGE_SCHEMA).write.mode("append").parquet(topic)
        job.land()
    expected = sorted({(p, o) for _, p, o, _ in rows} - _resends(rows))
    assert _landed(job) == expected

    # The last batch again, as after a crash between its writes and its commit.
    commits = os.path.join(job.cfg.landing_path("checkpoint"), "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    job.land()
    assert _landed(job) == expected


def test_late_messages_land_unless_an_earlier_copy_is_near(spark):
    # Made-up arrivals, one run each: hours after the start, in the order they arrive.
    topic, job = _job(spark, tempfile.mkdtemp(prefix="late-test-"), "latetest")
    arrivals = [300, 60, 310, 301, 250, 20, 299]
    for i, hour in enumerate(arrivals):
        row = _message((b"a", 0, i, BASE + dt.timedelta(hours=hour)))
        spark.createDataFrame([row], MESSAGE_SCHEMA).write.mode("append").parquet(topic)
        job.land()
    # 310 and 301 follow 300; 299 follows 250; the others come before all that is known near them.
    assert [arrivals[o] for _, o in _landed(job)] == [300, 60, 250, 20]


def test_producer_publishes_each_data_line_once(spark):
    root = tempfile.mkdtemp(prefix="producer-test-")
    drop = os.path.join(root, "drop", "2024-01-02")
    os.makedirs(drop)
    with open(os.path.join(drop, "feed.csv"), "w", encoding="utf-8") as f:
        f.write("Symbol,D,O,H,L,C,AC,V\nAAA,2024-01-02,1,2,0.5,1.5,1.5,100\n\n"
                'BBB,2024-1-2,"4,120.50",,null\nAAA,2024-01-02,1,2,0.5,1.5,1.5,100\n')
    out = os.path.join(root, "messages")
    check = os.path.join(root, "checkpoint")
    publish_csv_folder(spark, os.path.join(root, "drop"), check, message_folder=out).awaitTermination()
    rows = spark.read.parquet(out).collect()
    values = sorted(r.value.decode() for r in rows)
    assert values == sorted([
        '{"Index":"AAA","Date":"2024-01-02","Open":"1","High":"2","Low":"0.5","Close":"1.5",'
        '"Adj Close":"1.5","Volume":"100"}'] * 2 + ['{"Index":"BBB","Open":"4,120.50","Low":"null"}'])
    lines = sorted(int(dict((h.key, h.value) for h in r.headers)["line_no"]) for r in rows)
    assert lines == [2, 4, 5]
    # A restart publishes nothing already published.
    publish_csv_folder(spark, os.path.join(root, "drop"), check, message_folder=out).awaitTermination()
    assert spark.read.parquet(out).count() == 3


def test_a_large_file_is_numbered_across_splits(spark):
    root = tempfile.mkdtemp(prefix="splits-test-")
    drop = os.path.join(root, "drop")
    os.makedirs(os.path.join(drop, "day"))
    lines = ["Symbol,D"] + ["" if i % 97 == 0 else f"S{i},é" * (1 + i % 5) for i in range(20_000)]
    for name, end in (("day/large.csv", "\r\n"), ("small.csv", "")):
        with open(os.path.join(drop, name), "w", encoding="utf-8", newline="") as f:
            f.write((end or "\n").join(lines if end else lines[:3]) + end)
    usual = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in usual:
            spark.conf.set(key, "20000")
        got = number_new_lines(spark, drop, os.path.join(root, "checkpoint"))
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    assert got.isStreaming
    rows = spark.read.parquet(os.path.join(root, "checkpoint", "lines")).collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in rows) == sorted(
        [("day/large.csv", i, x) for i, x in enumerate(lines, 1)]
        + [("small.csv", i, x) for i, x in enumerate(lines[:3], 1)])


def test_plain_csv_stream_binds_fields_by_position(spark):
    from quotelake.schemas import CSV_SCHEMA
    from quotelake.sources.csv_files import read_csv_stream

    root = tempfile.mkdtemp(prefix="csv-stream-test-")
    drop = os.path.join(root, "drop")
    os.makedirs(drop)
    with open(os.path.join(drop, "feed.csv"), "w", encoding="utf-8") as f:
        f.write("A,B,C,D,E,F,G,H\nAAA,2024-01-02,1,2,3,4,5,6\nBBB,bad,1\n")
    out = os.path.join(root, "out")
    (read_csv_stream(spark, drop, CSV_SCHEMA).writeStream.format("parquet")
     .option("path", out).option("checkpointLocation", os.path.join(root, "ck"))
     .trigger(availableNow=True).start().awaitTermination())
    rows = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    assert rows == [("AAA", dt.date(2024, 1, 2), "1", "2", "3", "4", "5", "6"),
                    ("BBB", None, "1", None, None, None, None, None)]
