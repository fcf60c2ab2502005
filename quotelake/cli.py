"""Command line: refresh an environment, publish CSV files, reset or rewrite an environment's tables.

    python -m quotelake.cli refresh --root /shared/quotes --env prod \
        --messages /shared/topic-folder [--at 2024-03-29T07:37:44+00:00]
    python -m quotelake.cli refresh --root /shared/quotes --env prod \
        --bootstrap broker:9092 --topic index-quotes --option kafka.sasl.mechanism=SCRAM-SHA-256
    python -m quotelake.cli publish --drop /shared/incoming --messages /shared/topic-folder \
        --checkpoint /shared/quotes/prod/producer
    python -m quotelake.cli reset --root /shared/quotes --env prod
    python -m quotelake.cli rewrite --root /shared/quotes --env prod [--format orc]
    python -m quotelake.cli retired --root /shared/quotes --env prod

Each call is one application run: it drains the input available now and stops.
"""

from __future__ import annotations

import argparse
import datetime as dt

from quotelake.session import build_session
from quotelake.sources.tables import PipelineConfig, retired_folders
from quotelake.sources.tables import reset as reset_tables
from quotelake.sources.topic import BrokerOptions, read_message_folder, read_topic
from quotelake.streaming.pipeline import DailyRefresh
from quotelake.streaming.producer import publish_csv_folder


def _broker(args) -> BrokerOptions | None:
    if not args.bootstrap:
        return None
    extra = dict(item.split("=", 1) for item in args.option)
    return BrokerOptions(args.bootstrap, options=extra)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quotelake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="one run of the daily refresh")
    reset = sub.add_parser("reset", help="empty an environment; the next refresh replays the topic")
    rewrite = sub.add_parser("rewrite", help="copy all tables to few large files, or to another format")
    rewrite.add_argument("--format", help="table format from now on, such as orc")
    retired = sub.add_parser("retired", help="list folders that no run uses any more")
    for p in (refresh, reset, rewrite, retired):
        p.add_argument("--root", required=True)
        p.add_argument("--env", default="dev")
    refresh.add_argument("--at", help="clock of the run (ISO instant); default: now")
    publish = sub.add_parser("publish", help="publish new CSV files as messages")
    publish.add_argument("--drop", required=True)
    publish.add_argument("--checkpoint", required=True)
    for p in (refresh, publish):
        p.add_argument("--messages", help="message folder used where no broker exists")
        p.add_argument("--bootstrap", help="Kafka bootstrap servers")
        p.add_argument("--topic", default="index-quotes")
        p.add_argument("--option", action="append", default=[], help="connector option k=v")
    args = parser.parse_args(argv)

    spark = build_session("quotelake")
    if args.command == "reset":
        cfg = PipelineConfig(root=args.root, env=args.env)
        reset_tables(spark, cfg)
        return
    if args.command == "retired":
        retired_folders(spark, PipelineConfig(root=args.root, env=args.env)).show(1000, truncate=False)
        return
    if args.command == "rewrite":
        # No topic is read: what is stored moves.
        DailyRefresh(spark, PipelineConfig(root=args.root, env=args.env), lambda s: None).rewrite(args.format)
        return
    broker = _broker(args)
    if args.command == "publish":
        publish_csv_folder(spark, args.drop, args.checkpoint, message_folder=args.messages,
                           topic=args.topic, broker=broker).awaitTermination()
        return
    cfg = PipelineConfig(root=args.root, env=args.env, topic=args.topic)
    if broker is not None:
        def source(s):
            return read_topic(s, args.topic, broker)
    else:
        def source(s):
            return read_message_folder(s, args.messages)
    at = dt.datetime.fromisoformat(args.at) if args.at else None
    DailyRefresh(spark, cfg, source).run(at)


if __name__ == "__main__":
    main()
