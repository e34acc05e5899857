"""Command-line entry points for the scheduled jobs.

    python -m quarry.cli flights --flights F --airlines A --airports P --result OUT --reports 1 3 5
    python -m quarry.cli marts --input ROOT --output OUT [--tasks lineitem orders ...]
    python -m quarry.cli publish --output OUT
    python -m quarry.cli vendors (--files RAW | --lines TABLE) --result OUT
    python -m quarry.cli tips (--files RAW | --lines TABLE) --result OUT
    python -m quarry.cli load --files RAW [--table taxi_data]
    python -m quarry.cli ingest --files RAW --checkpoint CK (--servers HOST:PORT | --result OUT)
    python -m quarry.cli batch --files RAW --result OUT [--tasks load tips vendors]
    python -m quarry.cli feed --files RAW --base DIR
    python -m quarry.cli history --flights F [--table flight_history] [--location DIR]
    python -m quarry.cli classify --task credit|bot|driver --train T --test S --model M --result OUT
    python -m quarry.cli payments --servers HOST:PORT --checkpoint CK [--source-topic taxi] [--report-topic report]

Each command opens (or reuses) a Spark session with the recommended
settings; cluster resources come from ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
import sys

from quarry.session import build_session


def _flights(spark, args) -> None:
    from quarry.plans.flights import export_flight_reports

    export_flight_reports(
        spark, args.flights, args.airlines, args.airports, args.result, args.reports
    ).show(truncate=False)


def _marts(spark, args) -> None:
    from quarry.plans.refresh import refresh_marts

    refresh_marts(spark, args.input, args.output, args.tasks).show(truncate=False)


def _publish(spark, args) -> None:
    from quarry.plans.refresh import publish_mart_tables

    publish_mart_tables(spark, args.output).show(truncate=False)


def _vendors(spark, args) -> None:
    from quarry.plans.trips import export_vendor_stats, parse_trip_table_rows, read_trip_files, vendor_stats

    rows = read_trip_files(spark, args.files) if args.files else parse_trip_table_rows(spark.read.parquet(args.lines))
    export_vendor_stats(vendor_stats(rows), args.result)


def _tips(spark, args) -> None:
    from quarry.plans.trips import monthly_tips, read_raw_lines
    from quarry.sources import write_single_csv

    lines = read_raw_lines(spark, args.files) if args.files else spark.read.parquet(args.lines)
    write_single_csv(monthly_tips(lines, args.year), args.result, sep="\t")


def _load(spark, args) -> None:
    from quarry.plans.trips import load_taxi_table, read_trip_files

    load_taxi_table(spark, read_trip_files(spark, args.files), args.database, args.table)


def _batch(spark, args) -> None:
    from quarry.plans.trips import run_taxi_batch

    run_taxi_batch(spark, args.files, args.result, args.tasks).show(truncate=False)


def _feed(spark, args) -> None:
    from quarry.streaming.feed import run_taxi_feed

    run_taxi_feed(spark, args.files, args.base).show(truncate=False)


def _history(spark, args) -> None:
    from quarry.plans.history import load_flight_history

    load_flight_history(spark.read.parquet(args.flights), args.table, args.location)


def _classify(spark, args) -> None:
    from quarry.plans.models import train_and_score

    train, test = spark.read.parquet(args.train), spark.read.parquet(args.test)
    _, metrics = train_and_score(args.task, train, test, args.model, args.result)
    if metrics:
        print(metrics)


def _ingest(spark, args) -> None:
    from quarry.plans.trips import stream_raw_lines
    from quarry.streaming.ingest import start_trip_ingest

    start_trip_ingest(
        stream_raw_lines(spark, args.files),
        args.checkpoint,
        sink_path=args.result,
        servers=args.servers,
        topic=args.topic,
        trigger=args.trigger,
    ).awaitTermination()


def _add_trip_source(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="raw comma-separated trip files")
    source.add_argument("--lines", help="Parquet table of their lines")


def _payments(spark, args) -> None:
    from quarry.streaming.payments import (
        COUNTED_FIELDS,
        daily_payment_counts,
        payment_dimension,
        start_changelog,
    )
    from quarry.streaming.topics import decode_trip_messages, read_topic_stream

    messages = read_topic_stream(
        spark,
        args.source_topic,
        args.servers,
        starting_offsets=args.starting_offsets,
        fail_on_data_loss=not args.tolerate_data_loss,
    )
    decoded = decode_trip_messages(messages, COUNTED_FIELDS)
    counts = daily_payment_counts(decoded, payment_dimension(spark))
    start_changelog(
        counts, args.checkpoint, servers=args.servers, topic=args.report_topic, trigger=args.trigger
    ).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("flights", help="run flight reports 1-5 and write one folder each")
    p.add_argument("--flights", required=True)
    p.add_argument("--airlines", required=True)
    p.add_argument("--airports", required=True)
    p.add_argument("--result", required=True)
    p.add_argument("--reports", type=int, nargs="+", default=[1, 2, 3, 4, 5])
    p.set_defaults(run=_flights)

    p = sub.add_parser("marts", help="build, write and register warehouse marts")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--tasks", nargs="*", default=None)
    p.set_defaults(run=_marts)

    p = sub.add_parser("publish", help="re-create typed tables over mart folders")
    p.add_argument("--output", required=True)
    p.set_defaults(run=_publish)

    p = sub.add_parser("vendors", help="export vendor statistics as one CSV file")
    _add_trip_source(p)
    p.add_argument("--result", required=True)
    p.set_defaults(run=_vendors)

    p = sub.add_parser("tips", help="export mean tips per month and payment type")
    _add_trip_source(p)
    p.add_argument("--result", required=True)
    p.add_argument("--year", type=int, default=2020)
    p.set_defaults(run=_tips)

    p = sub.add_parser("load", help="append raw trip files to the typed trip table")
    p.add_argument("--files", required=True)
    p.add_argument("--database", default="taxi_db")
    p.add_argument("--table", default="taxi_data")
    p.set_defaults(run=_load)

    p = sub.add_parser("batch", help="load raw trip files and export the tip and vendor reports")
    p.add_argument("--files", required=True)
    p.add_argument("--result", required=True)
    p.add_argument("--tasks", nargs="+", choices=["load", "tips", "vendors"])
    p.set_defaults(run=_batch)

    p = sub.add_parser("feed", help="take new raw trip files through the topic to the daily payment counts")
    p.add_argument("--files", required=True)
    p.add_argument("--base", required=True, help="folder of both topics and of the streams' progress")
    p.set_defaults(run=_feed)

    p = sub.add_parser("history", help="merge a delivery of flight records into the history table")
    p.add_argument("--flights", required=True)
    p.add_argument("--table", default="flight_history")
    p.add_argument("--location", help="folder of the table if it does not exist yet")
    p.set_defaults(run=_history)

    p = sub.add_parser("classify", help="train a classifier on one table and predict another")
    p.add_argument("--task", required=True, choices=["credit", "bot", "driver"])
    for name in ("train", "test", "model", "result"):
        p.add_argument(f"--{name}", required=True)
    p.set_defaults(run=_classify)

    p = sub.add_parser("ingest", help="check the lines of new trip files and publish them as messages")
    p.add_argument("--files", required=True, help="folder that the files arrive in")
    p.add_argument("--checkpoint", required=True)
    sink = p.add_mutually_exclusive_group(required=True)
    sink.add_argument("--servers", help="broker to publish to")
    sink.add_argument("--result", help="folder to write the messages to instead")
    p.add_argument("--topic", default="taxi")
    p.add_argument("--trigger", default="available-now", help="available-now ends after the present files; '10 seconds' goes on")
    p.set_defaults(run=_ingest)

    p = sub.add_parser("payments", help="run the daily payment-count changelog stream")
    p.add_argument("--servers", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--source-topic", default="taxi")
    p.add_argument("--report-topic", default="report")
    p.add_argument("--trigger", default="10 seconds")
    p.add_argument("--starting-offsets", default="earliest", help="where a first run starts: earliest or latest")
    p.add_argument("--tolerate-data-loss", action="store_true", help="go on when unread messages are gone from the broker")
    p.set_defaults(run=_payments)

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"quarry-{args.command}")
    args.run(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
