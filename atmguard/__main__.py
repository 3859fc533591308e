"""Command line for the batch and streaming jobs.

Examples (with ``spark-submit`` or plain ``python -m`` on a machine with PySpark)::

    python -m atmguard alerts   --tables /data/atm --out /data/atm/alerts
    python -m atmguard feed-job --tables /data/atm --out /data/atm/feed-run-2026-10-31
    python -m atmguard backfill --tables /data/atm --table /data/atm/alert_table \\
        --start 2026-09-10T00:00:00+00:00 --end 2026-09-20T00:00:00+00:00
    python -m atmguard late     --tables /data/atm --out /data/atm/late --delay-hours 24
    python -m atmguard stream   --landing /data/atm/landing --out /data/atm/stream
    python -m atmguard explain  --tables /data/atm --job alerts

``--tables`` is the folder holding ``atm_messages.parquet``, ``atm_history.parquet`` and
``alert_messages.parquet``. Outputs are written as Parquet (log lines as text); a folder that
already exists is never replaced, except the backfilled date partitions of ``--table``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from atmguard.operators import lateness, pairs
from atmguard.plans import backfill, batch, feed_job
from atmguard.session import apply_scale_conf, run_folder
from atmguard.sources import tables
from atmguard.streaming import detector


def _instant(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def message_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The messages that the ``stream`` command reads."""
    if args.topic:
        return detector.read_topic_stream(spark, args.servers, args.topic, max_offsets_per_trigger=args.max_per_batch)
    return detector.read_landed_stream(spark, args.landing, max_files_per_trigger=args.max_per_batch)


def alert_topic_options(args: argparse.Namespace) -> dict[str, str] | None:
    """Options of Spark's Kafka writer, if alerts go to a topic."""
    return {"kafka.bootstrap.servers": args.servers, "topic": args.alert_topic} if args.alert_topic else None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="atmguard", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    alerts = sub.add_parser("alerts", help="alerts over the archive")
    alerts.add_argument("--tables", required=True)
    alerts.add_argument("--out", required=True)

    job = sub.add_parser("feed-job", help="decode the raw topic, quarantine, detect, publish, log")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--lenient-ids", action="store_true")
    job.add_argument("--with-history", action="store_true")

    fill = sub.add_parser("backfill", help="replace one time range of an alert table")
    fill.add_argument("--tables", required=True)
    fill.add_argument("--table", required=True)
    fill.add_argument("--start", required=True, type=_instant)
    fill.add_argument("--end", required=True, type=_instant)

    late = sub.add_parser("late", help="report messages a watermark would drop")
    late.add_argument("--tables", required=True)
    late.add_argument("--out", required=True)
    late.add_argument("--delay-hours", type=float, default=24.0)

    explain = sub.add_parser("explain", help="print the physical plan of a batch job without running it")
    explain.add_argument("--tables", required=True)
    explain.add_argument("--job", choices=["alerts", "ingest", "late", "pairs"], default="alerts")

    stream = sub.add_parser("stream", help="run the continuous job over a Kafka topic or landed message files")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="folder of landed message files")
    source.add_argument("--topic", help="Kafka topic of transactions")
    stream.add_argument("--servers", help="Kafka bootstrap servers")
    stream.add_argument("--alert-topic", help="publish alerts to this Kafka topic instead of a folder")
    stream.add_argument("--max-per-batch", type=int, help="files or Kafka offsets that a micro-batch reads at most")
    stream.add_argument("--out", required=True)
    stream.add_argument("--delay", default=detector.DEFAULT_WATERMARK_DELAY)
    stream.add_argument("--trigger", default="10 seconds", help="processing-time trigger, or 'available-now'")

    args = parser.parse_args(argv)
    if args.command == "stream" and (args.topic or args.alert_topic) and not args.servers:
        parser.error("--topic and --alert-topic need --servers")
    spark = SparkSession.builder.appName(f"atmguard-{args.command}").getOrCreate()
    apply_scale_conf(spark)

    if args.command == "alerts":
        pairs.fraud_alerts(tables.read_history(spark, args.tables)).write.parquet(args.out)
    elif args.command == "feed-job":
        history = tables.read_history(spark, args.tables) if args.with_history else None
        feed_job.run(spark, tables.read_messages(spark, args.tables), args.out, not args.lenient_ids, history)
    elif args.command == "backfill":
        backfill.backfill(spark, tables.read_history(spark, args.tables), args.table, args.start, args.end)
    elif args.command == "late":
        staged = run_folder(spark, "late")
        batch.decoded_feed(spark, args.tables).filter("reject_reason IS NULL").select(*lateness.INPUT_COLUMNS).write.parquet(staged)
        valid = spark.read.parquet(staged)
        lateness.late_records(valid, int(args.delay_hours * 3600)).write.parquet(args.out)
    elif args.command == "explain":
        plans = {
            "alerts": lambda: pairs.fraud_alerts(tables.read_history(spark, args.tables), hot_cell_rows=None),
            "ingest": lambda: batch.ingest_transactions(spark, args.tables),
            "late": lambda: lateness.late_records(batch.decoded_feed(spark, args.tables).filter("reject_reason IS NULL")),
            "pairs": lambda: batch.interval_self_join(spark, args.tables),
        }
        plans[args.job]().explain("formatted")
    elif args.command == "stream":
        available_now = args.trigger == "available-now"
        queries = detector.start_detector(
            message_stream(spark, args),
            f"{args.out}/alert_records",
            f"{args.out}/alert_log",
            f"{args.out}/decoded",
            f"{args.out}/checkpoint",
            delay=args.delay,
            available_now=available_now,
            processing_time=None if available_now else args.trigger,
            kafka_options=alert_topic_options(args),
        )
        if available_now:
            for query in queries:
                detector.run_to_end(query)
        else:
            detector.run_until_one_ends(queries)


if __name__ == "__main__":
    main()
