"""Late records: the rows a watermark would drop, against a brute-force reading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from atmguard.operators import lateness

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _rows():
    # (offset, broker seconds, event seconds): invented feed with ties, a far-future stamp and
    # rows at exactly the limit.
    day = 86400
    spec = [
        (0, 0, 0),
        (1, 10, 2 * day),
        (2, 10, 0),
        (3, 20, day),
        (4, 20, day - 1),
        (5, 30, 5 * day),
        (6, 40, 2 * day),
        (7, 40, 4 * day),
        (8, 50, 10),
    ]
    return [
        (0, off, "acct", f"id{off}", T0 + dt.timedelta(seconds=ev), T0 + dt.timedelta(seconds=br))
        for off, br, ev in spec
    ]


def _brute(rows, delay):
    out = {}
    for r in rows:
        seen = [q[4] for q in rows if q[5] < r[5]]
        if seen and r[4] < max(seen) - dt.timedelta(seconds=delay):
            out[r[1]] = int((max(seen) - r[4]).total_seconds())
    return out


def test_late_records_match_brute_force(spark):
    rows = _rows()
    schema = "kafka_partition int, kafka_offset bigint, account_id string, transaction_id string, event_time timestamp, broker_time timestamp"
    df = spark.createDataFrame(rows, schema)
    got = {r.kafka_offset: r.lateness_seconds for r in lateness.late_records(df, 86400).collect()}
    assert got == _brute(rows, 86400)


def test_late_records_spread_over_many_days_and_seconds(spark):
    df = spark.range(0, 3000).select(
        F.lit(0).alias("kafka_partition"),
        F.col("id").alias("kafka_offset"),
        F.lit("a").alias("account_id"),
        F.concat(F.lit("id"), F.col("id").cast("string")).alias("transaction_id"),
        F.timestamp_seconds((F.col("id") * 7919) % 500000).alias("event_time"),
        F.timestamp_seconds(F.col("id") * 97).alias("broker_time"),
    )
    rows = [tuple(r) for r in df.collect()]
    got = {r.kafka_offset: r.lateness_seconds for r in lateness.late_records(df, 3600).collect()}
    assert got == _brute(rows, 3600)
