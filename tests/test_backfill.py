"""Backfill laws: adjacent ranges add up, and a rerun changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from atmguard.plans import backfill
from atmguard.sources import tables
from compare import spark_bag

UTC = dt.timezone.utc


def test_adjacent_ranges_and_reruns(spark, data_root, work_dir):
    base = os.path.join(data_root, "odd")
    history = tables.read_history(spark, base)
    table = os.path.join(work_dir, "alerts")
    a, b, c = (dt.datetime(2026, 9, d, 12, tzinfo=UTC) for d in (10, 12, 15))
    first = spark_bag(backfill.backfill(spark, history, table, a, b))
    second = spark_bag(backfill.backfill(spark, history, table, b, c))
    whole = spark_bag(backfill.alerts_for_range(history, a, c))
    assert first + second == whole
    stored = spark_bag(spark.read.parquet(table).drop(backfill.PARTITION_COLUMN))
    assert stored == whole
    again = spark_bag(backfill.backfill(spark, history, table, a, b))
    assert again == first
    assert spark_bag(spark.read.parquet(table).drop(backfill.PARTITION_COLUMN)) == whole


def test_corrected_archive_clears_old_alerts(spark, work_dir):
    from builders import DAY, transactions

    table, day = os.path.join(work_dir, "alerts"), dt.timedelta(days=1)
    pair = transactions(spark, [("a", 1, "10:00:00", "A"), ("a", 2, "10:01:00", "B")])
    next_day = pair.withColumn("event_time", pair.event_time + day)
    backfill.backfill(spark, pair.union(next_day), table, DAY, DAY + 2 * day)
    assert backfill.backfill(spark, next_day, table, DAY, DAY + day).count() == 0
    assert [r.later_timestamp.day for r in spark.read.parquet(table).collect()] == [(DAY + day).day]


def test_unreadable_table_is_an_error(spark, work_dir):
    from builders import DAY, transactions

    with open(os.path.join(work_dir, "notes.txt"), "w") as file:
        file.write("no table")
    with pytest.raises(Exception, match="notes.txt"):
        backfill.backfill(spark, transactions(spark, [("a", 1, "10:00:00", "A")]), work_dir, DAY, DAY + dt.timedelta(days=1))
