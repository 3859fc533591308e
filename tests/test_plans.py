"""Plan shape: filters reach the Parquet scan and scans read only the columns used."""

from __future__ import annotations

import datetime as dt
import os

from atmguard.operators import pairs
from atmguard.plans import backfill
from atmguard.sources import tables

UTC = dt.timezone.utc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_range_is_pushed_to_the_scan(spark, data_root):
    history = tables.read_history(spark, os.path.join(data_root, "sf0.001"))
    start, end = dt.datetime(2026, 9, 10, tzinfo=UTC), dt.datetime(2026, 9, 11, tzinfo=UTC)
    plan = _plan(backfill.alerts_for_range(history, start, end, hot_cell_rows=None))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("GreaterThanOrEqual(event_time" in s and "LessThan(event_time" in s for s in scans)


def test_alert_join_reads_only_the_columns_it_uses(spark, data_root):
    history = tables.read_history(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(pairs.fraud_alerts(history, hot_cell_rows=None))
    for line in (l for l in plan.splitlines() if "FileScan parquet" in l):
        assert "atm#" not in line and "amount#" not in line
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
    assert "_bucket" in plan


def test_partition_sizing_grows_with_the_input():
    from atmguard.session import partition_conf

    small = int(partition_conf(10 * 2**20)["spark.sql.shuffle.partitions"])
    large = int(partition_conf(100 * 2**40)["spark.sql.shuffle.partitions"])
    assert small == 1
    assert large == 1228801
    assert int(partition_conf(2**40)["spark.sql.shuffle.partitions"]) == 12289
