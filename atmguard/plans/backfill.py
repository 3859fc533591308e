"""Backfill: recompute the alerts of one time range of the archive and replace exactly that
range in a partitioned alert table.

The table is partitioned by the UTC date of ``later_timestamp``. A backfill of [start, end)
reads only the archive rows from ten minutes before ``start`` up to ``end`` (the filter
reaches the Parquet scan), computes the alerts whose later member lies in the range, keeps
the rows of the touched dates that lie outside the range, and overwrites just those dates
(dynamic partition overwrite). The new contents are checkpointed to the shared checkpoint
folder first, which cuts their lineage from the table being replaced. Running the same
backfill twice leaves the table as after one run; backfills of adjacent ranges add up to
the alerts of their joint range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atmguard import schemas
from atmguard.operators import pairs
from atmguard.session import checkpoint_root, run_folder
from atmguard.sources import tables

PARTITION_COLUMN = "later_date"

DEFAULT_START = dt.datetime(2026, 9, 10, tzinfo=dt.timezone.utc)
DEFAULT_END = dt.datetime(2026, 9, 20, tzinfo=dt.timezone.utc)


def _utc_date(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def _in_range(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def alerts_for_range(
    history: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    window_seconds: int = pairs.WINDOW_SECONDS,
    hot_cell_rows: int | None = pairs.HOT_CELL_ROWS,
) -> DataFrame:
    """Alerts over ``history`` whose later member lies in [start, end), including pairs whose
    earlier member lies up to one window before ``start``. ``start`` and ``end`` are instants
    (timezone-aware)."""
    lead = start - dt.timedelta(seconds=window_seconds)
    tx = history.filter(_in_range(F.col("event_time"), lead, end))
    alerts = pairs.fraud_alerts(tx, window_seconds, hot_cell_rows=hot_cell_rows)
    return alerts.filter(_in_range(F.col("later_timestamp"), start, end))


def backfill(
    spark: SparkSession,
    history: DataFrame,
    table_dir: str,
    start: dt.datetime,
    end: dt.datetime,
    window_seconds: int = pairs.WINDOW_SECONDS,
) -> DataFrame:
    """Replaces the alerts of [start, end) in the table at ``table_dir`` and returns them as
    now stored. A date that has no alerts any more is emptied."""
    fresh = alerts_for_range(history, start, end, window_seconds).withColumn(
        PARTITION_COLUMN, _utc_date(F.col("later_timestamp"))
    )
    current = tables.read_if_there(spark, table_dir)
    if current is not None:
        first_day = start.astimezone(dt.timezone.utc).date()
        last_day = (end - dt.timedelta(microseconds=1)).astimezone(dt.timezone.utc).date()
        kept = current.filter(
            F.col(PARTITION_COLUMN).between(F.lit(first_day), F.lit(last_day))
            & ~_in_range(F.col("later_timestamp"), start, end)
        ).select(*schemas.ALERT_COLUMNS, PARTITION_COLUMN)
        fresh = fresh.unionByName(kept)
    checkpoint_root(spark)
    staged = fresh.checkpoint(eager=True)
    if current is not None:
        stored_days = current.filter(F.col(PARTITION_COLUMN).between(F.lit(first_day), F.lit(last_day)))
        days = stored_days.select(PARTITION_COLUMN).distinct().join(staged, PARTITION_COLUMN, "left_anti")
        # Overwriting by partition leaves out dates without new rows.
        for (day,) in days.collect():
            staged.limit(0).drop(PARTITION_COLUMN).write.mode("overwrite").parquet(f"{table_dir}/{PARTITION_COLUMN}={day}")
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(table_dir)
    )
    stored = spark.read.parquet(table_dir)
    return stored.filter(_in_range(F.col("later_timestamp"), start, end)).select(*schemas.ALERT_COLUMNS)


def backfill_alerts_for_range(
    spark: SparkSession,
    base_dir: str,
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
    table_dir: str | None = None,
) -> DataFrame:
    """Backfill of the archive in ``base_dir`` into an alert table (by default a new one
    below the shared checkpoint folder)."""
    target = table_dir or run_folder(spark, "alert-table")
    return backfill(spark, tables.read_history(spark, base_dir), target, start, end)
