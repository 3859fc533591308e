"""Completing the alert table of the live detector.

The watermark drops transactions that come too late, and their alerts with them. The repair finds the
alerts of all landed transactions in batch and appends those that the table lacks.

The alert table is a folder with two parts: ``live``, which the detector's file sink writes, and
``repair``. Each has its own folder because only files in the sink's log count as written by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmguard import schemas
from atmguard.operators import pairs
from atmguard.sources.tables import read_if_there

LIVE = "live"
REPAIR = "repair"


def read_alert_table(spark: SparkSession, table: str) -> DataFrame:
    """All alerts of the table, with ``found_by`` (``live`` or ``repair``)."""
    live = spark.read.parquet(f"{table}/{LIVE}").select(*schemas.ALERT_COLUMNS, F.lit(LIVE).alias("found_by"))
    repaired = read_if_there(spark, f"{table}/{REPAIR}")
    if repaired is None:
        return live
    return live.unionByName(repaired.select(*schemas.ALERT_COLUMNS, F.lit(REPAIR).alias("found_by")))


def append_missing_alerts(transactions: DataFrame, table: str) -> None:
    """Appends the alerts of ``transactions`` that the table lacks, each as often as it is missing. A second
    run finds nothing to add.

    Alerts are compared by their two members alone: what is measured between them follows from these."""
    spark = transactions.sparkSession
    expected = pairs.pair_projection(pairs.fraud_alerts(transactions))
    missing = expected.exceptAll(pairs.pair_projection(read_alert_table(spark, table)))
    pairs.to_alerts(missing).write.mode("append").parquet(f"{table}/{REPAIR}")
