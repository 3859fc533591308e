"""Typical and extreme withdrawal amounts of each machine operator, for any range of days.

For each operator label and UTC day the table of summaries keeps one sketch of the day's amounts. Any range of days is answered from these alone, and a new day is added without a look at the
days before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmguard.functions.timecols import time_bucket
from atmguard.plans.backfill import DEFAULT_END, DEFAULT_START
from atmguard.session import run_folder
from atmguard.sources import tables

# Accuracy of the sketches: with this size a quantile's rank is off by about 0.0001, however many are merged.
SKETCH_SIZE = 16_384
QUANTILES = {"median_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


def summarize_days(transactions: DataFrame, table: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> None:
    """Adds the summaries of the days from ``start`` to before ``end`` (midnights in UTC; all days if not given) to
    ``table``. Days that are in the table already must not be added again. Rows without an amount are left out."""
    for bound, side in ((start, F.col("event_time") >= F.lit(start)), (end, F.col("event_time") < F.lit(end))):
        if bound is not None:
            transactions = transactions.filter(side)
    day = F.date_from_unix_date(time_bucket(F.col("event_time"), 86_400).cast("int"))
    cents = (F.col("amount") * 100).cast("long")
    (
        transactions.filter("amount IS NOT NULL")
        .groupBy(day.alias("day"), "atm")
        .agg(F.count(F.lit(1)).alias("transactions"), F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("amounts"))
        .write.mode("append")
        .parquet(table)
    )


def profile_days(spark: SparkSession, table: str, first: dt.date, last: dt.date) -> DataFrame:
    """``atm, transactions, median_amount, p90_amount, p99_amount`` over the days from ``first`` to ``last``, both
    included, from the summaries in ``table``. All amounts occur in the range; null is a label like others."""
    days = spark.read.parquet(table).filter(F.col("day").between(F.lit(first), F.lit(last)))
    merged = days.groupBy("atm").agg(F.sum("transactions").alias("transactions"), F.kll_merge_agg_bigint("amounts", SKETCH_SIZE).alias("amounts"))
    amount = lambda q: (F.kll_sketch_get_quantile_bigint("amounts", F.lit(q)).cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    return merged.select("atm", "transactions", *[amount(q).alias(name) for name, q in QUANTILES.items()])


def amount_profile(
    spark: SparkSession, base_dir: str, first: dt.date = DEFAULT_START.date(), last: dt.date = (DEFAULT_END - dt.timedelta(days=1)).date()
) -> DataFrame:
    """Summarizes all days of the archive in ``base_dir`` in a new table and answers a range of days from it."""
    table = f"{run_folder(spark, 'amounts')}/summaries"
    summarize_days(tables.read_history(spark, base_dir), table)
    return profile_days(spark, table, first, last)
