"""Views of the alerts for investigators: cases of alerts that follow closely on each other, and
places where the cards of later victims may have been copied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmguard import schemas
from atmguard.functions.timecols import time_bucket
from atmguard.operators import pairs
from atmguard.session import not_broadcast, run_folder

_MEMBER_FIELDS = {
    "event_time": "timestamp",
    "transaction_id": "transaction_id",
    "atm": "atm",
    "amount": "amount",
    "location": "transaction_location",
}


def _with_place(transactions: DataFrame) -> DataFrame:
    return transactions.select(*schemas.TRANSACTION_COLUMNS).filter("location.lat IS NOT NULL AND location.lon IS NOT NULL")


def _coordinate(name: str):
    """A coordinate to group by, with one zero."""
    value = F.col(f"location.{name}")
    return F.when(value == 0, F.lit(0.0)).otherwise(value).alias(name)


def suspicious_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions that are in at least one alert, with ``alerts`` (those in which it comes first) and
    ``max_distance_km`` (over all of its alerts). Rows landed more than once count once.

    The different rows are written to the shared folder, since the pair search reads them several times."""
    folder = run_folder(transactions.sparkSession, "suspicious")
    _with_place(transactions).distinct().write.parquet(folder)
    rows = not_broadcast(transactions.sparkSession.read.parquet(folder))
    alerts = pairs.with_distance(pairs.candidate_pairs(rows, condition=pairs.alert_condition()))
    members = [
        F.struct(*[F.col(f"{side}_{theirs}").alias(name) for name, theirs in _MEMBER_FIELDS.items()], F.lit(first).alias("first"))
        for side, first in (("prev", 1), ("later", 0))
    ]
    found = alerts.select("account_id", "distance_between_trxns_KM", F.inline(F.array(*members)))
    return found.groupBy("account_id", *_MEMBER_FIELDS).agg(
        F.sum("first").alias("alerts"), F.max("distance_between_trxns_KM").alias("max_distance_km")
    )


def fraud_cases(transactions: DataFrame, gap_seconds: int = pairs.WINDOW_SECONDS) -> DataFrame:
    """One row for each case: a longest run of an account's suspicious transactions in which each comes at
    most ``gap_seconds`` after the one before.

    Transactions in one time bucket as wide as the gap are always in one case. So runs are searched over
    buckets, of which an account has no more than its history has time for, however busy it is."""
    folder = run_folder(transactions.sparkSession, "cases")
    suspicious_transactions(transactions).withColumn("bucket", time_bucket(F.col("event_time"), gap_seconds)).write.parquet(folder)
    rows = transactions.sparkSession.read.parquet(folder)

    in_order = Window.partitionBy("account_id").orderBy("bucket")
    before = F.lag("last").over(in_order)
    follows = F.col("first") <= before + F.make_dt_interval(secs=F.lit(gap_seconds))
    buckets = (
        rows.groupBy("account_id", "bucket")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumn("begins", F.when(~F.coalesce(follows, F.lit(False)), F.col("first")))
        .select("account_id", "bucket", F.max("begins").over(in_order).alias("case_start"))
    )
    return (
        rows.join(buckets, ["account_id", "bucket"])
        .select("*", _coordinate("lat"), _coordinate("lon"))
        .groupBy("account_id", "case_start")
        .agg(
            F.max("event_time").alias("case_end"),
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("lat", "lon").alias("places"),
            F.sum("alerts").alias("alerts"),
            F.max("max_distance_km").alias("max_distance_km"),
            F.sum("amount").alias("total_amount"),
        )
    )


def compromise_points(transactions: DataFrame) -> DataFrame:
    """Places (exact coordinates) that accounts with alerts used before their first one: how many accounts
    used the place at all, how many of those had their first alert later, and the share of these.

    Visits are reduced to one row for each account and place before anything is joined."""
    rows = _with_place(transactions)
    onsets = pairs.fraud_alerts(rows).groupBy("account_id").agg(F.min("prev_timestamp").alias("onset"))
    visits = rows.select("account_id", "event_time", _coordinate("lat"), _coordinate("lon"))
    visits = visits.groupBy("account_id", "lat", "lon").agg(F.min("event_time").alias("first_visit"))
    places = (
        visits.join(onsets, "account_id", "left")
        .groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("first_visit") < F.col("onset")).alias("hit_accounts"))
    )
    return places.filter("hit_accounts > 0").withColumn("hit_share", F.col("hit_accounts") / F.col("accounts"))
