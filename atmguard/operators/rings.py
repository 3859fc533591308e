"""Gangs: accounts whose suspicious withdrawals were made at one machine within minutes of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmguard import schemas
from atmguard.functions.geo import coordinate, has_place
from atmguard.operators import pairs
from atmguard.operators.components import first_linked
from atmguard.operators.investigation import suspicious_transactions
from atmguard.session import not_broadcast, run_folder


def _links(suspicious: DataFrame, window_seconds: int) -> DataFrame:
    """Pairs of accounts (``a``, ``b``, each pair once) that were at one place within the window.

    These are candidate pairs with the roles changed: the place is what both have in common, and the accounts
    must differ. So a busy machine is spread over time buckets, and over more tasks if one of those is hot."""
    place = F.concat_ws(" ", coordinate(F.col("location"), "lat"), coordinate(F.col("location"), "lon"))
    visits = suspicious.select(place.alias("account_id"), "event_time", F.col("account_id").alias("transaction_id")).distinct()
    others = {name: F.lit(None).cast(schemas.TRANSACTION[name].dataType) for name in ("atm", "amount", "location")}
    met = pairs.candidate_pairs(not_broadcast(visits.withColumns(others)), window_seconds, ("transaction_id",), pairs.different_transaction())
    ends = F.col("prev_transaction_id"), F.col("later_transaction_id")
    return met.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()


def fraud_rings(transactions: DataFrame, window_seconds: int = pairs.WINDOW_SECONDS) -> DataFrame:
    """One row for each account with a suspicious transaction: its ``ring``, named after the first account in it,
    how many accounts that has, and how many are linked with this one directly.

    Places count by their coordinates. Repeated rows and rows without a finite place change nothing."""
    spark = transactions.sparkSession
    folder = run_folder(spark, "rings")
    suspicious = suspicious_transactions(transactions.filter(has_place(F.col("location"))))
    suspicious.select("account_id", "event_time", "location").write.parquet(f"{folder}/suspicious")
    suspicious = not_broadcast(spark.read.parquet(f"{folder}/suspicious"))
    _links(suspicious, window_seconds).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    degrees = links.select(F.explode(F.array("a", "b")).alias("account_id")).groupBy("account_id").agg(F.count(F.lit(1)).alias("linked_accounts"))
    accounts = (
        suspicious.select("account_id")
        .distinct()
        .join(first_linked(links).withColumnRenamed("node", "account_id"), "account_id", "left")
        .join(not_broadcast(degrees), "account_id", "left")
        .select("account_id", F.coalesce("first", "account_id").alias("ring"), F.coalesce("linked_accounts", F.lit(0).cast("long")).alias("linked_accounts"))
    )
    sizes = accounts.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_accounts"))
    return accounts.join(not_broadcast(sizes), "ring").select("account_id", "ring", "ring_accounts", "linked_accounts")
