"""Each transaction with the account's last one before it, however long ago.

Transactions are dealt out once, by account and period, and searched in order of time within it. A window over all of an
account's history would be one task for a busy account, so what earlier periods left behind is carried on from the last
two transactions of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmguard.functions.geo import coordinate, has_place, haversine_km
from atmguard.functions.timecols import time_bucket
from atmguard.operators.pairs import required_kmh
from atmguard.session import not_broadcast

PERIOD_SECONDS = 30 * 86_400
_PART = ["account_id", "_period"]


def _latest_before(rows: DataFrame, keys: list[str], time: str) -> DataFrame:
    """Adds ``latest``, the row's own ``t`` with the last one up to it that has another id (``other``), and ``before``,
    the ``latest`` of all rows with a smaller ``time``. The least ``t`` is the latest."""
    in_order = Window.partitionBy(*keys).orderBy(time, F.desc("t"))
    rows = rows.withColumn("_last", F.last("t", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    changed = F.when(F.col("_last.transaction_id") != F.col("t.transaction_id"), F.col("_last"))
    other = F.last(changed, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_other", other)
    rows = rows.withColumn("latest", F.when(F.col("t").isNotNull(), F.struct("t", F.col("_other").alias("other")))).drop("_last", "_other")
    earlier = Window.partitionBy(*keys).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("before", F.min("latest").over(earlier))


def _with_another_id(latest: Column, transaction_id: Column) -> Column:
    """The last transaction that has another id; null if there is none."""
    last_id = latest["t"]["transaction_id"]
    return F.when(last_id != transaction_id, latest["t"]).when(last_id == transaction_id, latest["other"])


def last_known_places(transactions: DataFrame, known: DataFrame) -> DataFrame:
    """Every row of ``transactions`` with its predecessor: of the account's transactions in both tables with another
    id and a strictly earlier time, the latest; of several at that time the one with the least id, latitude and
    longitude. Adds ``prev_*``, the distance, the minutes between and the speed needed, null without a predecessor.

    Rows of ``known`` without a finite place are left out. Other columns of ``transactions`` are kept.
    """
    columns = ["account_id", "event_time", "transaction_id", "location"]
    known = known.select(*columns, F.lit(False).alias("_asked")).filter(has_place(F.col("location")))
    rows = transactions.withColumn("_asked", F.lit(True)).unionByName(known, allowMissingColumns=True)
    rows = rows.filter(F.col("account_id").isNotNull() & F.col("event_time").isNotNull())
    rows = rows.withColumn("_period", time_bucket(F.col("event_time"), PERIOD_SECONDS)).repartition(*_PART)

    # Only after the shuffle, which would carry the id and the place twice.
    at = F.unix_micros("event_time")
    t = F.struct((-at).alias("newest_first"), "transaction_id", *[coordinate(F.col("location"), c) for c in ("lat", "lon")])
    rows = rows.withColumn("_at", at).withColumn("t", F.when(F.col("transaction_id").isNotNull(), t))
    rows = _latest_before(rows, _PART, "_at")

    ends = rows.groupBy(*_PART).agg(F.min("latest").alias("end"))
    ends = ends.select(*_PART, F.explode(F.array("end.t", "end.other")).alias("t")).filter("t IS NOT NULL")
    carried = _latest_before(ends, ["account_id"], "_period").groupBy(*_PART).agg(F.min("before").alias("carried"))
    found = rows.filter("_asked").join(not_broadcast(carried.filter("carried IS NOT NULL")), _PART, "left")

    own = F.col("transaction_id")
    found = found.withColumn("prev", F.coalesce(*[_with_another_id(F.col(c), own) for c in ("before", "carried")]))
    km = haversine_km(F.col("prev.lat"), F.col("prev.lon"), F.col("location.lat"), F.col("location.lon"))
    minutes = (F.col("_at") + F.col("prev.newest_first")) / F.lit(60_000_000.0)
    return found.select(
        *transactions.columns,
        F.timestamp_micros(-F.col("prev.newest_first")).alias("prev_timestamp"),
        F.when(minutes.isNotNull(), km).alias("distance_between_trxns_KM"),
        minutes.alias("minutes_difference"),
        F.when(minutes.isNotNull(), required_kmh(km, minutes)).alias("KMH_required"),
        F.col("prev.transaction_id").alias("prev_transaction_id"),
        F.when(F.col("prev").isNotNull(), F.struct("prev.lat", "prev.lon")).alias("prev_transaction_location"),
    )
