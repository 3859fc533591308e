"""Views of single machines: jumps in how often they are used, and alerts in their surroundings.

A machine is a place, known by its coordinates; the label on its records is that of its operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmguard import schemas
from atmguard.functions.geo import coordinate, has_place, haversine_km
from atmguard.functions.timecols import time_bucket
from atmguard.operators import pairs
from atmguard.operators.nearby import join_nearby
from atmguard.session import run_folder

AREA_KM = 5.0
HOUR_SECONDS = 3600
# Scores this close count as equal.
TIE = 1e-6


def _different_rows(transactions: DataFrame) -> DataFrame:
    return transactions.select(*schemas.TRANSACTION_COLUMNS).filter(has_place(F.col("location"))).distinct()


def _place(column: str) -> list[Column]:
    return [coordinate(F.col(column), "lat"), coordinate(F.col(column), "lon")]


def _split_score(before: Column, hours_before: Column, total: Column, hours: Column) -> Column:
    """How much better two steady rates explain a machine's hours than one, as a log-likelihood ratio."""
    part = lambda n, h: F.when(n > 0, n * F.log(n / h)).otherwise(F.lit(0.0))
    return part(before, hours_before) + part(total - before, hours - hours_before) - part(total, hours)


def rate_jumps(transactions: DataFrame) -> DataFrame:
    """For each machine the full hour at which its rate changed most: ``lat, lon, transactions, change_time,
    hourly_before, hourly_after, score``. Steady machines have low scores. Repeated rows count once.

    Between two hours with withdrawals the score has no peak of its own: it bends upwards, so its greatest value
    lies at one of the ends. So only hours next to a withdrawal are tried, not all hours of the table."""
    folder = run_folder(transactions.sparkSession, "rate-jumps")
    hour = time_bucket(F.col("event_time"), HOUR_SECONDS)
    _different_rows(transactions).select(*_place("location"), hour.alias("hour")).groupBy("lat", "lon", "hour").agg(
        F.count(F.lit(1)).alias("n")
    ).write.parquet(folder)
    hourly = transactions.sparkSession.read.parquet(folder)
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()
    hours = (last or 0) - (first or 0) + 1
    machine = Window.partitionBy("lat", "lon")
    upto = F.sum("n").over(machine.orderBy("hour"))
    counted = hourly.select("lat", "lon", (F.col("hour") - F.lit(first or 0)).alias("k"), "n", upto.alias("upto"), F.sum("n").over(machine).alias("total"))
    # Just before and just after each hour with withdrawals, and at both ends.
    splits = [("k", F.col("upto") - F.col("n")), (F.col("k") + 1, F.col("upto"))]
    ends = F.array(*[F.struct(F.lit(k).cast("long").alias("k"), F.lit(None).cast("long").alias("a")) for k in (1, hours - 1)])
    tried = F.array(*[F.struct((F.col(k) if isinstance(k, str) else k).alias("k"), a.alias("a")) for k, a in splits])
    points = counted.select("lat", "lon", "total", F.inline(tried)).unionByName(counted.select("lat", "lon", "total", F.inline(ends)))
    points = points.filter((F.col("k") >= 1) & (F.col("k") < hours)).groupBy("lat", "lon", "total", "k").agg(F.max("a").alias("a"))
    # The ends of the table count what the nearest split before them did.
    before = F.coalesce("a", F.last("a", ignorenulls=True).over(machine.orderBy("k")), F.lit(0))
    points = points.select("lat", "lon", "total", "k", before.alias("a"))
    score = lambda k: _split_score(F.col("a"), k, F.col("total"), F.lit(hours))
    scored = points.select("*", score(F.col("k")).alias("score"), F.lag("k", 1, 0).over(machine.orderBy("k")).alias("after"))
    best = scored.select("*", F.max("score").over(machine).alias("best")).filter(F.col("score") >= F.col("best") - TIE)
    found = best.groupBy("lat", "lon", "total").agg(F.min(F.struct("k", "a", "after", "best")).alias("f")).select("lat", "lon", "total", "f.*")
    # An hour just before the one found may be as good within the tolerance.
    as_good = F.filter(F.sequence(F.col("after") + 1, F.col("k")), lambda k: score(k) >= F.col("best") - TIE)
    found = found.withColumn("k", F.element_at(as_good, 1))
    return found.select(
        "lat",
        "lon",
        F.col("total").alias("transactions"),
        F.timestamp_seconds((F.col("k") + F.lit(first or 0)) * HOUR_SECONDS).alias("change_time"),
        (F.col("a") / F.col("k")).alias("hourly_before"),
        ((F.col("total") - F.col("a")) / (F.lit(hours) - F.col("k"))).alias("hourly_after"),
        score(F.col("k")).alias("score"),
    )


def alerts_near_machines(transactions: DataFrame, km: float = AREA_KM) -> DataFrame:
    """``lat, lon, alerts, accounts`` of every machine: the alerts with at least one place within ``km``, and the
    different accounts among them. Repeated rows count once.

    Alerts are summed up for each pair of places first. A machine then counts those of the pairs that begin near
    it and those that end near it, without counting twice those that do both."""
    spark = transactions.sparkSession
    folder = run_folder(spark, "alerts-nearby")
    _different_rows(transactions).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    ends = [F.struct(*_place(f"{side}_transaction_location")).alias(side) for side in ("prev", "later")]
    pairs.fraud_alerts(rows).groupBy("account_id", *ends).agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/alerts")
    alerts = spark.read.parquet(f"{folder}/alerts")

    machines = rows.select(*_place("location")).distinct()
    visited = alerts.select("account_id", F.explode(F.array("prev", "later")).alias("place")).distinct()
    others = machines.select(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"))
    found = join_nearby(visited.select("place.*").distinct(), others, km)
    found.select(F.struct("lat", "lon").alias("place"), F.col("other_lat").alias("lat"), F.col("other_lon").alias("lon")).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")  # an alert's place and a machine near it

    by_pair = alerts.groupBy("prev", "later").agg(F.sum("n").alias("n"))
    starts = near.join(by_pair.withColumnRenamed("prev", "place"), "place").select("lat", "lon", "n")
    reached = near.join(by_pair.withColumnRenamed("later", "place"), "place")
    starts_too = haversine_km(F.col("lat"), F.col("lon"), F.col("prev.lat"), F.col("prev.lon")) <= km
    counts = starts.unionByName(reached.filter(~starts_too).select("lat", "lon", "n")).groupBy("lat", "lon").agg(F.sum("n").alias("alerts"))
    victims = near.join(visited, "place").select("lat", "lon", "account_id").distinct()
    victims = victims.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("accounts"))
    none = F.lit(0).cast("long")
    return (
        machines.join(counts, ["lat", "lon"], "left")
        .join(victims, ["lat", "lon"], "left")
        .select("lat", "lon", F.coalesce("alerts", none).alias("alerts"), F.coalesce("accounts", none).alias("accounts"))
    )
