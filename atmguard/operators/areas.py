"""Areas where accounts usually withdraw, and the places outside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmguard import schemas
from atmguard.functions.geo import coordinate, has_place, haversine_km
from atmguard.operators.components import first_linked
from atmguard.operators.nearby import join_nearby
from atmguard.session import not_broadcast, run_folder

NEAR_KM = 25.0
USUAL_TRANSACTIONS = 3


def home_areas(transactions: DataFrame, near_km: float = NEAR_KM, usual_transactions: int = USUAL_TRANSACTIONS) -> DataFrame:
    """One row for each place that an account used: ``account_id, lat, lon, transactions, area, km_from_usual``.

    A place is usual when the account made at least ``usual_transactions`` within ``near_km`` of it. Usual places
    near each other, directly or through more of them, are an area. An account's areas are numbered from the
    south, by their southernmost usual place. Other places belong to the area of the nearest usual one if that is
    near, else to none; ``km_from_usual`` is the distance to it, null for an account without usual places.

    Repeated rows count once; rows without a finite place are left out. Distances are taken between the different
    places of one account only, of which even a busy one has no more than there are machines."""
    spark = transactions.sparkSession
    folder = run_folder(spark, "areas")
    rows = transactions.select(*schemas.TRANSACTION_COLUMNS).filter(has_place(F.col("location"))).distinct()
    place = [coordinate(F.col("location"), "lat"), coordinate(F.col("location"), "lon")]
    rows.select("account_id", *place).groupBy("account_id", "lat", "lon").agg(F.count(F.lit(1)).alias("transactions")).write.parquet(f"{folder}/places")
    places = not_broadcast(spark.read.parquet(f"{folder}/places"))
    other = places.select("account_id", F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), F.col("transactions").alias("there"))
    join_nearby(places, other, near_km, ["account_id"]).write.parquet(f"{folder}/near")
    near = not_broadcast(spark.read.parquet(f"{folder}/near"))

    keys = ["account_id", "lat", "lon"]
    usual = near.groupBy(*keys).agg(F.sum("there").alias("near_transactions")).filter(F.col("near_transactions") >= usual_transactions).select(*keys)
    usual_other = usual.select("account_id", F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"))
    a, b = F.struct(*keys), F.struct("account_id", F.col("other_lat").alias("lat"), F.col("other_lon").alias("lon"))
    links = near.join(usual, keys, "left_semi").join(usual_other, ["account_id", "other_lat", "other_lon"], "left_semi")
    first = first_linked(links.select(a.alias("a"), b.alias("b"))).select("node.*", F.struct("first.lat", "first.lon").alias("south"))
    usual = usual.join(not_broadcast(first), keys, "left").withColumn("south", F.coalesce("south", F.struct("lat", "lon")))
    numbered = usual.select("account_id", "south").distinct()
    numbered = numbered.withColumn("area", F.row_number().over(Window.partitionBy("account_id").orderBy("south")))
    usual.join(not_broadcast(numbered), ["account_id", "south"]).select(*keys, "area").write.parquet(f"{folder}/usual")
    usual = not_broadcast(spark.read.parquet(f"{folder}/usual"))
    return _with_nearest(places, usual, near_km)


def _with_nearest(places: DataFrame, usual: DataFrame, near_km: float) -> DataFrame:
    """Every place with the distance to its account's nearest usual place and, if that is near, its area. The
    usual places themselves need no search."""
    keys = ["account_id", "lat", "lon"]
    there = usual.select("account_id", F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), F.col("area").alias("their_area"))
    elsewhere = places.join(usual, keys, "left_anti").join(there, "account_id", "left")
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    nearest = F.min(F.when(F.col("their_area").isNotNull(), F.struct(distance.alias("km"), "their_area"))).alias("n")
    outside = elsewhere.groupBy(*keys, "transactions").agg(nearest)
    area = F.when(F.col("n.km") <= near_km, F.col("n.their_area"))
    inside = places.join(usual, keys).select(*keys, "transactions", "area", F.lit(0.0).alias("km_from_usual"))
    return inside.unionByName(outside.select(*keys, "transactions", area.alias("area"), F.col("n.km").alias("km_from_usual")))
