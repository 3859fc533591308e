"""Joins of places by distance."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmguard.functions.geo import globe_cell, haversine_km

_CELL = ["_x", "_y", "_z"]


def join_nearby(places: DataFrame, others: DataFrame, km: float, on: list[str] | None = None) -> DataFrame:
    """Pairs of ``places`` (``lat, lon``) and ``others`` (``other_lat, other_lon``) at most ``km`` apart, with
    equal values in the columns ``on``, and their distance ``km``.

    Cells are twice as wide as the distance, so what is near a place lies in two of them along each axis, and each
    place is looked up in eight. So give the table with fewer rows first. The work grows with the pairs in such
    neighbourhoods, not with all pairs."""
    steps = F.array(*[F.struct(*[F.lit(d).alias(c) for c, d in zip(_CELL, step, strict=True)]) for step in product((-1, 1), repeat=3)])
    own = dict(zip(_CELL, globe_cell(F.col("lat"), F.col("lon"), km), strict=True))
    theirs = {c: F.shiftright(cell, 1) for c, cell in zip(_CELL, globe_cell(F.col("other_lat"), F.col("other_lon"), km), strict=True)}
    around = places.select("*", F.explode(steps).alias("_step")).withColumns({c: F.shiftright(cell + F.col("_step")[c], 1) for c, cell in own.items()}).drop("_step")
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    met = around.join(others.withColumns(theirs), [*(on or []), *_CELL]).withColumn("km", distance)
    return met.filter(F.col("km") <= km).drop(*_CELL)
