"""Great-circle distance as a JVM column expression (no Python in the row path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in kilometres used for every alert distance.
EARTH_RADIUS_KM = 6367.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Distance between two points given in degrees.

    ``a = sin²(Δlat/2) + cos(lat₁)·cos(lat₂)·sin²(Δlon/2)`` is clamped to [0, 1] so that
    rounding on antipodal points cannot produce NaN; the result is ``2R·atan2(√a, √(1−a))``.
    Longitudes 180 and -180 give the same value because only sines and cosines of them enter.
    """
    rlat1 = F.radians(lat1)
    rlat2 = F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(rlat1) * F.cos(rlat2) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def has_place(location: Column) -> Column:
    """Both coordinates are finite numbers."""
    finite = [F.coalesce(F.abs(location[name]) < F.lit(float("inf")), F.lit(False)) for name in ("lat", "lon")]
    return finite[0] & finite[1]


def coordinate(location: Column, name: str) -> Column:
    """``lat`` or ``lon`` of a place to group by, with one zero."""
    value = location[name]
    return F.when(value == 0, F.lit(0.0)).otherwise(value).alias(name)


def globe_cell(lat: Column, lon: Column, width_km: float, radius_km: float = EARTH_RADIUS_KM) -> list[Column]:
    """The cube of ``width_km`` that holds a point, as three numbers. Cubes fill the globe, so there is no seam
    at longitude 180 and none at the poles. Points no farther apart than a width are in the same cube or in
    cubes that touch."""
    up, along = F.radians(lat), F.radians(lon)
    axes = F.cos(up) * F.cos(along), F.cos(up) * F.sin(along), F.sin(up)
    scale = radius_km / (width_km * 1.000001)  # rounding must not push a neighbour out of reach
    return [F.floor(axis * F.lit(scale)).cast("long") for axis in axes]
