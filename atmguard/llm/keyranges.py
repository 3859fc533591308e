"""Splitting a table into key ranges of near equal weight from a bounded sample of its keys."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Expected sample rows behind each boundary, and the most ranges. Together they limit what is sent to the
# driver, whatever the table holds.
SAMPLES_PER_RANGE = 64
MAX_RANGES = 1024


def default_ranges(spark: SparkSession) -> int:
    """One range for each shuffle partition, up to :data:`MAX_RANGES`. Beyond that, ranges grow with the
    table; a task sorts its range's narrow rows on disk if need be."""
    return min(MAX_RANGES, int(spark.conf.get("spark.sql.shuffle.partitions")))


def hashed_fraction(*cols: Column) -> Column:
    """A number in [0, 1) that depends on the values alone, so a task that runs again draws
    the same sample."""
    return F.pmod(F.xxhash64(*cols, F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))


def sample_bounds(df: DataFrame, key: str, weight: str, tie: str, ranges: int) -> list[int]:
    """``ranges - 1`` ascending boundaries of the integer column ``key`` that cut the table into
    ranges of near equal total ``weight``. More than :data:`MAX_RANGES` ranges are an error.

    A row is drawn with a probability proportional to its weight, and stands for the weight of
    the rows that were not drawn. A key that holds more than one range's share comes out as a
    boundary more than once; :func:`range_of` deals its rows over all of those ranges.
    """
    if ranges > MAX_RANGES:
        raise ValueError(f"no more than {MAX_RANGES} ranges")
    total = df.agg(F.sum(weight)).first()[0]
    if not total or ranges < 2:
        return []
    step = total / (ranges * SAMPLES_PER_RANGE)
    drawn = (
        df.filter(F.col(key).isNotNull() & (hashed_fraction(F.col(key), F.col(tie)) * F.lit(float(step)) < F.col(weight)))
        .select(key, F.greatest(F.col(weight).cast("double"), F.lit(float(step))))
        .collect()
    )
    drawn.sort(key=lambda row: row[0])
    reached, so_far = [], 0.0
    for row in drawn:
        so_far += row[1]
        reached.append(so_far)
    return [drawn[bisect_left(reached, so_far * i / ranges)][0] for i in range(1, ranges)] if drawn else []


def _longs(values: list[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<bigint>")


def _count_below(values: Column, key: Column) -> Column:
    return F.size(F.filter(values, lambda bound: bound < key))


def range_of(key: Column, tie: Column, bounds: list[int]) -> Column:
    """The number of the range that holds ``key``: range i ends with boundary i. Rows of a key
    that is a boundary several times are dealt over its ranges by ``tie``. Null keys are in
    range 0. The boundaries are searched in two steps, blocks first."""
    if not bounds:
        return F.lit(0)
    width = isqrt(len(bounds)) + 1
    blocks = [bounds[i : i + width] for i in range(0, len(bounds), width)]
    block = _count_below(_longs([b[-1] for b in blocks]), key)
    inside = F.coalesce(F.get(F.array(*[_longs(b) for b in blocks]), block), _longs([]))
    place = block * width + _count_below(inside, key)
    repeated = {b: n for b, n in Counter(bounds).items() if n > 1}
    if repeated:
        copies = F.create_map(*[F.lit(x).cast("long") for item in repeated.items() for x in item])
        place = place + F.pmod(F.xxhash64(tie), F.coalesce(copies[key], F.lit(1)))
    return F.coalesce(place, F.lit(0)).cast("int")
