"""Dealing records into shards of near equal size by sampled splitters.

A size-weighted sample of the keys gives the boundaries of many small key ranges, the rows are
partitioned by range and summed within each, and the running total over all ranges cuts the
shards. The sample only decides how the work is spread: the cuts themselves are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmguard.llm.keyranges import MAX_RANGES, default_ranges, range_of, sample_bounds
from atmguard.session import checkpoint_root

# Rows of one key stay in one shard while they hold no more than this share of a shard.
WHOLE_KEY_SHARE = 0.02


def shard_by_size(df: DataFrame, key: str, tie: str, size: str, shards: int, ranges: int | None = None) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1, near equal sums of ``size``) and ``slot`` (the
    row's place in its shard, gapless from 0), in the order of ``key``, then ``tie``.

    ``key`` is an integer column, ``size`` a positive one; ``tie`` tells rows of one key apart.
    Null keys come first. Rows of one key share a shard unless they hold more than
    :data:`WHOLE_KEY_SHARE` of one; larger keys are cut where a shard is full. ``ranges`` is
    the number of pieces that are worked on at once. An empty table gives an empty result.
    Columns of ``df`` named ``shard`` or ``slot`` are replaced. Pass few columns: the rows are
    shuffled once and kept in the shared folder; :func:`write_shards` moves whole records.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    df = df.drop("shard", "slot")
    ranges = ranges or min(MAX_RANGES, max(4 * shards, default_ranges(spark)))
    # The caller's columns travel in one, so that none can clash with a working name.
    rows = df.select(F.col(key).alias("key"), F.col(tie).alias("tie"), F.col(size).alias("size"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    bounds = sample_bounds(rows, "key", "size", "tie", ranges)
    placed = rows.withColumn("range", range_of(F.col("key"), F.col("tie"), bounds))

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    total = sums.agg(F.sum("bytes")).first()[0] or 1
    starts = sums.select(
        "range",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )

    ordered = Window.partitionBy("range").orderBy("key", "tie")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    one_key = Window.partitionBy("range", "key")
    numbered = (
        placed.withColumn("start", F.sum("size").over(upto) - F.col("size"))
        .withColumn("place", F.row_number().over(ordered) - 1)
        .withColumn("key_start", F.min("start").over(one_key))
        .withColumn("key_bytes", F.sum("size").over(one_key))
        .join(F.broadcast(starts), "range")  # one row for each range
    )
    whole = F.col("key_bytes") <= F.lit(WHOLE_KEY_SHARE * total / shards)
    middle = F.col("bytes_before") + F.when(whole, F.col("key_start") + F.col("key_bytes") / 2).otherwise(F.col("start") + F.col("size") / 2)
    cut = numbered.select(
        "row",
        F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(total))).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("place")).alias("place"),
    ).checkpoint()
    firsts = cut.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    return cut.join(F.broadcast(firsts), "shard").select("row.*", "shard", (F.col("place") - F.col("first")).cast("long").alias("slot"))


def write_shards(records: DataFrame, assigned: DataFrame, on: str, path: str) -> None:
    """Writes whole records into one folder for each shard. ``assigned`` comes from
    :func:`shard_by_size` and ``on`` is a column that identifies a record in both."""
    (
        records.drop("shard", "slot")
        .join(assigned.select(on, "shard", "slot"), on)
        .write.partitionBy("shard")
        .parquet(path)
    )
