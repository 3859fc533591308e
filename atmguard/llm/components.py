"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmguard.session import checkpoint_root


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """Each (``node``, ``near``) with ``least``, the smallest of ``node`` and all that is near it. The
    minimum is summed up before the shuffle, so a node with very many neighbours is no burden."""
    least = edges.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    return edges.join(least, "node")


def _each(edges: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """A row for each of the pairs of columns of every row."""
    ends = F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("near")) for a, b in pairs])
    return edges.select(F.inline(ends))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of ``edges``
    (``a``, ``b``; integers, in any direction). Nodes without a link to another one, and links with
    a null end, give no row. Every step is kept in the shared folder."""
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    edges = edges.filter("node > near").distinct().checkpoint()
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near")), F.sum("near")).first()
        if found == state:
            return edges.select("node", F.col("near").alias("component"))
        state = found
        large = _linked_to_least(_each(edges, ("node", "near"), ("near", "node"))).filter("near > node")
        small = _linked_to_least(_each(large, ("near", "least")).distinct())
        edges = _each(small, ("node", "least"), ("near", "least")).filter("node > near").distinct().checkpoint()
