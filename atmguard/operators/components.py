"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmguard.session import checkpoint_root, not_broadcast


def _both_ways(links: DataFrame) -> DataFrame:
    ends = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")), F.struct(F.col("b").alias("node"), F.col("a").alias("near")))
    return links.select(F.inline(ends))


def first_linked(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the least node that it is linked with over any number of ``links`` (``a``, ``b``, of
    any type that can be ordered). Nodes without a link to another one give no row.

    In each step every node takes over the least name known among its neighbours, and the name that this one
    had itself taken over. Chains get shorter by half each time. All steps are kept in the shared folder."""
    checkpoint_root(links.sparkSession)
    links = not_broadcast(_both_ways(links.filter("a != b")).distinct().checkpoint())
    names = links.groupBy("node").agg(F.least("node", F.min("near")).alias("first")).checkpoint()
    while True:
        of_near = names.select(F.col("node").alias("near"), F.col("first").alias("near_first"))
        seen = links.join(of_near, "near").groupBy("node").agg(F.min("near_first").alias("seen"))
        taken = not_broadcast(names).join(seen, "node").select("node", F.least("first", "seen").alias("first"), F.col("first").alias("before"))
        further = taken.select(F.col("node").alias("first"), F.col("first").alias("next"))
        found = taken.join(not_broadcast(further), "first").select("node", F.least("first", "next").alias("first"), "before").checkpoint()
        if found.filter("first != before").isEmpty():
            return found.select("node", "first")
        names = found.select("node", "first")
