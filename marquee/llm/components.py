"""Connected components of a graph held as a DataFrame, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most narrow rows that are sent to every executor; longer tables are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Most entries of a list column, some 16 bytes each, that are sent along with them.
BROADCAST_ENTRIES = 8_000_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS, *, entries_of: str | None = None) -> DataFrame:
    """The table, marked for broadcast if it has at most ``rows`` rows. It should be checkpointed: it is counted here.

    If it has a list column, ``entries_of`` names it, and the entries have to be few enough too.
    """
    small = table.limit(rows + 1).count() <= rows
    if small and entries_of:
        small = (table.agg(F.sum(F.size(entries_of))).first()[0] or 0) <= BROADCAST_ENTRIES
    return F.broadcast(table) if small else table


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (columns ``a``, ``b``); the label is the smallest node of its component.

    Links are turned towards the smallest neighbour, first from the larger
    side, then from the smaller, until nothing moves. Each turn is one sort of
    the links by node, which spills for a node with very many, and the number
    of steps grows with the logarithm of a chain's length.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    lowest = F.min("b").over(Window.partitionBy("a"))
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.withColumn("low", F.least(lowest, "a")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = large.withColumn("low", lowest).select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = small.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    return labels.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
