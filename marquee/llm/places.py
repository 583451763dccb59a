"""Consecutive numbers for rows that are sorted over many partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import broadcast_if_small


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with ``at``, their place in their ``group`` by ``order`` from 0, and ``of``, the size of that group.

    A large group spreads over many partitions; only the row counts of each
    partition are added up. ``group`` must not be null.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("part", F.shiftright("row", 33))
    counts = placed.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    counts = counts.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("of")).checkpoint()
    return placed.join(broadcast_if_small(counts), [group, "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")
