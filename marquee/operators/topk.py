"""Ranking operators: top-k overall, top-k per group, and a full global rank.

* :func:`top_k` keeps ``k`` rows overall; Spark plans it as a per-partition
  bounded sort plus one small merge (``TakeOrderedAndProject``).
* :func:`top_k_per_group` ranks within groups in two phases, so that a group
  holding a large share of the rows is ranked by many tasks. For a small ``k``,
  Spark itself keeps ``k`` rows of a group in each task before it shuffles them.
  For a large one, rows are first spread over ``salt`` sub-groups and cut to
  ``k`` there; only ``k * salt`` candidates per group reach the final ranking.
* :func:`global_rank` numbers every row by a total order without funnelling
  many rows through one task: a range-partitioned sort is cut from its lineage,
  partition sizes (one number per partition) give each partition its offset.
  A few thousand rows are sorted by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir


#: Below this ``k``, Spark limits the rows of each group before the shuffle.
LARGE_K = 1000


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank."""
    rows = df.orderBy(*order).limit(k)
    return rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_of: Column | None = None,
    salt: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group by ``order`` (a total order), ranked 1..k."""
    if salt_of is not None and salt > 1 and k >= LARGE_K:
        bucket = F.pmod(F.xxhash64(salt_of), F.lit(salt))
        part = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = (
            df.withColumn("_salt", bucket)
            .withColumn("_r", F.row_number().over(part))
            .where(F.col("_r") <= k)
            .drop("_salt", "_r")
        )
    final = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)


#: Rows that one task may rank.
FEW_ROWS = 10_000


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number every row 1..n by ``order`` (which must be a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.checkpoint()
    if partitions is None and df.limit(FEW_ROWS + 1).count() <= FEW_ROWS:
        return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    offsets, total = [], 0
    for pid, n in sorted(ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()):
        offsets.append((pid, total))
        total += n
    before = F.broadcast(spark.createDataFrame(offsets, "_pid int, _before bigint"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    ranked = ordered.join(before, "_pid").withColumn(rank_col, (F.col("_before") + local + 1).cast("int"))
    return ranked.drop("_pid", "_pos", "_before")
