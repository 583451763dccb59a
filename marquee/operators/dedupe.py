"""Keep the first row per key by an explicit order column.

Both operators aggregate per key rather than rank in a window, so Spark
combines rows map-side before the shuffle and never sorts a whole key group;
a key that holds a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``.

    ``order_col`` must be unique within a key (a line number, say) and keys
    must be non-null. The first value per key comes from a two-column
    aggregate, and the rows are then picked by a semi-join on the key and
    that value: the join hashes both columns, so a hot key is spread over
    many tasks, and Catalyst still prunes every column the caller does not
    read at the scan.
    """
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    return df.join(firsts, [*keys, order_col], "left_semi")


def keep_last(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order_cols`` tuple."""
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest])).alias("_last")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in [*order_cols, *rest]]).select(*df.columns)
