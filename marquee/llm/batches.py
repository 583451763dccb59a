"""How many texts reach a Python worker at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Let Arrow batches hold 4 MB in this session, unless it sets a limit of its own.

    Executors keep a batch several times over: on the way out, as Python
    strings, and as results. Spark's own limit is 64 MB for each of them.
    """
    if _LIMIT not in spark.conf.getAll:
        spark.conf.set(_LIMIT, str(BATCH_BYTES))
