"""Writers for the job outputs: Parquet tables, headed CSV and JSON reports.

Writes run in parallel, one file per task; ``single_file`` funnels the rows
through one task and is meant only for small hand-offs. A folder is complete
when Spark's ``_SUCCESS`` marker is in it, which restarted jobs use to skip
finished steps.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False, compression: str = "none") -> str:
    """Headed CSV that keeps white space and doubles embedded quotes."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path, compression=compression)
    return path


def write_json_report(spark: SparkSession, report: dict, path: str, mode: str = "overwrite") -> str:
    """Write a one-row report as JSON through Spark, so it lands on shared storage."""
    df = spark.createDataFrame([report])
    df.select(*sorted(report)).coalesce(1).write.mode(mode).json(path)
    return path


def read_json_report(spark: SparkSession, path: str) -> dict:
    rows = spark.read.json(path).collect()
    return rows[0].asDict() if rows else {}


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a plain file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
