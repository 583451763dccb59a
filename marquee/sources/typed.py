"""Reading a table with the columns and types that a schema declares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType

from marquee.sources.records import read_csv_records
from marquee.sources.sinks import CSV_OPTIONS


def converted(c: Column, of: DataType, to: DataType) -> Column:
    """The value as another type, or null. Whole numbers in text may be written as decimals and keep every digit."""
    if isinstance(of, StringType) and isinstance(to, LongType):
        exact = c.try_cast("decimal(38,18)")
        return F.when(exact == exact.try_cast(to), exact.try_cast(to))
    return c.try_cast(to)


def read_typed(spark: SparkSession, path: str, fmt: str, schema: StructType | str, *, multiline: bool = False) -> DataFrame:
    """The declared columns, found by name whatever their order; a value that doesn't fit its type is null.

    CSV files need a header and are read as text first; an empty value there is null. With ``multiline``,
    quoted values may hold line breaks.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if fmt == "csv":
        table = read_csv_records(spark, path) if multiline else spark.read.options(**CSV_OPTIONS).csv(path)
    else:
        table = spark.read.format(fmt).load(path)
    return table.select(*(converted(F.col(f.name), table.schema[f.name].dataType, f.dataType).alias(f.name) for f in schema.fields))
