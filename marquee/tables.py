"""Access to the input tables of one data folder.

A folder holds one Parquet or headed CSV file (or folder of files) per table:
``movie_ratings``, ``movie_links``, ``movie_catalogue``, ``score_requests``
and ``stop_words``. Reads are lazy, so Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.catalogue import read_catalogue
from marquee.sources.ratings import LINKS_SCHEMA, PAIRS_SCHEMA, RATINGS_SCHEMA
from marquee.sources.sinks import exists
from marquee.sources.typed import read_typed

RATINGS = "movie_ratings"
LINKS = "movie_links"
CATALOGUE = "movie_catalogue"
REQUESTS = "score_requests"
STOP_WORDS = "stop_words"


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def find_table(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Path and format of a table: CSV if that is what the folder has, else Parquet."""
    as_csv = not exists(spark, table_path(folder, name)) and exists(spark, table_path(folder, name, "csv"))
    fmt = "csv" if as_csv else "parquet"
    return table_path(folder, name, fmt), fmt


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table with the columns it has."""
    return spark.read.parquet(table_path(folder, name))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_typed(spark, *find_table(spark, folder, RATINGS), RATINGS_SCHEMA)


def links(spark: SparkSession, folder: str) -> DataFrame:
    return read_typed(spark, *find_table(spark, folder, LINKS), LINKS_SCHEMA)


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_catalogue(spark, *find_table(spark, folder, CATALOGUE))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_typed(spark, *find_table(spark, folder, REQUESTS), PAIRS_SCHEMA)


def stop_words(spark: SparkSession, folder: str) -> list[str]:
    """The stop-word list, a small fixed-size table, as Python strings."""
    table = read_typed(spark, *find_table(spark, folder, STOP_WORDS), "word string")
    return sorted({r.word for r in table.where("word IS NOT NULL").collect()})
