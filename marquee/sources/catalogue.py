"""The movie catalogue export: typed columns, one line per id, validation.

The export may repeat an id on several lines and may carry ids that are not
numbers. A usable id is 1 to 18 ASCII digits; among the lines of one id the
earliest line of the export (smallest ``line_no``) is kept, whatever the file
or partition order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from marquee.functions.dates import DIGITS_ID, ISO_DATE, catalogue_id, parse_date
from marquee.functions.literals import is_list_literal, literal_names
from marquee.operators.dedupe import keep_first
from marquee.sources.typed import read_typed

_TEXT = (
    "adult belongs_to_collection genres homepage id imdb_id original_language original_title overview "
    "poster_path production_companies production_countries release_date spoken_languages status tagline "
    "title video"
).split()
_NUMBERS = ["budget", "popularity", "revenue", "runtime", "vote_average", "vote_count"]

# Declared schema of the export; every column but line_no is nullable text or a number.
CATALOGUE_SCHEMA = StructType(
    [StructField("line_no", LongType(), False)]
    + [StructField(c, DoubleType() if c in _NUMBERS else StringType(), True) for c in sorted(_TEXT + _NUMBERS)]
)

LIST_COLUMNS = ["genres", "production_companies", "production_countries", "spoken_languages"]

# The release statuses the export may carry.
KNOWN_STATUSES = ["Released", "Rumored", "Post Production", "In Production", "Planned", "Canceled"]

TYPED_COLUMNS = [
    "tmdbId",
    "imdb_id",
    "title",
    "overview",
    "original_language",
    "status",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genre_names",
    "company_names",
]


def read_catalogue(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the export with the declared schema; in CSV, overviews may hold quoted line breaks."""
    return read_typed(spark, path, fmt, CATALOGUE_SCHEMA, multiline=True)


def with_tmdb_id(df: DataFrame) -> DataFrame:
    return df.withColumn("tmdbId", catalogue_id(F.col("id")))


def dedupe_catalogue(df: DataFrame) -> DataFrame:
    """One line per usable catalogue id: the earliest line; all raw columns kept."""
    keyed = with_tmdb_id(df).where(F.col("tmdbId").isNotNull())
    return keep_first(keyed, ["tmdbId"], "line_no")


def quarantined_lines(df: DataFrame) -> DataFrame:
    """Lines without a usable id, as given."""
    return df.where(~F.coalesce(F.col("id").rlike(DIGITS_ID), F.lit(False)))


def typed_catalogue(deduped: DataFrame) -> DataFrame:
    """Typed view of deduplicated lines: parsed date and the genre and company names."""
    return deduped.select(
        "tmdbId",
        "imdb_id",
        "title",
        "overview",
        "original_language",
        "status",
        parse_date("release_date").alias("release_date"),
        "popularity",
        "vote_average",
        "vote_count",
        literal_names("genres").alias("genre_names"),
        literal_names("production_companies").alias("company_names"),
    )


def validation_report(df: DataFrame) -> DataFrame:
    """Lines per (column, problem) over every line of the export.

    Problems: ``null`` for any column; ``not_digits`` for an id that is not 1
    to 18 digits; ``not_date`` for a release date that is not a valid
    ``YYYY-MM-DD`` date; ``not_list`` for list columns that are not a Python
    list of records; ``unknown_status``; ``repeated_id`` for every line whose
    id already occurred on an earlier line. A null counts only as ``null``.
    """
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("c"), F.lit("null").alias("p"))) for c in df.columns]
    checks.append(F.when(~F.col("id").rlike(DIGITS_ID), F.struct(F.lit("id").alias("c"), F.lit("not_digits").alias("p"))))
    date_ok = F.col("release_date").rlike(ISO_DATE) & parse_date("release_date").isNotNull()
    # A null date is only ``null``; without this guard ``null AND false`` would count it here too.
    bad_date = F.col("release_date").isNotNull() & ~date_ok
    checks.append(F.when(bad_date, F.struct(F.lit("release_date").alias("c"), F.lit("not_date").alias("p"))))
    for c in LIST_COLUMNS:
        checks.append(F.when(~is_list_literal(c), F.struct(F.lit(c).alias("c"), F.lit("not_list").alias("p"))))
    statuses = F.array(*[F.lit(s) for s in KNOWN_STATUSES])
    checks.append(
        F.when(~F.array_contains(statuses, F.col("status")), F.struct(F.lit("status").alias("c"), F.lit("unknown_status").alias("p")))
    )
    row_problems = (
        df.select(F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("x"))
        .groupBy(F.col("x.c").alias("column_name"), F.col("x.p").alias("problem"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    repeated = (
        with_tmdb_id(df)
        .where(F.col("tmdbId").isNotNull())
        .groupBy("tmdbId")
        .agg((F.count(F.lit(1)) - 1).alias("extra"))
        .agg(F.sum("extra").alias("lines"))
        .where(F.col("lines") > 0)
        .select(F.lit("id").alias("column_name"), F.lit("repeated_id").alias("problem"), F.col("lines").cast("bigint"))
    )
    return row_problems.unionByName(repeated)


def duplicate_ids(df: DataFrame) -> DataFrame:
    """Ids on two or more lines, their line count, first line and whether lines differ.

    Lines differ when any column other than ``line_no`` differs, two nulls
    counting as equal; the smallest and largest row of the other columns are
    compared, which needs no distinct aggregation.
    """
    others = [c for c in df.columns if c != "line_no"]
    row = F.struct(*others)
    return (
        with_tmdb_id(df)
        .where(F.col("tmdbId").isNotNull())
        .groupBy("tmdbId")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("line_no").alias("first_line"),
            F.min(row).alias("lo"),
            F.max(row).alias("hi"),
        )
        .where(F.col("lines") > 1)
        .select("tmdbId", "lines", "first_line", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differing"))
    )
