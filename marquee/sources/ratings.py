"""The raw ratings feed: declared schema, row validation, clean and quarantined rows.

A feed row is *clean* when it names a movie, carries a rating in
``[0.5, 5.0]`` and has a parsable time. Rejected rows keep their first failed
check as the reason, so every input row lands in exactly one of the two
outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from marquee.functions.dates import rating_time

RATINGS_SCHEMA = StructType(
    [
        StructField("userId", LongType(), True),
        StructField("movieId", LongType(), True),
        StructField("rating", DoubleType(), True),
        StructField("timestamp", StringType(), True),
    ]
)
PAIRS_SCHEMA = StructType([StructField("userId", LongType(), True), StructField("movieId", LongType(), True)])
LINKS_SCHEMA = StructType([StructField(c, LongType(), True) for c in ("movieId", "imdbId", "tmdbId")])

MIN_RATING = 0.5
MAX_RATING = 5.0

# Validation checks in the order they are applied; the first failure is the reason.
CHECK_ORDER = ("null_movie", "null_rating", "rating_range", "bad_timestamp")


def in_range(rating: Column) -> Column:
    return rating.between(MIN_RATING, MAX_RATING)


def valid_ratings(df: DataFrame) -> DataFrame:
    """Rows usable for statistics: movie and rating present, rating in range."""
    return df.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull() & in_range(F.col("rating")))


def usable_ratings(df: DataFrame) -> DataFrame:
    """Rows usable for model training: user, movie and rating all present."""
    return df.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col("rating").isNotNull())


def rejection_reason(df: DataFrame) -> Column:
    """The first failed check of a feed row, or null when it is clean."""
    t = rating_time(F.col("timestamp"))
    return (
        F.when(F.col("movieId").isNull(), F.lit("null_movie"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~in_range(F.col("rating")), F.lit("rating_range"))
        .when(t.isNull(), F.lit("bad_timestamp"))
    )


def classify(df: DataFrame) -> DataFrame:
    """Add ``rated_at`` (the parsed time) and ``reason`` (null for clean rows)."""
    return df.withColumns({"rated_at": rating_time(F.col("timestamp")), "reason": rejection_reason(df)})


def clean_ratings(df: DataFrame) -> DataFrame:
    """Clean rows with their parsed time; repeats are kept."""
    return classify(valid_ratings(df)).where(F.col("reason").isNull()).select("userId", "movieId", "rating", "rated_at")


def quarantined_ratings(df: DataFrame) -> DataFrame:
    """Rejected rows as given, with their reason."""
    return classify(df).where(F.col("reason").isNotNull()).select(*df.columns, "reason")


def validation_counts(df: DataFrame) -> DataFrame:
    """Rows per outcome: ``clean`` or the first failed check."""
    outcome = F.coalesce(rejection_reason(df), F.lit("clean"))
    return df.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def timed_valid_ratings(df: DataFrame) -> DataFrame:
    """Valid rows with their parsed time (null when the text is not a time)."""
    return valid_ratings(df).withColumn("rated_at", rating_time(F.col("timestamp")))
