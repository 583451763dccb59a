"""Structured Streaming jobs over the ratings feed.

Each job reads the feed table (a Parquet file or folder of files) as a file
stream, processes everything available, and stops; its checkpoint and
outputs live in ``out`` (a fresh folder below the shared folder when not
given). Running the job again with the same ``out`` after new files arrive
resumes from the checkpoint: nothing is lost and nothing counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import tables
from marquee.session import job_dir
from marquee.streaming import ratings_stream as rs


def _source(folder: str) -> str:
    return tables.table_path(folder, tables.RATINGS)


def stream_ingest_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean feed rows appended to the ratings table; rejected rows quarantined with their reason."""
    return rs.ingest(spark, _source(folder), out or job_dir(spark, "stream_ingest_ratings"))


def stream_latest_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The current rating of each user and movie, merged batch by batch into a persistent table."""
    return rs.latest(spark, _source(folder), out or job_dir(spark, "stream_latest_ratings"))


def stream_movie_daily_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ratings and mean rating per UTC day of the rating's own time and movie."""
    counts, _ = rs.daily_counts(spark, _source(folder), out or job_dir(spark, "stream_daily_counts"))
    return counts


def stream_trending_movies_daily(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The ten most rated movies of every day, maintained from the daily counts."""
    _, trending = rs.daily_counts(spark, _source(folder), out or job_dir(spark, "stream_daily_counts"))
    return trending


def stream_user_sessions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each user's ratings grouped into sessions split by gaps of more than 30 minutes."""
    return rs.sessions(spark, _source(folder), out or job_dir(spark, "stream_user_sessions"))
