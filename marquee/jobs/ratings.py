"""Jobs over the ratings feed: validation, ingest, current ratings and statistics.

Every statistic is one aggregation with map-side combining, so the shuffle
carries one partial row per group and task. Joins to the catalogue first
reduce the ratings to one row per movie, so the feed itself is never joined
or exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import tables
from marquee.operators.latest import LatestRatingsTable
from marquee.plans import ratings_stats as stats
from marquee.plans.recommender import cold_start_categories, split_usable
from marquee.session import job_dir
from marquee.sources.catalogue import dedupe_catalogue
from marquee.sources.ratings import PAIRS_SCHEMA, clean_ratings, quarantined_ratings, validation_counts
from marquee.sources.sinks import write_json_report, write_parquet
from marquee.plans.features import impute_release_dates, release_decade

DEFAULT_SEED = 42


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: valid rating count, distinct raters, mean, population spread, range."""
    return stats.movie_rating_stats(tables.ratings(spark, folder))


def user_activity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: valid ratings, distinct movies, mean rating, first and last rating time."""
    return stats.user_activity_stats(tables.ratings(spark, folder))


def rating_value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw rating value, bad and null values included, flagged valid or not."""
    return stats.rating_value_histogram(tables.ratings(spark, folder))


def ratings_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings, distinct raters and mean rating per UTC calendar month."""
    return stats.ratings_per_month(tables.ratings(spark, folder))


def ratings_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows per outcome: ``clean`` or the first failed check."""
    return validation_counts(tables.ratings(spark, folder))


def rating_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of predicting the overall mean and of predicting each movie's mean."""
    return stats.rating_baselines(tables.ratings(spark, folder))


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings and mean rating per catalogue genre, through the link table."""
    movies = dedupe_catalogue(tables.catalogue(spark, folder))
    return stats.genre_rating_stats(tables.ratings(spark, folder), tables.links(spark, folder), movies)


def user_genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's valid ratings and mean rating per catalogue genre, to seed genre-aware recommendations."""
    movies = dedupe_catalogue(tables.catalogue(spark, folder))
    return stats.user_genre_affinity(tables.ratings(spark, folder), tables.links(spark, folder), movies)


def movie_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's mean rating in both halves of the feed's time span, to flag movies whose reception changed."""
    return stats.movie_rating_drift(tables.ratings(spark, folder))


def catalogue_feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the share of rated movies and of ratings with catalogue features, to watch the links decay."""
    movies = dedupe_catalogue(tables.catalogue(spark, folder))
    return stats.catalogue_feature_coverage(tables.ratings(spark, folder), tables.links(spark, folder), movies)


def repair_movie_links(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the links table with missing and dead catalogue ids repaired through the external id."""
    repaired = stats.repair_movie_links(tables.links(spark, folder), dedupe_catalogue(tables.catalogue(spark, folder)))
    path = f"{out or job_dir(spark, 'repair_movie_links')}/links"
    write_parquet(repaired, path, mode="overwrite")
    return spark.read.parquet(path)


def decade_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings and mean rating per (imputed) release decade of the rated movie."""
    movies = dedupe_catalogue(tables.catalogue(spark, folder))
    decades = release_decade(impute_release_dates(movies))
    return stats.decade_rating_stats(tables.ratings(spark, folder), tables.links(spark, folder), movies, decades)


def series_reception(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of each film series from part to part, in order of release."""
    movies = dedupe_catalogue(tables.catalogue(spark, folder))
    return stats.series_reception(tables.ratings(spark, folder), tables.links(spark, folder), movies)


def top_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 best-rated movies with at least 100 valid ratings, with their titles."""
    movies = dedupe_catalogue(tables.catalogue(spark, folder))
    return stats.top_rated_movies(tables.ratings(spark, folder), tables.links(spark, folder), movies)


def unlinked_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movies that reach no catalogue movie, with the reason and rating count."""
    movies = dedupe_catalogue(tables.catalogue(spark, folder))
    return stats.unlinked_ratings(tables.ratings(spark, folder), tables.links(spark, folder), movies)


def cold_start_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requested pairs per category: null_id, cold_both, cold_user, cold_movie or known."""
    return cold_start_categories(tables.requests(spark, folder), tables.ratings(spark, folder))


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raters per movie from mergeable HLL sketches."""
    return stats.approx_distinct_raters(tables.ratings(spark, folder))


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and the 90th percentile of the valid ratings."""
    return stats.approx_rating_quantiles(tables.ratings(spark, folder))


def approx_heavy_hitter_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies holding at least 1% of the valid ratings."""
    return stats.heavy_hitter_movies(tables.ratings(spark, folder))


# ---------------------------------------------------------------- ingest


def ingest_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate the feed: clean rows to ``out/clean``, rejected rows and reasons to ``out/quarantine``.

    A report of both counts goes to ``out/report``; the clean table is returned.
    """
    out = out or job_dir(spark, "ingest_ratings")
    raw = tables.ratings(spark, folder)
    write_parquet(clean_ratings(raw), f"{out}/clean", mode="overwrite")
    write_parquet(quarantined_ratings(raw), f"{out}/quarantine", mode="overwrite")
    clean = spark.read.parquet(f"{out}/clean")
    rejected = spark.read.parquet(f"{out}/quarantine")
    write_json_report(spark, {"clean_rows": clean.count(), "rejected_rows": rejected.count()}, f"{out}/report")
    return clean


def ingest_links(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Links that carry a catalogue id, written to ``out/links``."""
    out = out or job_dir(spark, "ingest_links")
    kept = tables.links(spark, folder).where(F.col("tmdbId").isNotNull()).select("movieId", "imdbId", "tmdbId")
    write_parquet(kept, f"{out}/links", mode="overwrite")
    return spark.read.parquet(f"{out}/links")


def ingest_score_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Requested pairs naming both a user and a movie; the dropped count goes to ``out/report``."""
    out = out or job_dir(spark, "ingest_score_requests")
    raw = tables.requests(spark, folder).select(*[F.col(f.name).cast(f.dataType) for f in PAIRS_SCHEMA.fields])
    has_ids = F.col("userId").isNotNull() & F.col("movieId").isNotNull()
    write_parquet(raw.where(has_ids), f"{out}/requests", mode="overwrite")
    kept = spark.read.parquet(f"{out}/requests")
    dropped = raw.where(~has_ids).count()
    write_json_report(spark, {"kept_rows": kept.count(), "dropped_null_id_rows": dropped}, f"{out}/report")
    return kept


def upsert_latest_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the feed into a persistent current-ratings table (latest rating wins).

    The table starts empty in a fresh folder unless ``out`` names an existing
    one. The feed is applied as one batch; applying it again is a no-op.
    """
    table = LatestRatingsTable(spark, out or job_dir(spark, "latest_ratings"))
    batch = table.latest_version()
    version = 0 if batch is None else batch + 1
    return table.merge(clean_ratings(tables.ratings(spark, folder)), version=version)


# ---------------------------------------------------------------- splits


def hash_split_ratings(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Usable rows tagged ``train`` (85%) or ``test`` (15%) by a seeded hash of (user, movie)."""
    return split_usable(tables.ratings(spark, folder), seed)


def split_summary(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows and mean rating of each side of the split."""
    return (
        hash_split_ratings(spark, folder, seed)
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("rating").alias("mean_rating"))
    )



# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the input tables (registered as views under their
# table names) that state what some of the jobs above return. The tests run
# them next to the Spark jobs and compare the results.

MOVIE_RATING_STATS_SQL = """
SELECT movieId, count(*) AS ratings, count(DISTINCT userId) AS raters,
       avg(rating) AS mean_rating, stddev_pop(rating) AS stddev_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM movie_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
GROUP BY movieId
"""

USER_ACTIVITY_STATS_SQL = """
WITH timed AS (
  SELECT userId, movieId, rating,
         CASE WHEN regexp_full_match("timestamp", '[0-9]+')
                THEN make_timestamp(try_cast("timestamp" AS BIGINT) * 1000000)
              WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS t
  FROM movie_ratings
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
)
SELECT userId, count(*) AS ratings, count(DISTINCT movieId) AS movies, avg(rating) AS mean_rating,
       min(t) AS first_at, max(t) AS last_at
FROM timed GROUP BY userId
"""

RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS rows, coalesce(rating BETWEEN 0.5 AND 5.0, false) AS valid
FROM movie_ratings GROUP BY rating
"""

RATINGS_PER_MONTH_SQL = """
WITH timed AS (
  SELECT userId, rating,
         CASE WHEN regexp_full_match("timestamp", '[0-9]+')
                THEN make_timestamp(try_cast("timestamp" AS BIGINT) * 1000000)
              WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS t
  FROM movie_ratings
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
)
SELECT CAST(date_trunc('month', t) AS DATE) AS month, count(*) AS ratings,
       count(DISTINCT userId) AS raters, avg(rating) AS mean_rating
FROM timed WHERE t IS NOT NULL GROUP BY 1
"""

RATINGS_VALIDATION_REPORT_SQL = """
WITH checked AS (
  SELECT CASE WHEN movieId IS NULL THEN 'null_movie'
              WHEN rating IS NULL THEN 'null_rating'
              WHEN NOT (rating BETWEEN 0.5 AND 5.0) THEN 'rating_range'
              WHEN NOT (regexp_full_match(coalesce("timestamp", ''), '[0-9]+')
                        OR try_strptime(CASE WHEN regexp_full_match("timestamp",
                             '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN "timestamp" END,
                             '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_timestamp'
              ELSE 'clean' END AS outcome
  FROM movie_ratings
)
SELECT outcome, count(*) AS rows FROM checked GROUP BY outcome
"""

INGEST_RATINGS_SQL = """
WITH timed AS (
  SELECT userId, movieId, rating,
         CASE WHEN regexp_full_match("timestamp", '[0-9]+')
                THEN make_timestamp(try_cast("timestamp" AS BIGINT) * 1000000)
              WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS rated_at
  FROM movie_ratings
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
)
SELECT userId, movieId, rating, rated_at FROM timed WHERE rated_at IS NOT NULL
"""

UPSERT_LATEST_RATINGS_SQL = """
WITH timed AS (
  SELECT userId, movieId, rating,
         CASE WHEN regexp_full_match("timestamp", '[0-9]+')
                THEN make_timestamp(try_cast("timestamp" AS BIGINT) * 1000000)
              WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS rated_at
  FROM movie_ratings
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY rated_at DESC, rating DESC) AS rn
  FROM timed WHERE rated_at IS NOT NULL
)
SELECT userId, movieId, rating, rated_at FROM ranked WHERE rn = 1
"""

RATING_BASELINES_SQL = """
WITH usable AS (
  SELECT movieId, rating, avg(rating) OVER (PARTITION BY movieId) AS movie_mean
  FROM movie_ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
)
SELECT count(*) AS rows, avg(rating) AS mean_rating, stddev_pop(rating) AS rmse_global_mean,
       sqrt(avg((rating - movie_mean) * (rating - movie_mean))) AS rmse_movie_mean
FROM usable
"""

COLD_START_REQUESTS_SQL = """
WITH usable AS (
  SELECT userId, movieId FROM movie_ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
), classified AS (
  SELECT CASE WHEN r.userId IS NULL OR r.movieId IS NULL THEN 'null_id'
              WHEN NOT ku AND NOT km THEN 'cold_both'
              WHEN NOT ku THEN 'cold_user'
              WHEN NOT km THEN 'cold_movie'
              ELSE 'known' END AS category
  FROM (SELECT *, userId IN (SELECT userId FROM usable) AS ku,
               movieId IN (SELECT movieId FROM usable) AS km
        FROM score_requests) r
)
SELECT category, count(*) AS requests FROM classified GROUP BY category
"""

INGEST_LINKS_SQL = """
SELECT movieId, imdbId, tmdbId FROM movie_links WHERE tmdbId IS NOT NULL
"""

INGEST_SCORE_REQUESTS_SQL = """
SELECT userId, movieId FROM score_requests WHERE userId IS NOT NULL AND movieId IS NOT NULL
"""

TOP_RATED_MOVIES_SQL = """
WITH stats AS (
  SELECT movieId, count(*) AS ratings, avg(rating) AS mean_rating
  FROM movie_ratings
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
  GROUP BY movieId HAVING count(*) >= 100
), movies AS (
  SELECT CAST(c.id AS BIGINT) AS tmdbId, c.title
  FROM movie_catalogue c
  JOIN (SELECT min(line_no) AS line_no FROM movie_catalogue
        WHERE regexp_full_match(id, '[0-9]{1,18}') GROUP BY CAST(id AS BIGINT)) d USING (line_no)
), titled AS (
  SELECT s.movieId, s.ratings, s.mean_rating, arg_min(m.title, m.tmdbId) AS title
  FROM stats s
  LEFT JOIN movie_links l ON l.movieId = s.movieId
  LEFT JOIN movies m ON m.tmdbId = l.tmdbId
  GROUP BY s.movieId, s.ratings, s.mean_rating
)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, ratings DESC, movieId) AS INTEGER) AS rank,
       movieId, title, ratings, mean_rating
FROM titled ORDER BY rank LIMIT 100
"""
