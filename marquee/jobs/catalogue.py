"""Jobs over the catalogue export: cleaning, imputation, vocabularies and features.

Every job starts from the deduplicated catalogue (earliest line per usable
id). Only bounded vocabularies (top genres, top bigrams, top languages,
status and language codes) and one row of year statistics reach the driver;
everything per movie stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import tables
from marquee.functions.dates import parse_date
from marquee.functions.text import named
from marquee.operators.nearest_texts import nearest_texts, tf_idf
from marquee.plans import features as feat
from marquee.plans.clusters import cluster_movies as cluster_by_features
from marquee.plans.ratings_stats import movie_paths
from marquee.session import ensure_checkpoint_dir, job_dir
from marquee.sources.catalogue import (
    dedupe_catalogue as dedupe_lines,
    duplicate_ids,
    quarantined_lines,
    typed_catalogue,
    validation_report,
)
from marquee.sources.ratings import valid_ratings
from marquee.sources.sinks import write_csv, write_parquet


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_lines(tables.catalogue(spark, folder))


def dedupe_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """One row per usable catalogue id with the line number of its earliest line."""
    return _movies(spark, folder).select("tmdbId", "line_no")


def parse_genre_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per export line: the genre names of its Python-literal list and the record count."""
    return feat.genre_names(tables.catalogue(spark, folder))


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Times each genre name is listed across the deduplicated catalogue, ranked."""
    return feat.genre_counts(_movies(spark, folder))


def genre_flags(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 per movie and top-10 genre, by substring match on the raw genre text."""
    movies = _movies(spark, folder)
    return feat.genre_flags(movies, feat.top_genres(movies))


def release_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and latest known release year, and the dated and undated movie counts."""
    return feat.release_year_stats(_movies(spark, folder))


def year_in_text(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest year from 1930 to 2017 written in each movie's title or overview."""
    return feat.text_years(_movies(spark, folder))


def company_peer_mean_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean year of the dated company peers of each undated movie."""
    return feat.company_peer_mean_year(_movies(spark, folder))


def impute_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie's release date, missing ones filled by the four fallback rules."""
    return feat.impute_release_dates(_movies(spark, folder))


def release_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's (imputed) release year rounded to the nearest decade, halves to even."""
    return feat.release_decade(feat.impute_release_dates(_movies(spark, folder)))


def movies_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Movies per (imputed) release decade; undatable movies form a null decade."""
    decades = feat.release_decade(feat.impute_release_dates(_movies(spark, folder)))
    return decades.groupBy(F.col("year").alias("decade")).agg(F.count(F.lit(1)).alias("movies"))


def language_top_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most common original languages with their movie counts and rank."""
    return feat.language_top_counts(_movies(spark, folder))


def encode_language(spark: SparkSession, folder: str) -> DataFrame:
    """Top-20 languages kept, the rest (and null) bucketed as ``other``, coded in sorted order."""
    movies = _movies(spark, folder)
    return feat.encode_language(movies, *feat.fit_languages(movies))


def impute_encode_status(spark: SparkSession, folder: str) -> DataFrame:
    """Missing statuses filled with the most common one, then coded in sorted order."""
    movies = _movies(spark, folder)
    return feat.impute_encode_status(movies, feat.status_mode(movies))


def overview_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each overview as lower-case words without ASCII punctuation or stop words."""
    return feat.tokens(_movies(spark, folder), tables.stop_words(spark, folder))


def overview_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent word pairs of each movie's normalised overview."""
    return feat.overview_bigrams(_movies(spark, folder), tables.stop_words(spark, folder))


def bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every overview bigram, ranked by count then bigram."""
    return feat.bigram_counts(_movies(spark, folder), tables.stop_words(spark, folder))


def bigram_flags(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 per movie and top-13 bigram, by substring match on the normalised overview."""
    movies = _movies(spark, folder)
    vocab = feat.top_bigrams(movies, tables.stop_words(spark, folder))
    return feat.bigram_flags(movies, vocab)


def company_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movies per exact production company name, ranked."""
    return feat.company_movie_counts(_movies(spark, folder))


def catalogue_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines per (column, problem): nulls, malformed ids, dates, lists, statuses, repeats."""
    return validation_report(tables.catalogue(spark, folder))


def duplicate_catalogue_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on several export lines, their line count, first line and whether the lines differ."""
    return duplicate_ids(tables.catalogue(spark, folder))


def link_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue movie with the ratings-side ids of the links that reach it."""
    return feat.link_catalogue(_movies(spark, folder), tables.links(spark, folder))


def ingest_movie_catalogue(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed catalogue (one row per usable id) to ``out/catalogue``; lines without one to ``out/quarantine``."""
    out = out or job_dir(spark, "ingest_movie_catalogue")
    raw = tables.catalogue(spark, folder)
    write_parquet(typed_catalogue(dedupe_lines(raw)), f"{out}/catalogue", mode="overwrite")
    write_parquet(quarantined_lines(raw), f"{out}/quarantine", mode="overwrite")
    return spark.read.parquet(f"{out}/catalogue")


# ---------------------------------------------------------------- features and enrichment


#: Catalogue columns that the features are made from.
FEATURE_SOURCES = [
    "tmdbId",
    "imdb_id",
    "title",
    "overview",
    "genres",
    "production_companies",
    "original_language",
    "status",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
]


def movie_features(spark: SparkSession, folder: str) -> tuple[DataFrame, feat.Vocabulary]:
    """The wide feature table and the vocabulary fitted on the same catalogue, which is read and deduplicated once."""
    ensure_checkpoint_dir(spark)
    movies = _movies(spark, folder).select(*FEATURE_SOURCES).checkpoint()
    vocab = feat.fit_vocabulary(movies, tables.stop_words(spark, folder))
    return feat.build_features(movies, vocab), vocab


def build_movie_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One numeric feature set per movie, as ``(tmdbId, feature, value)`` rows.

    Writes the wide table (Parquet, and headed CSV derived from it) and the
    fitted vocabulary as JSON below ``out``, so later jobs reuse both.
    """
    out = out or job_dir(spark, "movie_features")
    wide, vocab = movie_features(spark, folder)
    write_parquet(wide, f"{out}/features", mode="overwrite")
    written = spark.read.parquet(f"{out}/features")
    write_csv(written, f"{out}/features_csv", mode="overwrite")
    feat.save_vocabulary(vocab, feat.status_codes(_movies(spark, folder)), out)
    return feat.features_long(written, vocab)


def encode_new_movies(spark: SparkSession, folder: str, cutoff: str = "2010-01-01", out: str | None = None) -> DataFrame:
    """Features of the movies released on or after ``cutoff`` by the vocabularies of all others.

    A model trained on the earlier movies can then use the new ones: the vocabularies are fitted on the earlier movies,
    saved below ``out``, and read back to encode the new ones.
    """
    ensure_checkpoint_dir(spark)
    out = out or job_dir(spark, "encode_new_movies")
    movies = _movies(spark, folder).select(*FEATURE_SOURCES).checkpoint()
    is_new = F.coalesce(parse_date("release_date") >= F.lit(cutoff).cast("date"), F.lit(False))
    known = movies.where(~is_new)
    feat.save_vocabulary(feat.fit_vocabulary(known, tables.stop_words(spark, folder)), feat.status_codes(known), out)
    return feat.features_long(*feat.encode_new_movies(movies.where(is_new), *feat.load_vocabulary(spark, out)))


def cluster_movies(spark: SparkSession, folder: str, k: int = 10, seed: int = 42) -> DataFrame:
    """``k`` clusters of movies with similar features: ``tmdbId, cluster, distance`` from the cluster's centre."""
    wide, vocab = movie_features(spark, folder)
    return cluster_by_features(wide.checkpoint(), [*feat.BASE_FEATURES, *vocab.flag_columns()], k, seed)


def neighbours_of_unrated_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each movie without a valid rating, the ``k`` rated movies with the most similar overview.

    Nobody can be recommended an unrated movie by its ratings; its neighbours' ratings can stand in for them.
    """
    ensure_checkpoint_dir(spark)
    movies = _movies(spark, folder).select("tmdbId", "overview").checkpoint()
    paths = movie_paths(tables.links(spark, folder), movies)
    rated = paths.join(valid_ratings(tables.ratings(spark, folder)), "movieId", "left_semi").select(F.col("tmdbId").alias("id")).distinct().checkpoint()
    texts = feat.tokens(movies, tables.stop_words(spark, folder)).withColumnRenamed("tmdbId", "id")
    unrated = movies.select(F.col("tmdbId").alias("id")).join(rated, "id", "left_anti")
    near = nearest_texts(tf_idf(texts), unrated, rated, k)
    return near.select(F.col("id").alias("tmdbId"), "rank", F.col("other").alias("similar_tmdbId"), "similarity")


ENRICHED_COLUMNS = [
    "userId",
    "movieId",
    "rating",
    "timestamp",
    "tmdbId",
    "imdbId",
    "popularity",
    "vote_average",
    "vote_count",
    "status",
    "original_language_enc",
    "year",
]


def linked_features(spark: SparkSession, folder: str) -> tuple[DataFrame, feat.Vocabulary]:
    """The features of every movie that ratings can name, by ``movieId``, with its link ids."""
    wide, vocab = movie_features(spark, folder)
    links = tables.links(spark, folder).where(F.col("tmdbId").isNotNull()).select("movieId", "imdbId", "tmdbId")
    return links.join(wide.drop("imdb_id", "release_date"), "tmdbId"), vocab


def enriched_ratings(spark: SparkSession, folder: str) -> tuple[DataFrame, feat.Vocabulary]:
    """Every ratings row with its link ids and all movie features, flags included.

    Links are joined to the features first, so a link without a catalogue movie
    gives no ids, and the feed is joined once, on ``movieId``, which is unique
    among the links. The planner broadcasts that per-movie side when its size
    allows; otherwise adaptive skew handling splits the blockbuster's partition.
    """
    linked, vocab = linked_features(spark, folder)
    joined = tables.ratings(spark, folder).join(linked, "movieId", "left")
    return joined.select(*ENRICHED_COLUMNS, *map(named, vocab.flag_columns())), vocab


def enrich_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Movie features attached to every rating; the full table, flags included, as headed CSV in gzip."""
    out = out or job_dir(spark, "enrich_ratings")
    enriched, _ = enriched_ratings(spark, folder)
    write_parquet(enriched, f"{out}/enriched", mode="overwrite")
    written = spark.read.parquet(f"{out}/enriched")
    write_csv(written, f"{out}/enriched_csv", mode="overwrite", compression="gzip")
    return written.select(*ENRICHED_COLUMNS)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the input tables (registered as views under their
# table names) that state what some of the jobs above return. The tests run
# them next to the Spark jobs and compare the results.

DEDUPE_CATALOGUE_SQL = """
SELECT CAST(id AS BIGINT) AS tmdbId, min(line_no) AS line_no
FROM movie_catalogue WHERE regexp_full_match(id, '[0-9]{1,18}')
GROUP BY 1
"""

DUPLICATE_CATALOGUE_IDS_SQL = """
WITH lines AS (
  SELECT CAST(id AS BIGINT) AS tmdbId, * EXCLUDE (line_no), line_no
  FROM movie_catalogue WHERE regexp_full_match(id, '[0-9]{1,18}')
), variants AS (
  SELECT DISTINCT * EXCLUDE (line_no) FROM lines
)
SELECT l.tmdbId, count(*) AS lines, min(line_no) AS first_line,
       (SELECT count(*) FROM variants v WHERE v.tmdbId = l.tmdbId) > 1 AS differing
FROM lines l GROUP BY l.tmdbId HAVING count(*) > 1
"""

LANGUAGE_TOP_COUNTS_SQL = """
WITH kept AS (
  SELECT c.original_language
  FROM movie_catalogue c
  JOIN (SELECT min(line_no) AS line_no FROM movie_catalogue
        WHERE regexp_full_match(id, '[0-9]{1,18}') GROUP BY CAST(id AS BIGINT)) d USING (line_no)
), counted AS (
  SELECT original_language, count(*) AS movies FROM kept
  WHERE original_language IS NOT NULL GROUP BY 1
)
SELECT original_language, movies,
       CAST(row_number() OVER (ORDER BY movies DESC, original_language) AS INTEGER) AS rank
FROM counted ORDER BY rank LIMIT 20
"""

RELEASE_YEAR_STATS_SQL = """
WITH kept AS (
  SELECT c.release_date
  FROM movie_catalogue c
  JOIN (SELECT min(line_no) AS line_no FROM movie_catalogue
        WHERE regexp_full_match(id, '[0-9]{1,18}') GROUP BY CAST(id AS BIGINT)) d USING (line_no)
), dated AS (
  SELECT CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN year(try_strptime(release_date, '%Y-%m-%d')) END AS y
  FROM kept
)
SELECT avg(y) AS mean_year, CAST(max(y) AS INTEGER) AS max_year,
       count(y) AS dated, count(*) - count(y) AS undated
FROM dated
"""

LINK_CATALOGUE_SQL = """
WITH movies AS (
  SELECT CAST(id AS BIGINT) AS tmdbId FROM movie_catalogue
  WHERE regexp_full_match(id, '[0-9]{1,18}') GROUP BY 1
)
SELECT m.tmdbId, l.movieId, l.imdbId
FROM movies m LEFT JOIN (SELECT * FROM movie_links WHERE tmdbId IS NOT NULL) l USING (tmdbId)
"""
