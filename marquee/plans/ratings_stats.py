"""Statistics over the ratings feed, alone or joined to the catalogue.

All of them are single aggregations with map-side combining, so the shuffle
carries one partial row per group and task, not the ratings themselves.
Movie ``1`` alone holds about a tenth of the feed; per-movie groups are
therefore never collected, only reduced.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import month_start, parse_date, rating_time, utc_date
from marquee.functions.literals import literal_names, record_name
from marquee.operators.topk import top_k
from marquee.session import ensure_checkpoint_dir
from marquee.sources.ratings import in_range, timed_valid_ratings, usable_ratings, valid_ratings


#: Ratings that one task sorts or adds up, where a step keeps many groups in memory.
RATINGS_PER_PART = 1_000_000


def parts_of(rows: DataFrame) -> int:
    """How many partitions to deal the rows out to, so that a task's memory does not grow with the table."""
    return max(8, math.ceil(rows.count() / RATINGS_PER_PART))


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    return (
        valid_ratings(ratings)
        .groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count_distinct("userId").alias("raters"),
            F.avg("rating").alias("mean_rating"),
            F.coalesce(F.stddev_pop("rating"), F.lit(0.0)).alias("stddev_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    return (
        timed_valid_ratings(ratings)
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count_distinct("movieId").alias("movies"),
            F.avg("rating").alias("mean_rating"),
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
        )
    )


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    return (
        ratings.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("valid", F.coalesce(in_range(F.col("rating")), F.lit(False)))
    )


def ratings_per_month(ratings: DataFrame) -> DataFrame:
    timed = timed_valid_ratings(ratings).where(F.col("rated_at").isNotNull())
    return timed.groupBy(month_start("rated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("userId").alias("raters"),
        F.avg("rating").alias("mean_rating"),
    )


def rating_baselines(ratings: DataFrame) -> DataFrame:
    """Error of predicting the overall mean, and of predicting each movie's mean."""
    usable = usable_ratings(ratings)
    per_movie = usable.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("s"),
        F.sum(F.col("rating") * F.col("rating")).alias("ss"),
    )
    # Squared error around the movie mean: ss - s^2 / n, summed over movies.
    return per_movie.agg(
        F.sum("n").alias("rows"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
        F.sqrt(F.greatest(F.lit(0.0), F.sum("ss") / F.sum("n") - F.pow(F.sum("s") / F.sum("n"), 2))).alias("rmse_global_mean"),
        F.sqrt(F.greatest(F.lit(0.0), F.sum(F.col("ss") - F.col("s") * F.col("s") / F.col("n")) / F.sum("n"))).alias("rmse_movie_mean"),
    )


def movie_paths(links: DataFrame, movies_df: DataFrame) -> DataFrame:
    """``(movieId, tmdbId)`` for links whose catalogue id is a deduplicated catalogue movie."""
    good = links.where(F.col("tmdbId").isNotNull()).select("movieId", "tmdbId")
    return good.join(movies_df.select("tmdbId"), "tmdbId", "left_semi")


def genre_rating_stats(ratings: DataFrame, links: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Ratings and mean rating per genre; a rating counts once per distinct genre of its movie.

    Genres are exploded per movie (a small table) and the ratings are first
    reduced to a count and sum per movie, so the feed is never exploded.
    """
    per_movie = valid_ratings(ratings).groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    genres = movies_df.select("tmdbId", F.explode(F.array_distinct(literal_names("genres"))).alias("genre")).where(
        F.col("genre").isNotNull()
    )
    path = movie_paths(links, movies_df).join(genres, "tmdbId")
    return (
        per_movie.join(path, "movieId")
        .groupBy("genre")
        .agg(F.sum("n").alias("ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating"))
    )


def user_genre_affinity(ratings: DataFrame, links: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Ratings and mean rating per user and genre; a rating counts once per distinct genre of its movie."""
    genres = movies_df.select("tmdbId", F.explode(F.array_distinct(literal_names("genres"))).alias("genre")).where(
        F.col("genre").isNotNull()
    )
    # A user's ratings are brought together before they are spread over genres, so each task adds up few users.
    of_movie = movie_paths(links, movies_df).join(genres, "tmdbId").groupBy("movieId").agg(F.collect_list("genre").alias("genres"))
    by_user = valid_ratings(ratings).select("userId", "movieId", "rating").join(of_movie, "movieId").repartition(parts_of(ratings), "userId")
    return (
        by_user.select("userId", "rating", F.explode("genres").alias("genre"))
        .groupBy("userId", "genre")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    )


def movie_rating_drift(ratings: DataFrame) -> DataFrame:
    """Each movie's ratings before and from the midpoint of the feed's time span."""
    timed = valid_ratings(ratings).select("movieId", "rating", F.unix_seconds(rating_time("timestamp")).alias("at")).where("at IS NOT NULL")
    span = timed.agg((F.min("at") + F.max("at")).alias("ends"))
    late = F.col("at") * 2 >= F.col("ends")
    return (
        timed.crossJoin(F.broadcast(span))
        .groupBy("movieId")
        .agg(
            F.count(F.when(~late, 1)).alias("ratings_first"),
            F.avg(F.when(~late, F.col("rating"))).alias("mean_first"),
            F.count(F.when(late, 1)).alias("ratings_second"),
            F.avg(F.when(late, F.col("rating"))).alias("mean_second"),
        )
    )


def catalogue_feature_coverage(ratings: DataFrame, links: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Share of the movies and ratings of each year whose movie has catalogue features."""
    year = F.year(utc_date(rating_time("timestamp"))).alias("year")
    per_movie = ratings.where("movieId IS NOT NULL").select("movieId", year).where("year IS NOT NULL").groupBy("year", "movieId").count()
    covered = movie_paths(links, movies_df).select("movieId", F.lit(1).alias("covered")).distinct()
    has = F.coalesce("covered", F.lit(0))
    return (
        per_movie.join(covered, "movieId", "left")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.avg(has).alias("movie_share"),
            F.sum("count").alias("ratings"),
            (F.sum(has * F.col("count")) / F.sum("count")).alias("rating_share"),
        )
    )


def repair_movie_links(links: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Links with a live catalogue id kept, the others repaired through the external id where it leads to a movie."""
    known = movies_df.select(F.col("tmdbId").alias("live"))
    number = F.regexp_extract("imdb_id", r"^tt([0-9]{1,18})\z", 1)
    by_external = movies_df.select("tmdbId", F.when(number != "", number.cast("bigint")).alias("external")).groupBy("external").agg(F.min("tmdbId").alias("found"))
    joined = links.join(known, F.col("tmdbId") == F.col("live"), "left").join(by_external, F.col("imdbId") == F.col("external"), "left")
    outcome = F.when(F.col("live").isNotNull(), "kept").when(F.col("found").isNotNull(), "repaired").otherwise("unresolved")
    return joined.select("movieId", "imdbId", F.coalesce("live", "found").alias("tmdbId"), outcome.alias("outcome"))


def decade_rating_stats(ratings: DataFrame, links: DataFrame, movies_df: DataFrame, decades: DataFrame) -> DataFrame:
    """Ratings and mean rating per release decade of the reached catalogue movie."""
    per_movie = valid_ratings(ratings).groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    path = movie_paths(links, movies_df).join(decades.select("tmdbId", F.col("year").alias("decade")), "tmdbId")
    return (
        per_movie.join(path, "movieId")
        .groupBy("decade")
        .agg(F.sum("n").alias("ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating"))
    )


def movie_titles(links: DataFrame, movies_df: DataFrame) -> DataFrame:
    """``movieId, title`` of the rated side's movies that reach the catalogue."""
    reached = movie_paths(links, movies_df).join(movies_df.select("tmdbId", "title"), "tmdbId")
    return reached.groupBy("movieId").agg(F.min(F.struct("tmdbId", "title")).alias("t")).select("movieId", F.col("t.title").alias("title"))


def series_reception(ratings: DataFrame, links: DataFrame, movies_df: DataFrame) -> DataFrame:
    """``series, position, tmdbId, title, ratings, mean_rating, change``: how each part of a film series is received.

    Parts stand in order of their release; undated ones are left out. ``change`` is the difference to the part before,
    null where either has no valid rating.
    """
    parts = movies_df.select("tmdbId", "title", parse_date("release_date").alias("date"), record_name("belongs_to_collection").alias("series"))
    per_movie = valid_ratings(ratings).groupBy("movieId").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    reached = per_movie.join(movie_paths(links, movies_df), "movieId").groupBy("tmdbId").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    rated = parts.where("date IS NOT NULL AND series IS NOT NULL").join(reached, "tmdbId", "left").withColumn("mean_rating", F.col("s") / F.col("n"))
    in_order = Window.partitionBy("series").orderBy("date", "tmdbId")
    return rated.select(
        "series",
        F.row_number().over(in_order).alias("position"),
        "tmdbId",
        "title",
        F.coalesce("n", F.lit(0)).alias("ratings"),
        "mean_rating",
        (F.col("mean_rating") - F.lag("mean_rating").over(in_order)).alias("change"),
    )


def top_rated_movies(ratings: DataFrame, links: DataFrame, movies_df: DataFrame, min_ratings: int = 100, k: int = 100) -> DataFrame:
    stats = movie_rating_stats(ratings).where(F.col("ratings") >= min_ratings)
    best = top_k(stats, [F.col("mean_rating").desc(), F.col("ratings").desc(), F.col("movieId").asc()], k)
    return best.join(movie_titles(links, movies_df), "movieId", "left").select("rank", "movieId", "title", "ratings", "mean_rating")


def unlinked_ratings(ratings: DataFrame, links: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Rated movies that reach no catalogue features, with the reason and rating count."""
    per_movie = ratings.where(F.col("movieId").isNotNull()).groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"))
    known = movies_df.select("tmdbId").withColumn("_cat", F.lit(True))
    lk = links.select("movieId", "tmdbId", F.lit(True).alias("_link")).join(known, "tmdbId", "left")
    tagged = per_movie.join(lk, "movieId", "left")
    reason = (
        F.when(F.col("_link").isNull(), "no_link")
        .when(F.col("tmdbId").isNull(), "null_tmdb")
        .when(F.col("_cat").isNull(), "no_catalogue")
    )
    return tagged.select("movieId", reason.alias("reason"), "ratings").where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- sketches


def approx_distinct_raters(ratings: DataFrame, error: float = 0.01, exact_up_to: int = 100) -> DataFrame:
    """Distinct raters per movie, estimated within about ``error``; small counts are exact.

    The sketch keeps a maximum per register, so neither row order nor
    partitioning changes an estimate. Only the ratings of movies that may have
    at most ``exact_up_to`` raters are counted exactly.

    A sketch takes over 10 KB. Movies are therefore dealt out first, the most rated ones in several parts, so that a
    task holds the sketches of its own movies and not of all.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    valid = valid_ratings(ratings).select("movieId", "userId")
    sizes = valid.groupBy("movieId").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    many = sizes.where(F.col("rows") > exact_up_to).select("movieId", F.ceil(F.col("rows") / RATINGS_PER_PART).alias("_parts"))
    dealt = valid.join(many, "movieId").withColumn("_part", F.pmod(F.xxhash64("userId"), "_parts"))
    dealt = dealt.select("movieId", "userId", "_part").repartition(parts_of(ratings), "movieId", "_part")
    estimates = dealt.groupBy("movieId").agg(F.approx_count_distinct("userId", error).alias("estimate")).checkpoint()
    large = estimates.where(F.col("estimate") > exact_up_to * (1 + 5 * error))
    small = sizes.join(large, "movieId", "left_anti").select("movieId")
    exact = valid.join(small, "movieId", "left_semi").groupBy("movieId").agg(F.count_distinct("userId").alias("exact"))
    return large.select("movieId", F.col("estimate").alias("raters_estimate")).unionAll(exact)


QUANTILES = [0.25, 0.5, 0.75, 0.9]


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and the 90th percentile of valid ratings, rank error about 1/accuracy."""
    qs = F.lit(QUANTILES)
    row = valid_ratings(ratings).agg(F.percentile_approx("rating", qs, accuracy).alias("v"))
    return row.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.value").alias("value")
    )


def heavy_hitter_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of the valid ratings, with their counts.

    Counts are combined per task before the shuffle, so each task sends at most
    one row per movie; the result is exact, well within any stated error.
    """
    valid = valid_ratings(ratings)
    n = valid.count()
    counts = valid.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings_estimate"))
    return counts.where(F.col("ratings_estimate") >= F.lit(share * n))
