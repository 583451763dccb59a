"""What a task holds and what is shuffled must not outgrow the tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.jobs import catalogue
from marquee.plans import ratings_stats, recommender
from marquee.streaming import ratings_stream

RATING = "userId long, movieId long, rating double, timestamp string"


def test_two_million_ratings_are_fitted_in_few_blocks(spark):
    rows = spark.range(2_000_000).selectExpr("id AS userId", "id % 1000 AS movieId")
    assert recommender.measured(rows)[1] == recommender.LEAST_BLOCKS


def test_sketch_of_a_movie_in_parts_is_that_of_the_whole(spark, monkeypatch):
    monkeypatch.setattr(ratings_stats, "RATINGS_PER_PART", 500)
    feed = spark.range(3000).select(F.col("id").alias("userId"), F.when(F.col("id") < 60, 2).otherwise(1).cast("long").alias("movieId"), F.lit(4.0).alias("rating"), F.lit("1000000000").alias("timestamp"))
    whole = feed.where("movieId = 1").agg(F.approx_count_distinct("userId", 0.01)).first()[0]
    assert {tuple(r) for r in ratings_stats.approx_distinct_raters(feed).collect()} == {(1, whole), (2, 60)}


def test_genres_are_counted_in_as_many_tasks_as_ratings_need(spark, monkeypatch):
    monkeypatch.setattr(ratings_stats, "RATINGS_PER_PART", 10)
    feed = spark.createDataFrame([(n % 30, 1, 4.0, "1000000000") for n in range(120)], RATING)
    links = spark.createDataFrame([(1, 5, 9)], "movieId long, imdbId long, tmdbId long")
    movies = spark.createDataFrame([(9, "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'War'}]")], "tmdbId long, genres string")
    affinity = ratings_stats.user_genre_affinity(feed, links, movies)
    assert affinity.rdd.getNumPartitions() == 12
    assert {(r.genre, r.ratings, r.mean_rating) for r in affinity.collect()} == {("Drama", 4, 4.0), ("War", 4, 4.0)}


def test_sessions_are_cut_in_as_many_tasks_as_ratings_need(spark, monkeypatch):
    monkeypatch.setattr(ratings_stats, "RATINGS_PER_PART", 10)
    start = dt.datetime(2001, 1, 1)
    timed = spark.createDataFrame([(n % 30, start + dt.timedelta(hours=n)) for n in range(120)], "userId long, rated_at timestamp")
    sessions = ratings_stream.sessionize(timed)
    assert sessions.rdd.getNumPartitions() == 12 and sessions.count() == 120


def test_enriched_ratings_are_written_as_compressed_csv(spark, small_dir, tmp_path):
    rows = catalogue.enrich_ratings(spark, small_dir, out=str(tmp_path)).count()
    files = [*(tmp_path / "enriched_csv").glob("part-*")]
    assert files and all(file.name.endswith(".csv.gz") for file in files)
    assert spark.read.csv(f"{tmp_path}/enriched_csv", header=True).count() == rows


def test_only_the_best_movies_of_a_user_are_shuffled(spark, monkeypatch):
    """Users are not paired with all movies; longest-first scoring in parts finds what comparing everything finds."""
    rows = spark.createDataFrame([(u, m, float(1 + (u * m) % 5)) for u in range(40) for m in range(60) if (u + m) % 3 == 0], "userId long, movieId long, rating double")
    model = recommender.fit(rows, recommender.Setting(3, 3, 0.1))
    users, movies = ({r[0]: np.array(r.features) for r in side.collect()} for side in (model.user_factors(), model.movie_factors()))
    want = {(u, m): users[u] @ movies[m] for u in users for m in movies if (u + m) % 3}
    for most in (60, 20):
        monkeypatch.setattr(recommender, "MOVIES_AT_ONCE", most)
        monkeypatch.setattr(recommender, "MOVIES_SCORED", 7)
        monkeypatch.setattr(recommender, "USERS_SCORED", 9)
        best = recommender.recommend(model, rows, 5)
        plan = best._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        got = best.collect()
        assert len(got) == 5 * 40 and all(r.prediction == pytest.approx(want[r.userId, r.movieId], abs=1e-5) for r in got)
        for u in users:
            top = sorted((v for (w, _), v in want.items() if w == u), reverse=True)[:5]
            assert [r.prediction for r in sorted(got, key=lambda r: r["rank"]) if r.userId == u] == pytest.approx(top, abs=1e-5)


def test_few_blocks_hold_the_movies_of_a_tuned_model(spark):
    """Every further block of movies gets the factors of nearly all users once more in each iteration."""
    rows = spark.range(2_000_000).selectExpr("id AS userId", "id % 1000 AS movieId")
    assert recommender.measured(rows)[2] == 1


PAIR_EXCHANGES = ("hashpartitioning(movieId_a", "hashpartitioning(movieId_b")


def _shuffles_pairs(rows) -> bool:
    """Whether single pairs of movies are dealt out by their ids."""
    return any(name in rows._jdf.queryExecution().executedPlan().toString() for name in PAIR_EXCHANGES)


@pytest.fixture
def rated(spark):
    """User 0 has rated many movies, some ratings have no user, and one is given twice."""
    rows = [(u, m, float(1 + (u * m) % 5)) for u in range(30) for m in range(40) if u == 0 or (u + m) % 4 == 0]
    return spark.createDataFrame([*rows, (None, 3, 2.0), (None, 5, 4.0), (7, 1, 3.0), (7, 1, 3.0)], "userId long, movieId long, rating double")


def _brute_sums(rows) -> dict:
    sums = {}
    for a in rows:
        for b in rows:
            if a.userId is not None and a.userId == b.userId and a.movieId < b.movieId:
                sums[a.movieId, b.movieId] = sums.get((a.movieId, b.movieId), 0.0) + a.rating * b.rating
    return sums
