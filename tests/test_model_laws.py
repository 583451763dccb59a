"""Jobs that fit models or export similarities: each law of their results, and exact values where they follow from the tables."""

from __future__ import annotations

import math
import threading
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee import tables
from marquee.jobs import catalogue, models, ratings
from marquee.plans import recommender


@pytest.fixture(scope="module")
def current(spark, small_dir) -> dict[int, dict[int, float]]:
    out: dict[int, dict[int, float]] = defaultdict(dict)
    for r in ratings.upsert_latest_ratings(spark, small_dir).collect():
        out[r.userId][r.movieId] = r.rating
    return out


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return models.regression_feature_table(spark, small_dir).checkpoint()


def test_factors_cover_the_training_rows(spark, small_dir):
    usable = recommender.training_rows(tables.ratings(spark, small_dir)).collect()
    got = {(r.side, r.id): r.features for r in models.als_fit_factors(spark, small_dir).collect()}
    assert got.keys() == {("user", r.userId) for r in usable} | {("movie", r.movieId) for r in usable}
    assert all(len(f) == 10 and all(map(math.isfinite, f)) for f in got.values())
    errors = [np.dot(got["user", r.userId], got["movie", r.movieId]) - r.rating for r in usable]
    assert np.sqrt(np.mean(np.square(errors))) < np.std([r.rating for r in usable])
    again = {(r.side, r.id): r.features for r in models.als_fit_factors(spark, small_dir).collect()}
    assert all(np.allclose(f, again[key], atol=1e-4) for key, f in got.items())


def test_factors_do_not_depend_on_partitions(spark, small_dir):
    rows = recommender.training_rows(tables.ratings(spark, small_dir)).checkpoint()
    one, other = ({(r.side, r.id): r.features for r in recommender.factors(recommender.fit(rows.repartition(n, "userId"))).collect()} for n in (2, 7))
    assert all(np.allclose(f, other[key], atol=1e-3) for key, f in one.items())


def test_blocks_grow_with_the_root_of_the_ratings(spark, monkeypatch):
    rows = spark.range(900).selectExpr("id AS userId", "id AS movieId")
    monkeypatch.setattr(recommender, "RATINGS_PER_PAIR", 1)
    assert recommender.measured(rows)[1] == 30 and recommender.measured(rows.limit(10))[1] == recommender.LEAST_BLOCKS


def test_lineage_of_a_fit_does_not_grow_with_its_iterations(spark):
    rows = spark.createDataFrame([(u, m, float(1 + (u * m) % 5)) for u in range(12) for m in range(6)], "userId long, movieId long, rating double")
    few, many = (recommender.fit(rows, recommender.Setting(2, n, 0.1)).als.userFactors.rdd.toDebugString() for n in (3, 9))
    assert few.count(b"\n") == many.count(b"\n")


def test_large_models_are_fitted_alone(spark):
    running, most, lock = [], [], threading.Lock()

    def one(task):
        with lock:
            running.append(task)
            most.append(len(running))
        time.sleep(0.3)
        with lock:
            running.remove(task)
        return task

    def together(blocks):
        most.clear()
        assert recommender._for_each(spark, one, range(4), 4, blocks) == [0, 1, 2, 3]
        return max(most)

    assert together(recommender.LEAST_BLOCKS) == 4
    assert together(100) == 1


def test_held_out_predictions(spark, small_dir):
    tagged = recommender.split_usable(tables.ratings(spark, small_dir)).collect()
    users, movies = ({r[i] for r in tagged if r.split == "train"} for i in (0, 1))
    got = models.als_predict_pairs(spark, small_dir).collect()
    assert sorted(r[:3] for r in got) == sorted(r[:3] for r in tagged if r.split == "test")
    assert all(math.isfinite(r.prediction) == (r.userId in users and r.movieId in movies) for r in got)


def test_grid_search_and_cross_validation(spark, small_dir):
    feed = tables.ratings(spark, small_dir)
    spec = {"rank": [3, 2], "max_iter": [2], "reg_param": [0.5, 0.1]}
    scores = recommender.grid_search(feed, spec).collect()
    folds, held_out = recommender.cross_validate(feed, spec, folds=3)
    for rows, error in ((scores, "rmse"), (folds.collect(), "cv_rmse")):
        assert [r[:3] for r in rows] == [(2, 2, 0.1), (2, 2, 0.5), (3, 2, 0.1), (3, 2, 0.5)]
        errors = [r[error] for r in rows]
        assert all(math.isfinite(e) and e > 0 for e in errors)
        assert [r.is_best for r in rows] == [i == errors.index(min(errors)) for i in range(4)]
    assert 0 < held_out < 5
    tagged = recommender.split_usable(feed)
    one = recommender.holdout_report(recommender.holdout_predictions(feed, setting=recommender.Setting(3, 2, 0.1))).first()
    assert scores[2].rmse == pytest.approx(one.rmse, rel=1e-4) and tagged.where("split = 'test'").count() == one.scored_rows + one.cold_rows


def test_repeated_holdout(spark, small_dir):
    n = recommender.training_rows(tables.ratings(spark, small_dir)).count()
    runs = models.als_repeated_holdout(spark, small_dir, rank=2, max_iter=2).collect()
    assert [r.run for r in runs] == [1, 2, 3, 4, 5] and len({r.rmse for r in runs}) == 5
    assert all(r.train_rows + r.test_rows == n and abs(r.test_rows / n - 0.2) < 0.03 and r.rmse > 0 for r in runs)


def test_coefficients_minimise_the_penalised_error(spark, small_dir, features):
    rows = features.collect()
    x, y = np.array([r.features for r in rows], float), np.array([r.rating for r in rows], float)
    spread, s_y, n = x.std(axis=0), y.std(), len(y)
    used = spread > 1e-9
    z = (x[:, used] - x[:, used].mean(axis=0)) / spread[used]
    scaled = np.linalg.solve(z.T @ z / n + 0.1 / s_y * np.eye(used.sum()), z.T @ (y - y.mean()) / n)
    got = {r["index"]: r.coefficient for r in models.linear_fit_coefficients(spark, small_dir).collect()}
    assert got.keys() == set(range(-1, x.shape[1]))
    assert [got[i] for i in np.flatnonzero(used)] == pytest.approx(list(scaled / spread[used]), rel=1e-4, abs=1e-9)
    assert all(got[i] == 0 for i in np.flatnonzero(~used))
    assert got[-1] == pytest.approx(y.mean() - sum(got[i] * x[:, i].mean() for i in range(x.shape[1])), abs=1e-6)


def test_ingested_catalogue_and_bigrams(spark, small_dir, tmp_path):
    kept = catalogue.ingest_movie_catalogue(spark, small_dir, out=str(tmp_path)).collect()
    assert {r.tmdbId for r in kept} == {r.tmdbId for r in catalogue.dedupe_catalogue(spark, small_dir).collect()}
    lost = spark.read.parquet(f"{tmp_path}/quarantine")
    assert not lost.where(F.col("id").rlike(r"^[0-9]{1,18}\z")).count()
    words = {r.tmdbId: r.tokens for r in catalogue.overview_tokens(spark, small_dir).collect()}
    assert {r.tmdbId: r.bigrams for r in catalogue.overview_bigrams(spark, small_dir).collect()} == {i: [f"{a} {b}" for a, b in zip(w, w[1:])] for i, w in words.items()}
