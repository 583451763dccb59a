"""Jobs over the tables, checked by laws, brute force or round trips."""

from __future__ import annotations

import math
import os
import shutil
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.jobs import models, ratings, streams
from marquee.session import job_dir
from marquee.sources.ratings import valid_ratings
from marquee import tables


@pytest.fixture(scope="module")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_raters(spark, table_dirs):
    for folder in table_dirs:
        exact = {r.movieId: r.raters for r in ratings.movie_rating_stats(spark, folder).collect()}
        est = {r.movieId: r.raters_estimate for r in ratings.approx_distinct_raters(spark, folder).collect()}
        assert set(est) == set(exact)
        for m, n in exact.items():
            if n <= 100:
                assert est[m] == n
            else:
                assert abs(est[m] - n) <= 0.05 * n


def test_approx_quantiles_and_heavy_hitters(spark, table_dirs):
    for folder in table_dirs:
        values = [r.rating for r in valid_ratings(tables.ratings(spark, folder)).select("rating").collect()]
        n = len(values)
        for r in ratings.approx_rating_quantiles(spark, folder).collect():
            below = sum(v < r.value for v in values)
            at_or_below = sum(v <= r.value for v in values)
            assert r.value in values
            assert below <= (r.q + 0.01) * n
            assert at_or_below >= (r.q - 0.01) * n
        counts = defaultdict(int)
        for r in valid_ratings(tables.ratings(spark, folder)).select("movieId").collect():
            counts[r.movieId] += 1
        got = {r.movieId: r.ratings_estimate for r in ratings.approx_heavy_hitter_movies(spark, folder).collect()}
        for m, c in counts.items():
            if c >= 0.01 * n:
                assert m in got
        for m, est in got.items():
            assert counts[m] >= 0.005 * n
            assert abs(est - counts[m]) <= 0.001 * n


def test_hash_split_laws(spark, mid_dir):
    a = ratings.hash_split_ratings(spark, mid_dir, seed=42)
    usable = tables.ratings(spark, mid_dir).where("userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL")
    assert a.count() == usable.count()
    sides = a.groupBy("userId", "movieId").agg(F.countDistinct("split").alias("k"))
    assert sides.where("k > 1").count() == 0
    b = ratings.hash_split_ratings(spark, mid_dir, seed=7)
    ka = a.select("userId", "movieId", "split").distinct()
    kb = b.select("userId", "movieId", "split").distinct()
    assert ka.exceptAll(kb).count() > 0
    summary = {r.split: (r.rows, r.mean_rating) for r in ratings.split_summary(spark, mid_dir, seed=42).collect()}
    total = sum(rows for rows, _ in summary.values())
    assert total == usable.count()
    mean = usable.agg(F.avg("rating")).first()[0]
    weighted = sum(rows * m for rows, m in summary.values()) / total
    assert abs(weighted - mean) < 1e-9


def test_stream_ingest_survives_restarts(spark, small_dir):
    """Feed files arrive in two drops; the stream is stopped and resumed between them."""
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = job_dir(spark, "test_stream_ingest")
    raw = tables.ratings(spark, small_dir)
    first, second = raw.randomSplit([0.5, 0.5], seed=1)
    first.write.parquet(f"{feed}/drop1")
    shutil.copytree(f"{feed}/drop1", f"{feed}/movie_ratings.parquet", ignore=shutil.ignore_patterns("_SUCCESS"))
    streams.stream_ingest_ratings(spark, feed, out=out)
    streams.stream_ingest_ratings(spark, feed, out=out)
    second.write.parquet(f"{feed}/drop2")
    for name in os.listdir(f"{feed}/drop2"):
        if name.endswith(".parquet"):
            shutil.copy(f"{feed}/drop2/{name}", f"{feed}/movie_ratings.parquet/d2-{name}")
    result = streams.stream_ingest_ratings(spark, feed, out=out)
    batch = ratings.ingest_ratings(spark, small_dir)
    cols = ["userId", "movieId", "rating", "rated_at"]
    assert result.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(result.select(cols)).count() == 0


def test_stream_latest_matches_batch_merge(spark, small_dir):
    streamed = streams.stream_latest_ratings(spark, small_dir)
    batch = ratings.upsert_latest_ratings(spark, small_dir)
    cols = ["userId", "movieId", "rating", "rated_at"]
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(streamed.select(cols)).count() == 0


def test_model_roundtrip_predicts_the_same(spark, small_dir):
    rows = models.als_model_roundtrip(spark, small_dir).collect()
    assert len(rows) == tables.requests(spark, small_dir).count()
    for r in rows:
        a, b = r.prediction_before, r.prediction_after
        assert (math.isnan(a) and math.isnan(b)) or a == b


def test_holdout_rmse_beats_the_mean(spark, small_dir):
    report = models.als_holdout_rmse(spark, small_dir).first()
    base = ratings.rating_baselines(spark, small_dir).first()
    assert report.scored_rows > 0
    assert report.rmse < base.rmse_global_mean
