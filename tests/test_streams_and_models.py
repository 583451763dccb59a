"""Streaming aggregates, the incremental similarity table and model outputs, by laws and brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from marquee import tables
from marquee.jobs import models, ratings, streams
from marquee.streaming import ratings_stream

EPOCH = dt.datetime(1970, 1, 1)


def clean_rows(spark, folder):
    """Clean rows as ``(userId, movieId, rating, unix seconds)``; the ingest job is checked against SQL."""
    df = ratings.ingest_ratings(spark, folder).selectExpr("userId", "movieId", "rating", "unix_seconds(rated_at) AS s")
    return [tuple(r) for r in df.collect()]


def utc_day(seconds):
    return (EPOCH + dt.timedelta(seconds=seconds)).date()


def test_stream_daily_counts_and_trending(spark, table_dirs):
    for folder in table_dirs:
        groups = defaultdict(list)
        for _, m, r, s in clean_rows(spark, folder):
            groups[(utc_day(s), m)].append(r)
        got = {(r.day, r.movieId): (r.ratings, r.mean_rating) for r in streams.stream_movie_daily_counts(spark, folder).collect()}
        assert set(got) == set(groups)
        for key, vals in groups.items():
            assert got[key][0] == len(vals)
            assert got[key][1] == pytest.approx(sum(vals) / len(vals), rel=1e-9)
        per_day = defaultdict(list)
        for (day, m), vals in groups.items():
            per_day[day].append((-len(vals), m))
        want = {(day, i + 1): (m, -n) for day, items in per_day.items() for i, (n, m) in enumerate(sorted(items)[:10])}
        got = {(r.day, r["rank"]): (r.movieId, r.ratings) for r in streams.stream_trending_movies_daily(spark, folder).collect()}
        assert got == want


def test_stream_user_sessions(spark, table_dirs):
    for folder in table_dirs:
        times = defaultdict(list)
        for u, _, _, s in clean_rows(spark, folder):
            times[u].append(s)
        want = {}
        for u, ts in times.items():
            ts.sort()
            start, last, n = ts[0], ts[0], 1
            for t in ts[1:]:
                if t - last > 1800:
                    want[(u, start)] = (last, n)
                    start, n = t, 0
                last = t
                n += 1
            want[(u, start)] = (last, n)
        df = streams.stream_user_sessions(spark, folder).selectExpr(
            "userId", "unix_seconds(session_start) AS a", "unix_seconds(session_end) AS b", "ratings"
        )
        assert {(r.userId, r.a): (r.b, r.ratings) for r in df.collect()} == want


def test_recommendations_exclude_rated_and_are_ordered(spark, small_dir):
    recs = models.recommend_top_movies_per_user(spark, small_dir).collect()
    rated = set()
    for r in tables.ratings(spark, small_dir).where("userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL").collect():
        rated.add((r.userId, r.movieId))
    per_user = defaultdict(list)
    for r in recs:
        assert (r.userId, r.movieId) not in rated
        per_user[r.userId].append((r["rank"], r.prediction, r.movieId))
    for items in per_user.values():
        items.sort()
        assert [i[0] for i in items] == list(range(1, len(items) + 1))
        assert all(a[1] >= b[1] for a, b in zip(items, items[1:]))
        assert len(items) <= 10


def test_scored_requests_keep_every_row(spark, small_dir):
    scored = models.score_rating_requests(spark, small_dir).collect()
    requests = tables.requests(spark, small_dir).collect()
    assert len(scored) == len(requests)
    known_users, known_movies = set(), set()
    for r in tables.ratings(spark, small_dir).where("userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL").collect():
        known_users.add(r.userId)
        known_movies.add(r.movieId)
    for r in scored:
        cold = r.userId not in known_users or r.movieId not in known_movies
        assert math.isnan(r.prediction) == cold


@pytest.mark.parametrize("job", [streams.stream_latest_ratings, streams.stream_movie_daily_counts, streams.stream_trending_movies_daily, streams.stream_user_sessions])
def test_streams_survive_restarts(spark, small_dir, tmp_path, job):
    """The feed arrives in three drops with a stop after each, and a last run finds no news; one run over all of it gives the same."""
    feed = tmp_path / "movie_ratings.parquet"
    for i, part in enumerate(tables.ratings(spark, small_dir).randomSplit([0.6, 0.3, 0.1], seed=3)):
        part.coalesce(1).write.parquet(f"{tmp_path}/drop{i}")
        feed.mkdir(exist_ok=True)
        for file in (tmp_path / f"drop{i}").glob("*.parquet"):
            (feed / f"{i}-{file.name}").write_bytes(file.read_bytes())
        job(spark, str(tmp_path), out=f"{tmp_path}/out")
    tables_of_both = job(spark, str(tmp_path), out=f"{tmp_path}/out"), job(spark, small_dir)
    resumed, whole = (sorted(repr([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect()) for df in tables_of_both)
    assert resumed == whole


def test_state_of_daily_counts_is_kept_outside_the_heap(spark, tmp_path):
    rows = [(u, m, 4.0, str(1_000_000_000 + 40_000 * u)) for u in range(9) for m in range(3)]
    spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp string").write.parquet(f"{tmp_path}/feed")
    counts, _ = ratings_stream.daily_counts(spark, f"{tmp_path}/feed", f"{tmp_path}/out")
    assert sum(r.ratings for r in counts.collect()) == len(rows)
    assert "RocksDBStateStoreProvider" in (tmp_path / "out/_checkpoint/offsets/0").read_text()
    assert spark.conf.get(ratings_stream.STATE_STORE, None) is None
