"""Recommendation jobs against plain-Python computations over whole tables, and by their laws."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from marquee import tables
from marquee.jobs import catalogue, models, ratings
from marquee.plans import clusters, features, recommender
from marquee.sources.ratings import valid_ratings


def current(spark, folder) -> dict[int, dict[int, float]]:
    """Each user's current ratings; the job is checked against SQL."""
    out: dict[int, dict[int, float]] = defaultdict(dict)
    for r in ratings.upsert_latest_ratings(spark, folder).collect():
        out[r.userId][r.movieId] = r.rating
    return out


def rounded_neighbours(vectors: dict, asked, among, k: int = 10) -> set[tuple]:
    """The ``k`` best of all pairs of ``{id: {token: weight}}``."""
    out = set()
    for a in asked:
        alike = [(-round(sum(w * vectors[b].get(t, 0.0) for t, w in vectors.get(a, {}).items()), 6), b) for b in among if b in vectors]
        out |= {(a, rank, b, -s) for rank, (s, b) in enumerate(sorted(x for x in alike if x[0] < 0)[:k], 1)}
    return out


def tf_idf(tokens: dict[int, list[str]]) -> dict[int, dict[str, float]]:
    held = Counter(t for words in tokens.values() for t in set(words))
    n = sum(bool(words) for words in tokens.values())
    out = {}
    for i, words in tokens.items():
        weights = {t: c * math.log(n / held[t]) for t, c in Counter(words).items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        out[i] = {t: w / length for t, w in weights.items()} if length else {}
    return out


def same_neighbours(got: set[tuple], want: set[tuple]) -> None:
    assert {g[:3] for g in got} == {w[:3] for w in want}
    want_of = {w[:3]: w[3] for w in want}
    assert all(g[3] == pytest.approx(want_of[g[:3]], abs=1.1e-6) for g in got)


def test_neighbours_of_unrated_movies(spark, table_dirs):
    for folder in table_dirs:
        tokens = {r.tmdbId: r.tokens for r in catalogue.overview_tokens(spark, folder).collect()}
        rated_ids = {r.movieId for r in valid_ratings(tables.ratings(spark, folder)).select("movieId").distinct().collect()}
        rated = {r.tmdbId for r in tables.links(spark, folder).collect() if r.movieId in rated_ids} & tokens.keys()
        got = {tuple(r) for r in catalogue.neighbours_of_unrated_movies(spark, folder).collect()}
        same_neighbours(got, rounded_neighbours(tf_idf(tokens), tokens.keys() - rated, rated))


def test_complete_submission(spark, table_dirs, tmp_path):
    for i, folder in enumerate(table_dirs):
        rows = [(r.userId, r.movieId, r.rating) for r in recommender.training_rows(tables.ratings(spark, folder)).collect()]
        users, movies = defaultdict(list), defaultdict(list)
        for u, m, r in rows:
            users[u].append(r)
            movies[m].append(r)
        got = [tuple(r) for r in models.complete_score_submission(spark, folder, out=f"{tmp_path}/{i}").collect()]
        assert Counter(g[:2] for g in got) == Counter(tuple(r) for r in tables.requests(spark, folder).collect())
        assert len(set(got)) == len({g[:2] for g in got})
        for u, m, rating, source in got:
            known = {"model": u in users and m in movies, "movie": m in movies, "user": u in users, "overall": True}
            assert source == next(name for name, is_so in known.items() if is_so)
            assert 0.5 <= rating <= 5.0
            if source != "model":
                values = movies[m] if source == "movie" else users[u] if source == "user" else [r for *_, r in rows]
                assert rating == pytest.approx(min(5.0, max(0.5, sum(values) / len(values))))
        assert spark.read.csv(f"{tmp_path}/{i}/submission_csv", header=True).count() == len(got)


def test_popular_hits_equal_brute_force(spark, small_dir):
    tagged = recommender.split_usable(tables.ratings(spark, small_dir)).collect()
    seen, favourites = defaultdict(set), defaultdict(set)
    for r in tagged:
        if r.split == "train":
            seen[r.userId].add(r.movieId)
        elif r.rating >= 4:
            favourites[r.userId].add(r.movieId)
    counts = Counter(r.movieId for r in tagged if r.split == "train")
    popular = sorted(counts, key=lambda m: (-counts[m], m))
    found = {u: len(set([m for m in popular if m not in seen[u]][:10]) & liked) for u, liked in favourites.items() if u in seen}
    got = {r.method: r for r in models.recommendation_hit_rates(spark, small_dir).collect()}
    assert (got["popular"].users, got["popular"].hits) == (len(found), sum(found.values()))
    assert got["popular"].recall == pytest.approx(sum(n / len(favourites[u]) for u, n in found.items()) / len(found))
    assert got["model"][1:3] == got["popular"][1:3] == (len(found), sum(len(favourites[u]) for u in found))
    assert 0 < got["model"].hits <= got["model"].favourites and 0 <= got["model"].recall <= 1


def test_compared_models_share_their_rows(spark, small_dir):
    got = {r.model: r for r in models.compare_rating_models(spark, small_dir).collect()}
    assert set(got) == {"factorisation", "movie_mean", "overall_mean", "regression"}
    tagged = recommender.split_usable(tables.ratings(spark, small_dir)).collect()
    train = [r for r in tagged if r.split == "train"]
    users, movies = {r.userId for r in train}, defaultdict(list)
    for r in train:
        movies[r.movieId].append(r.rating)
    test = [r for r in tagged if r.split == "test" and r.userId in users and r.movieId in movies]
    assert {r.scored_rows for r in got.values()} == {len(test)}
    mean = sum(r.rating for r in train) / len(train)
    assert got["overall_mean"].rmse == pytest.approx(math.sqrt(sum((r.rating - mean) ** 2 for r in test) / len(test)))
    assert got["movie_mean"].rmse == pytest.approx(math.sqrt(sum((r.rating - sum(movies[r.movieId]) / len(movies[r.movieId])) ** 2 for r in test) / len(test)))
    assert [r["rank"] for r in sorted(got.values(), key=lambda r: (r.rmse, r.model))] == [1, 2, 3, 4]


def test_clusters(spark, small_dir):
    wide, vocab = catalogue.movie_features(spark, small_dir)
    columns = [*features.BASE_FEATURES, *vocab.flag_columns()]
    scaled, n = clusters.scaled_features(wide, columns)
    points = {r[0]: r[1] for r in wide.select("tmdbId", scaled).collect()}
    assert all(abs(sum(p[i] for p in points.values())) < 1e-6 for i in range(len(columns)))
    placed = {r.tmdbId: r for r in catalogue.cluster_movies(spark, small_dir, k=6).collect()}
    assert placed.keys() == points.keys() and len(placed) == n
    members = defaultdict(list)
    for i, r in placed.items():
        members[r.cluster].append(points[i])
    centres = {c: [sum(x) / len(of) for x in zip(*of)] for c, of in members.items()}
    assert len(centres) > 1 and centres.keys() <= set(range(6))
    own = {i: math.dist(points[i], centres[r.cluster]) for i, r in placed.items()}
    assert all(r.distance == pytest.approx(own[i]) for i, r in placed.items())
    assert sum(own[i] <= min(math.dist(points[i], c) for c in centres.values()) + 1e-9 for i in placed) >= 0.99 * n
    assert sum(d * d for d in own.values()) < sum(x * x for p in points.values() for x in p)
    again = clusters.cluster_movies(wide.repartition(3), columns, 6)
    assert {r.tmdbId: r.cluster for r in again.collect()} == {i: r.cluster for i, r in placed.items()}
    assert clusters.cluster_movies(wide.limit(0), columns).collect() == []


def test_new_movies_do_not_touch_each_other(spark, small_dir, tmp_path):
    got = defaultdict(dict)
    for r in catalogue.encode_new_movies(spark, small_dir, out=str(tmp_path)).collect():
        got[r.tmdbId][r.feature] = r.value
    movies = catalogue._movies(spark, small_dir)
    new = features.dated(movies).where("date >= '2010-01-01'")
    assert got.keys() == {r.tmdbId for r in new.collect()} and len({tuple(sorted(f)) for f in got.values()}) == 1
    vocab, codes = features.load_vocabulary(spark, str(tmp_path))
    languages = sorted({*vocab.language_codes, "other"})
    places = {r.status_filled: r.status for r in codes.collect()}
    for r in new.collect():
        assert got[r.tmdbId]["year"] == round(r.year / 10) * 10
        assert got[r.tmdbId]["original_language_enc"] == languages.index(r.original_language if r.original_language in vocab.languages else "other")
        assert got[r.tmdbId]["status"] == places[r.status if r.status in places else vocab.status_mode]
    changed = new.drop("date", "year").withColumn("status", features.F.lit("Never seen")).withColumn("original_language", features.F.lit("xx")).limit(1)
    rows = {(r.tmdbId, r.feature): r.value for r in features.features_long(*features.encode_new_movies(changed, vocab, codes)).collect()}
    tmdb_id = next(iter(rows))[0]
    want = got[tmdb_id] | {"status": places[vocab.status_mode], "original_language_enc": languages.index("other")}
    assert rows == {(tmdb_id, name): value for name, value in want.items()}


@pytest.mark.parametrize("shift", [0, 3_000_000_000])
def test_new_users_are_served_without_retraining(spark, tmp_path, shift):
    """Users from 100 on are new; 101 gives twice the ratings of 100, and 102 rates only a movie nobody else knows."""
    known = [(u, m, float(1 + (u * m + u) % 5)) for u in range(20) for m in range(15) if (u + m) % 4]
    model = recommender.fit(spark.createDataFrame(known, "userId long, movieId long, rating double"))
    new = [(100 + shift, m, 1.0 + m % 2) for m in range(4)] + [(101 + shift, m, 2 * (1.0 + m % 2)) for m in range(4)] + [(102 + shift, 99, 5.0)]
    rated = spark.createDataFrame(new, "userId long, movieId long, rating double")
    factors = {r.userId: r.features for r in recommender.fold_in(model, rated).collect()}
    movies = {r.movieId: r.features for r in model.movie_factors().collect()}
    assert factors.keys() == {100 + shift, 101 + shift}
    for user, x in factors.items():
        rows = [(movies[m], stars) for u, m, stars in new if u == user]
        slope = [sum(v[i] * (sum(a * b for a, b in zip(x, v)) - stars) for v, stars in rows) + 0.1 * len(rows) * x[i] for i in range(len(x))]
        assert slope == pytest.approx([0] * len(x), abs=1e-4)
    served = recommender.with_users(model, recommender.fold_in(model, rated), f"{tmp_path}/served")
    best = defaultdict(list)
    for r in recommender.recommend(served, rated, 5).orderBy("userId", "rank").collect():
        best[r.userId].append((r.movieId, r.prediction))
    assert [m for m, _ in best[100 + shift]] == [m for m, _ in best[101 + shift]] and len(best[100 + shift]) == 5
    assert [2 * p for _, p in best[100 + shift]] == pytest.approx([p for _, p in best[101 + shift]], rel=1e-4)
    assert not {m for m, _ in best[100 + shift]} & set(range(4))


def test_recommendations_for_new_users_of_the_feed(spark, small_dir):
    first = {r.userId: r.first_at for r in ratings.upsert_latest_ratings(spark, small_dir).groupBy("userId").agg(features.F.min("rated_at").alias("first_at")).collect()}
    new = {u for u, at in first.items() if at.year >= 2017}
    got = models.recommend_to_new_users(spark, small_dir).collect()
    assert new and {r.userId for r in got} <= new and len(got) > 5 * len(new)


def test_series_reception(spark, small_dir):
    texts = ["{'id': 1, 'name': 'Saga'}", "{'id': 1, 'name': 'Saga'}", "{'id': 1, 'name': 'Saga'}", "{'name': None}", "[{'name': 'Saga'}]", "{'name': 'A'}, {'name': 'B'}", None, "{'name': 'Alone'}", "{'id': 1, 'name': 'Saga'}"]
    dates = ["2001-01-01", "1999-05-05", "2001-01-01", *["2000-01-01"] * 5, None]
    movies = spark.createDataFrame([(i, f"t{i}", d, t) for i, (d, t) in enumerate(zip(dates, texts))], "tmdbId long, title string, release_date string, belongs_to_collection string")
    links = spark.createDataFrame([(10, 0), (11, 1), (12, 1), (17, 7)], "movieId long, tmdbId long")
    feed = spark.createDataFrame([(10, 4.0), (10, 2.0), (11, 5.0), (12, 4.0), (12, 9.0)], "movieId long, rating double")
    got = sorted(tuple(r) for r in ratings.stats.series_reception(feed, links, movies).collect())
    assert got == [("Alone", 1, 7, "t7", 0, None, None), ("Saga", 1, 1, "t1", 2, 4.5, None), ("Saga", 2, 0, "t0", 2, 3.0, -1.5), ("Saga", 3, 2, "t2", 0, None, None)]
    whole = ratings.series_reception(spark, small_dir).collect()
    assert all({r.position for r in whole if r.series == s} == set(range(1, 1 + sum(r.series == s for r in whole))) for s in {r.series for r in whole})
