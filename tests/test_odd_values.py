"""Values that once stopped or bent a job: huge times and ids, stray newlines, wide escapes, empty names; and the newer reports' laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee import tables
from marquee.functions.dates import catalogue_id, parse_date, rating_time
from marquee.functions.literals import literal_names, record_count
from marquee.jobs import catalogue, models, ratings
from marquee.plans import features, ratings_stats, recommender
from marquee.sources.catalogue import dedupe_catalogue
from marquee.sources.sinks import write_csv


def _one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column("v")).first()[0]


def test_times_and_ids(spark):
    assert _one(spark, "9999999999999999", rating_time) is None
    assert _one(spark, "123\n", rating_time) is None
    assert _one(spark, "123", rating_time).year == 1970
    assert _one(spark, "123\n", catalogue_id) is None
    assert _one(spark, "1999-01-02\n", parse_date) is None


def test_wide_escape_in_a_name(spark):
    assert _one(spark, r"[{'id': 1, 'name': 'a\U0001f600bé'}]", literal_names) == ["a\U0001f600bé"]


def test_distinct_raters_do_not_depend_on_layout(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/movie_ratings.parquet")
    exact = {r.movieId: r.raters for r in ratings_stats.movie_rating_stats(feed).collect()}
    seen = [{r.movieId: r.raters_estimate for r in ratings_stats.approx_distinct_raters(feed.repartition(n)).collect()} for n in (1, 7)]
    assert seen[0] == seen[1]
    assert all(abs(seen[0][m] - n) <= (0 if n <= 100 else 0.05 * n) for m, n in exact.items())


def test_enriched_rows_have_ids_only_with_features(spark, small_dir):
    enriched, _ = catalogue.enriched_ratings(spark, small_dir)
    assert enriched.count() == spark.read.parquet(f"{small_dir}/movie_ratings.parquet").count()
    assert enriched.where("(tmdbId IS NULL) <> (original_language_enc IS NULL) OR (tmdbId IS NULL) <> (imdbId IS NULL)").count() == 0


def test_changed_seed_or_grid_trains_again(spark, small_dir, tmp_path):
    grid = {"rank": [2], "max_iter": [1], "reg_param": [0.1]}
    first = models.train_recommender(spark, small_dir, out=str(tmp_path), spec=grid).first()
    stamp = (tmp_path / "report" / "_SUCCESS").stat().st_mtime_ns
    assert models.train_recommender(spark, small_dir, out=str(tmp_path), spec=grid).first() == first
    assert (tmp_path / "report" / "_SUCCESS").stat().st_mtime_ns == stamp
    assert models.train_recommender(spark, small_dir, out=str(tmp_path), spec=grid | {"rank": [3]}).first().best_rank == 3


def test_report_laws(spark, table_dirs):
    for folder in table_dirs:
        per_genre = {r.genre: r.ratings for r in ratings.genre_rating_stats(spark, folder).collect()}
        affinity = ratings.user_genre_affinity(spark, folder).groupBy("genre").agg(F.sum("ratings").alias("n"))
        assert {r.genre: r.n for r in affinity.collect()} == per_genre
        coverage = ratings.catalogue_feature_coverage(spark, folder).collect()
        assert coverage and all(0 <= r.movie_share <= 1 and 0 <= r.rating_share <= 1 and r.movies <= r.ratings for r in coverage)
        links = ratings.repair_movie_links(spark, folder)
        again = ratings_stats.repair_movie_links(links.drop("outcome"), dedupe_catalogue(tables.catalogue(spark, folder)))
        assert again.select("movieId", "tmdbId").exceptAll(links.select("movieId", "tmdbId")).isEmpty()
        assert links.count() == spark.read.parquet(f"{folder}/movie_links.parquet").count()
        assert links.where("(outcome = 'unresolved') <> (tmdbId IS NULL)").count() == 0


def test_drift_splits_at_the_middle_of_the_span(spark):
    rows = [(1, 1, 4.0, "0"), (2, 1, 2.0, "50"), (3, 1, 1.0, "49"), (4, 2, 5.0, "100"), (5, 2, 9.0, "10"), (6, 3, 3.0, None)]
    drift = ratings_stats.movie_rating_drift(spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp string"))
    assert {tuple(r) for r in drift.collect()} == {(1, 2, 2.5, 1, 2.0), (2, 0, None, 1, 5.0)}


def test_error_by_activity_adds_up(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/movie_ratings.parquet")
    rows = recommender.error_by_activity(feed).collect()
    whole = recommender.holdout_report(recommender.holdout_predictions(feed)).first()
    assert sum(r.scored_rows for r in rows) == whole.scored_rows and sum(r.cold_rows for r in rows) == whole.cold_rows
    assert sum(r.users for r in rows) == recommender.training_rows(feed).select("userId").distinct().count()
    squares = sum(r.rmse**2 * r.scored_rows for r in rows if r.scored_rows)
    assert (squares / whole.scored_rows) ** 0.5 == pytest.approx(whole.rmse, rel=1e-6)


def test_jobs_read_csv_like_parquet(spark, table_dirs, tmp_path):
    folder = table_dirs[-1]
    for name in ("movie_ratings", "movie_links", "movie_catalogue", "stop_words"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        write_csv(table.select(*reversed(table.columns)), f"{tmp_path}/{name}.csv")
    for read in (tables.ratings, tables.links, tables.catalogue):
        a, b = read(spark, folder).replace("", None), read(spark, str(tmp_path))
        assert a.schema.simpleString() == b.schema.simpleString()
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0
    enriched = [catalogue.enriched_ratings(spark, f)[0] for f in (folder, str(tmp_path))]
    assert enriched[0].exceptAll(enriched[1]).count() == 0 and enriched[0].count() == enriched[1].count()


def test_genres_named_like_other_columns(spark):
    # Catalogue rows made up for the test: genre names that differ in case only, or match a feature's name.
    names = ["Drama", "drama", "Status", "a`b"]
    rows = [(i, f"[{{'id': 1, 'name': '{n}'}}]", f"state {i}") for i, n in enumerate(names)]
    movies = spark.createDataFrame(rows, "tmdbId long, genres string, status string")
    for column in ("imdb_id", "title", "overview", "production_companies", "original_language", "release_date"):
        movies = movies.withColumn(column, F.lit(None).cast("string"))
    movies = movies.withColumns({c: F.lit(1.0) for c in ("popularity", "vote_average", "vote_count")})
    vocab = features.fit_vocabulary(movies, [])
    wide = features.build_features(movies, vocab)
    assert len({c.lower() for c in wide.columns}) == len(wide.columns)
    flags = {(r.tmdbId, r.feature) for r in features.features_long(wide, vocab).where("value = 1").collect() if r.feature in names}
    assert flags == set(enumerate(names))
    assert {r.tmdbId: r.status for r in wide.collect()} == {i: i for i in range(4)}


def test_requests_with_long_or_missing_ids_get_no_prediction(spark):
    rated = spark.createDataFrame([(u, m, float(1 + (u + m) % 5)) for u in range(6) for m in range(6)], "userId long, movieId long, rating double")
    model = recommender.fit(rated, recommender.Setting(2, 2, 0.1))
    pairs = spark.createDataFrame([(1, 2), (3_000_000_000, 2), (1, -3_000_000_000), (None, 1), (1, 99)], "userId long, movieId long")
    found = [(r.userId, r.movieId) for r in recommender.predict(model, pairs).collect() if r.prediction == r.prediction]
    assert found == [(1, 2)]


def test_models_take_ids_of_any_length(spark, tmp_path):
    long = 3_000_000_000
    rated = spark.createDataFrame([(long + u, m - 2**40, float(1 + (u + m) % 5)) for u in range(12) for m in range(12) if (u + m) % 3], "userId long, movieId long, rating double")
    model = recommender.fit(rated, recommender.Setting(4, 5, 0.1))
    assert {r.id for r in recommender.factors(model).where("side = 'user'").collect()} == {long + u for u in range(12)}
    pairs = spark.createDataFrame([(long, 1 - 2**40), (long, 1), (0, 0)], "userId long, movieId long")
    model.save(f"{tmp_path}/model")
    before, after = (recommender.predict(m, pairs).collect() for m in (model, recommender.RatingModel.load(spark, f"{tmp_path}/model")))
    assert [(r.userId, r.movieId) for r in before if r.prediction == r.prediction] == [(long, 1 - 2**40)]
    assert {r.userId: str(r.prediction) for r in before} == {r.userId: str(r.prediction) for r in after}
    seen = {(r.userId, r.movieId) for r in rated.collect()}
    best = recommender.recommend(model, rated, 3).collect()
    assert len(best) == 36 and not seen & {(r.userId, r.movieId) for r in best}
    feed = rated.withColumn("timestamp", F.lit("0"))
    spec = {"rank": [2], "max_iter": [2], "reg_param": [0.1]}
    assert recommender.grid_search(feed, spec).first().rmse > 0
    assert recommender.repeated_holdout(feed, recommender.Setting(2, 2, 0.1), runs=1).first().rmse > 0


def test_whole_numbers_in_text_keep_every_digit(spark, tmp_path):
    lines = ["userId,movieId,rating,timestamp", "9007199254740993.0,862.0,4.5,1", "12,1e3,NaN,", "1.5,x,NA, 7 ", "99999999999999999999,,,"]
    (tmp_path / "movie_ratings.csv").write_text("\n".join(lines))
    got = [tuple(r) for r in tables.ratings(spark, str(tmp_path)).collect()]
    assert got[0] == (9007199254740993, 862, 4.5, "1") and got[1][:2] == (12, 1000) and got[1][2] != got[1][2]
    assert got[2:] == [(None, None, None, " 7 "), (None, None, None, None)]


def test_escapes_that_name_no_character_make_a_list_unreadable(spark):
    texts = [r"[{'name': 'a\UFFFFFFFF'}]", r"[{'name': 'a\U0001F600\U000000e9\u00e9'}]", r"[{'name': 'a\\UFFFFFFFF'}]", r"[{'name': '\U123'}]"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", literal_names("t"), record_count("t")).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [(None, None), (["a\U0001F600éé"], 1), (["a\\UFFFFFFFF"], 1), (None, None)]
