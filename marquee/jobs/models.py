"""Jobs that train, evaluate, save and apply the rating models.

Matrix factorisation (MLlib ALS) predicts a user's rating of a movie from
learned factor vectors; a content-based ridge regression on the movie
features is the baseline it is compared with. Each job takes the input
folder and returns a DataFrame; jobs with persistent outputs (models,
reports, predictions) write them below the shared folder of
``spark.checkpoint.dir`` unless given a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import tables
from marquee.jobs.catalogue import enriched_ratings, linked_features
from marquee.plans import recommender as rec
from marquee.plans import regression as reg
from marquee.plans.evaluation import compare_models, hit_rates
from marquee.plans.ratings_stats import movie_titles
from marquee.plans.similarity_jobs import current_ratings, recommendation_reasons
from marquee.session import ensure_checkpoint_dir, folder_key, job_dir
from marquee.sources.catalogue import dedupe_catalogue
from marquee.sources.ratings import PAIRS_SCHEMA
from marquee.sources.sinks import is_complete, read_json_report, write_csv, write_json_report

DEFAULT_SEED = 42
REPORT_COLUMNS = "best_rank int, best_reg_param double, best_max_iter int, error_check double, min_error_model double"


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.requests(spark, folder)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PAIRS_SCHEMA.fields])


# ---------------------------------------------------------------- matrix factorisation


def als_fit_factors(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """User and movie factor vectors of ALS (rank 10, 10 iterations, reg 0.1) fitted on all usable rows."""
    model = rec.fit(rec.training_rows(tables.ratings(spark, folder)), seed=seed)
    return rec.factors(model)


def als_predict_pairs(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Predictions for the 15% test rows of the hash split, from a model fitted on the rest."""
    return rec.holdout_predictions(tables.ratings(spark, folder), seed)


def als_holdout_rmse(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold-out RMSE over the finite predictions, with scored and cold-start row counts."""
    return rec.holdout_report(rec.holdout_predictions(tables.ratings(spark, folder), seed))


def als_grid_search(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold-out RMSE of all 48 settings of the search grid on one 85:15 split; the first best is marked."""
    return rec.grid_search(tables.ratings(spark, folder), seed=seed)


def als_repeated_holdout(
    spark: SparkSession, folder: str, rank: int = 15, max_iter: int = 20, reg_param: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """RMSE of one setting over five independent seeded 80:20 splits."""
    return rec.repeated_holdout(tables.ratings(spark, folder), rec.Setting(rank, max_iter, reg_param), seed=seed)


def als_cross_validate(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Ten-fold CV score of all 18 settings on 90% of rows; the winner's held-out RMSE goes to ``out/report``."""
    table, held = rec.cross_validate(tables.ratings(spark, folder), seed=seed)
    out = out or job_dir(spark, "als_cross_validate")
    best = table.where("is_best").first()
    write_json_report(
        spark,
        {
            "best_rank": None if best is None else int(best["rank"]),
            "best_max_iter": None if best is None else int(best["max_iter"]),
            "best_reg_param": None if best is None else float(best["reg_param"]),
            "held_out_rmse": held,
        },
        f"{out}/report",
    )
    return table


def prediction_error_by_activity(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold-out error of the rating model by how many ratings the user has given, to show where it is weak."""
    return rec.error_by_activity(tables.ratings(spark, folder), seed)


def als_model_roundtrip(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, path: str | None = None) -> DataFrame:
    """Predictions for every request from the fitted model and from its saved-and-reloaded copy."""
    path = path or f"{job_dir(spark, 'als_model_roundtrip')}/model"
    model = rec.fit(rec.training_rows(tables.ratings(spark, folder)), seed=seed)
    model.save(path)
    loaded = rec.RatingModel.load(spark, path)
    if loaded.als.rank != model.als.rank:
        raise RuntimeError(f"reloaded model has rank {loaded.als.rank}, expected {model.als.rank}")
    before = rec.predict(model, _requests(spark, folder)).withColumnRenamed("prediction", "prediction_before")
    after = rec.predict(loaded, before).withColumnRenamed("prediction", "prediction_after")
    return after.select("userId", "movieId", "prediction_before", "prediction_after")


def recommend_top_movies_per_user(spark: SparkSession, folder: str, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each user's ``k`` highest-predicted movies among those the user has not rated."""
    rows = rec.training_rows(tables.ratings(spark, folder))
    model = rec.fit(rows, seed=seed)
    return rec.recommend(model, rows, k)


def explained_recommendations(spark: SparkSession, folder: str, k: int = 10, min_rating: float = 4.0, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each recommended movie with its reason, the user's own favourite that is most similar to it, and both titles."""
    recommended = recommend_top_movies_per_user(spark, folder, k, seed).checkpoint()
    current = current_ratings(tables.ratings(spark, folder)).checkpoint()
    titles = movie_titles(tables.links(spark, folder), dedupe_catalogue(tables.catalogue(spark, folder))).checkpoint()
    reasons = recommendation_reasons(recommended, current, min_rating).join(titles, "movieId", "left")
    reasons = reasons.join(titles.toDF("because_movieId", "because_title"), "because_movieId", "left")
    return reasons.select("userId", "rank", "movieId", "title", "because_movieId", "because_title", "similarity")


def recommend_to_new_users(
    spark: SparkSession, folder: str, cutoff: str = "2017-01-01", k: int = 10, seed: int = DEFAULT_SEED, out: str | None = None
) -> DataFrame:
    """Movies for users who joined on or after ``cutoff`` (UTC), from a model that was trained and saved without them."""
    ensure_checkpoint_dir(spark)
    out = out or job_dir(spark, "recommend_to_new_users")
    current = current_ratings(tables.ratings(spark, folder)).checkpoint()
    start = F.to_timestamp(F.lit(f"{cutoff} 00:00:00 UTC"), "yyyy-MM-dd HH:mm:ss z")
    new = current.groupBy("userId").agg(F.min("rated_at").alias("first_at")).where(F.col("first_at") >= start).select("userId").checkpoint()
    rec.fit(current.join(new, "userId", "left_anti").select("userId", "movieId", "rating"), seed=seed).save(f"{out}/model")
    model, rated = rec.RatingModel.load(spark, f"{out}/model"), current.join(new, "userId", "left_semi")
    served = rec.with_users(model, rec.fold_in(model, rated).checkpoint(), f"{out}/new_users")
    return rec.recommend(served, rated, k).withColumn("prediction", F.col("prediction").cast("double"))


def recommendation_hit_rates(spark: SparkSession, folder: str, k: int = 10, min_rating: float = 4.0, seed: int = DEFAULT_SEED) -> DataFrame:
    """How many held-out favourites the model's top ``k`` movies find, against the most rated movies."""
    return hit_rates(tables.ratings(spark, folder), k=k, min_rating=min_rating, seed=seed)


def compare_rating_models(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Error of two means, the content-based regression and matrix factorisation on the same held-out ratings."""
    enriched, vocab = enriched_ratings(spark, folder)
    return compare_models(enriched, vocab.flag_columns(), seed=seed)


# ---------------------------------------------------------------- train, save, score


def recommender_dir(spark: SparkSession, folder: str) -> str:
    """Stable folder of the model trained on ``folder``, so scoring jobs find it."""
    return job_dir(spark, "recommender", folder_key(folder))


def _state(table: DataFrame, *settings: object) -> str:
    """A key of a table's rows, whatever their order, and of the settings used with them."""
    row = table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
    return folder_key(repr((*row, *settings)))


def train_recommender(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    spec: dict | None = None,
    seed: int = DEFAULT_SEED,
    parallelism: int = 8,
) -> DataFrame:
    """Tune, validate, refit and save the ALS model; returns the one-row training report.

    1. Grid search (rank, then iterations, then regularisation) on one 85:15
       split; the first lowest RMSE wins (``min_error_model``).
    2. The winner's mean RMSE over five independent 80:20 splits (``error_check``).
    3. Refit on all usable rows, save to ``out/model``, report to ``out/report``.

    A finished run (model and report complete) is not repeated for the same
    ratings, seed and grid.
    """
    out = out or recommender_dir(spark, folder)
    state = _state(tables.ratings(spark, folder), seed, sorted((spec or rec.SEARCH_GRID).items()))
    finished = is_complete(spark, f"{out}/report") and is_complete(spark, f"{out}/model/metadata")
    if finished and read_json_report(spark, f"{out}/report").get("trained_on") == state:
        fields = [c.split() for c in REPORT_COLUMNS.split(", ")]
        return spark.read.json(f"{out}/report").select(*[F.col(n).cast(t).alias(n) for n, t in fields])
    ratings = tables.ratings(spark, folder)
    scores = rec.grid_search(ratings, spec or rec.SEARCH_GRID, seed=seed, parallelism=parallelism)
    best = scores.where("is_best").first()
    if best is None:
        raise RuntimeError("no setting of the grid produced a finite hold-out error")
    setting = rec.Setting(int(best["rank"]), int(best["max_iter"]), float(best["reg_param"]))
    runs = rec.repeated_holdout(ratings, setting, seed=seed, parallelism=parallelism).collect()
    errors = [r.rmse for r in runs if r.rmse == r.rmse]
    model = rec.fit(rec.training_rows(ratings), setting, seed)
    model.save(f"{out}/model")
    report = {
        "best_rank": setting.rank,
        "best_reg_param": setting.reg_param,
        "best_max_iter": setting.max_iter,
        "error_check": sum(errors) / len(errors) if errors else None,
        "min_error_model": float(best["rmse"]),
    }
    write_json_report(spark, report | {"trained_on": state}, f"{out}/report")
    names = [c.split()[0] for c in REPORT_COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(report[n] for n in names)], REPORT_COLUMNS)


def score_pairs(spark: SparkSession, model_path: str, pairs: DataFrame, out: str) -> DataFrame:
    """Predict every pair with the saved model and write ``userId, movieId, prediction`` as headed CSV."""
    model = rec.RatingModel.load(spark, model_path)
    scored = rec.predict(model, pairs).select("userId", "movieId", "prediction")
    scored.write.mode("overwrite").parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    write_csv(written, f"{out}/predictions_csv", mode="overwrite")
    return written


def score_rating_requests(spark: SparkSession, folder: str, model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Predictions for every requested pair from a saved model (trained first when there is none)."""
    if model_path is None:
        home = recommender_dir(spark, folder)
        train_recommender(spark, folder, out=home)
        model_path = f"{home}/model"
    return score_pairs(spark, model_path, _requests(spark, folder), out or job_dir(spark, "score_rating_requests"))


def complete_score_submission(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """A rating for every requested pair, cold starts included, also written to ``out`` as headed CSV."""
    ratings, out = tables.ratings(spark, folder), out or job_dir(spark, "complete_score_submission")
    scores = rec.complete_scores(rec.fit(rec.training_rows(ratings), seed=seed), _requests(spark, folder), ratings)
    scores.write.mode("overwrite").parquet(f"{out}/submission")
    written = spark.read.parquet(f"{out}/submission")
    write_csv(written, f"{out}/submission_csv", mode="overwrite")
    return written


def train_then_score(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train and save the model, then reload it and score the requests.

    Steps whose outputs are complete in ``out`` (model, report, predictions)
    are skipped, so a restarted run resumes after its last finished step. New
    ratings are trained on, and new requests or a new model scored, again.
    """
    out = out or recommender_dir(spark, folder)
    train_recommender(spark, folder, out=out)
    requests = _requests(spark, folder)
    state = _state(requests, read_json_report(spark, f"{out}/report")["trained_on"])
    written = all(is_complete(spark, f"{out}/{part}") for part in ("predictions", "predictions_csv", "scored"))
    if written and read_json_report(spark, f"{out}/scored").get("scored") == state:
        return spark.read.parquet(f"{out}/predictions")
    predictions = score_pairs(spark, f"{out}/model", requests, out)
    write_json_report(spark, {"scored": state}, f"{out}/scored")
    return predictions


# ---------------------------------------------------------------- content-based regression


def regression_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rated rows of the enriched ratings with every feature packed into one float array."""
    enriched, vocab = enriched_ratings(spark, folder)
    return reg.feature_table(enriched, vocab.flag_columns())


def _rated_features(spark: SparkSession, folder: str) -> reg.RatedFeatures:
    linked, vocab = linked_features(spark, folder)
    return reg.RatedFeatures.of(tables.ratings(spark, folder), linked, vocab.flag_columns())


def linear_fit_coefficients(spark: SparkSession, folder: str, reg_param: float = 0.1) -> DataFrame:
    """Coefficients (by feature position) and intercept (index -1) of the ridge regression on all rows."""
    model = reg.fit(_rated_features(spark, folder), reg_param)
    return reg.coefficients(model, spark)


def linear_cross_validate(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Two-fold cross-validated RMSE of regularisation 0.1 and 0.01; ties go to 0.1."""
    scores = reg.cross_validate(_rated_features(spark, folder), seed=seed)
    best = reg.pick_best(scores)
    rows = [(r, v, r == best) for r, v in scores]
    return spark.createDataFrame(rows, "reg_param double, cv_rmse double, is_best boolean")


def regression_baseline(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Tune on a seeded 80%, refit, and report the test RMSE on the other 20%."""
    report = reg.baseline(_rated_features(spark, folder), seed=seed)
    names = ["reg_param", "test_rmse", "train_rows", "test_rows"]
    return spark.createDataFrame(
        [tuple(report[n] for n in names)], "reg_param double, test_rmse double, train_rows bigint, test_rows bigint"
    )
