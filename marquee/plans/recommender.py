"""Matrix-factorisation rating model: fit, predict, evaluate, tune, save and score.

Built on MLlib's explicit-feedback ALS. Training rows are the feed rows that
name a user and a movie and carry a rating. A prediction is the dot product
of a user's and a movie's factors, not clipped; it is NaN when either side
has no factor (cold start), and evaluation leaves those rows out.

MLlib takes ids of 32 bits. Where the ratings name longer ones, users and movies
are numbered first; the numbers belong to the model and are saved with it.

Tuning fits many models on the same cached split. The fits are independent
Spark jobs, so up to ``parallelism`` of them are submitted at once (eight by default) from
driver threads and share the cluster; each model is released after scoring. The more
ratings there are, the fewer fits run at once, since each keeps its own copy of them.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from marquee.operators.metrics import finite, rmse
from marquee.operators.split import fold_column, split_column
from marquee.operators.topk import global_rank, top_k_per_group
from marquee.session import delete_unused, ensure_checkpoint_dir
from marquee.sources.ratings import usable_ratings
from marquee.sources.sinks import exists

DEFAULT_SEED = 42
#: Ratings that one block of users and one block of movies have in common, on average. In every iteration a user's factors
#: are sent to each block that holds one of the user's movies, so there are no more blocks than memory asks for.
RATINGS_PER_PAIR, LEAST_BLOCKS = 1_000_000, 8
#: Ratings that one block of movies may hold. There are many more users than movies, so what an iteration shuffles grows with
#: the blocks of movies. A model fitted alone has a few more, to be fitted by several tasks; the factors are the same.
RATINGS_PER_MOVIE_BLOCK, LEAST_MOVIE_BLOCKS = 24_000_000, 4
#: After so many iterations a fit saves its movie factors and deletes what it has shuffled for them.
CUT_EVERY = 1
#: Pairs of blocks that models fitted at once may have in all; a larger model is fitted alone.
PAIRS_AT_ONCE = 600
SHORT = 1 << 31
#: Movies whose factors are sent to every executor at once.
MOVIES_AT_ONCE = 1_000_000
#: Users and movies that a task scores at once.
USERS_SCORED, MOVIES_SCORED = 1000, 2048
FACTOR_RANK, FACTOR_ITER, FACTOR_REG = 10, 10, 0.1
SEARCH_GRID = {"rank": [8, 10, 12, 15], "max_iter": [5, 10, 20], "reg_param": [0.05, 0.1, 0.2, 0.5]}
CV_GRID = {"rank": [1, 5, 10], "max_iter": [5, 20], "reg_param": [0.05, 0.1, 0.5]}


@dataclass(frozen=True)
class Setting:
    rank: int
    max_iter: int
    reg_param: float


def grid(spec: dict) -> list[Setting]:
    """Settings in grid order: rank, then max_iter, then reg_param, ascending."""
    return [
        Setting(int(r), int(i), float(g))
        for r, i, g in itertools.product(sorted(spec["rank"]), sorted(spec["max_iter"]), sorted(spec["reg_param"]))
    ]


def training_rows(ratings: DataFrame) -> DataFrame:
    return usable_ratings(ratings).select("userId", "movieId", "rating")


def estimator(setting: Setting, seed: int = DEFAULT_SEED, cold_start: str = "nan", blocks: tuple[int, int] | None = None) -> ALS:
    als = ALS(
        userCol="userId",
        itemCol="movieId",
        ratingCol="rating",
        rank=setting.rank,
        maxIter=setting.max_iter,
        regParam=setting.reg_param,
        seed=seed,
        coldStartStrategy=cold_start,
        nonnegative=False,
        implicitPrefs=False,
        checkpointInterval=CUT_EVERY,
    )
    if blocks:
        als.setNumUserBlocks(blocks[0]).setNumItemBlocks(blocks[1])
    return als


@dataclass(frozen=True)
class IdNumbers:
    """Tables ``id, number`` of the users and the movies; without them, ids are their own numbers."""

    users: DataFrame | None = None
    movies: DataFrame | None = None

    def _replaced(self, rows: DataFrame, old: str, new: str) -> DataFrame:
        if self.users is None:
            return rows
        columns = rows.columns
        for name, table in (("userId", self.users), ("movieId", self.movies)):
            if name in columns:
                rows = rows.join(table.select(F.col(old).alias(name), F.col(new).alias("_new")), name).drop(name).withColumnRenamed("_new", name)
        return rows.select(*columns)

    def encode(self, rows: DataFrame) -> DataFrame:
        """The rows with numbers for ``userId`` and ``movieId``, where they have these columns."""
        return self._replaced(rows, "id", "number")

    def decode(self, rows: DataFrame) -> DataFrame:
        return self._replaced(rows, "number", "id")


@dataclass(frozen=True)
class RatingModel:
    """A fitted model, and the numbers by which it knows users and movies."""

    als: ALSModel
    ids: IdNumbers = IdNumbers()

    def user_factors(self) -> DataFrame:
        return self.ids.decode(self.als.userFactors.select(F.col("id").cast("bigint").alias("userId"), "features"))

    def movie_factors(self) -> DataFrame:
        return self.ids.decode(self.als.itemFactors.select(F.col("id").cast("bigint").alias("movieId"), "features"))

    def save(self, path: str) -> None:
        self.als.write().overwrite().save(path)
        if self.ids.users is not None:
            self.ids.users.write.parquet(f"{path}/user_numbers")
            self.ids.movies.write.parquet(f"{path}/movie_numbers")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        ids = IdNumbers()
        if exists(spark, f"{path}/user_numbers"):
            ids = IdNumbers(spark.read.parquet(f"{path}/user_numbers"), spark.read.parquet(f"{path}/movie_numbers"))
        return cls(ALSModel.load(path), ids)


def _numbered(rows: DataFrame, column: str) -> DataFrame:
    return global_rank(rows.select(F.col(column).alias("id")).distinct(), [F.col("id")], "number").checkpoint()


def measured(train: DataFrame) -> tuple[IdNumbers, int, int]:
    """Numbers for the ids of the training rows if they are too long, and how many blocks of users and of movies to fit them in.

    Both grow with the ratings, whatever the cluster: the factors depend on the blocks of users.
    """
    ensure_checkpoint_dir(train.sparkSession)
    n, *ends = train.agg(F.count("*"), *(side(c) for c in ("userId", "movieId") for side in (F.min, F.max))).first()
    short = all(end is None or -SHORT <= end < SHORT for end in ends)
    ids = IdNumbers() if short else IdNumbers(_numbered(train, "userId"), _numbered(train, "movieId"))
    return ids, max(LEAST_BLOCKS, math.ceil(math.sqrt(n / RATINGS_PER_PAIR))), max(1, math.ceil(n / RATINGS_PER_MOVIE_BLOCK))


def fit(train: DataFrame, setting: Setting = Setting(FACTOR_RANK, FACTOR_ITER, FACTOR_REG), seed: int = DEFAULT_SEED) -> RatingModel:
    ids, users, movies = measured(train)
    return RatingModel(estimator(setting, seed, blocks=(users, max(LEAST_MOVIE_BLOCKS, movies))).fit(ids.encode(train)), ids)


def factors(model: RatingModel) -> DataFrame:
    """``(side, id, features)`` for every user and movie factor vector."""
    users = model.user_factors().select(F.lit("user").alias("side"), F.col("userId").alias("id"), "features")
    return users.unionAll(model.movie_factors().select(F.lit("movie"), "movieId", "features"))


def predict(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` (float) to every row; NaN for a null, unseen or cold id."""
    users = model.user_factors().select(F.col("userId").alias("_user"), F.col("features").alias("_of_user"))
    movies = model.movie_factors().select(F.col("movieId").alias("_movie"), F.col("features").alias("_of_movie"))
    both = pairs.join(users, F.col("userId") == F.col("_user"), "left").join(movies, F.col("movieId") == F.col("_movie"), "left")
    dot = F.aggregate(F.zip_with("_of_user", "_of_movie", lambda u, m: u * m), F.lit(0.0), lambda total, x: total + x)
    prediction = F.when(F.col("_user").isNotNull() & F.col("_movie").isNotNull(), dot).otherwise(float("nan"))
    return both.select(*(pairs[c] for c in pairs.columns), prediction.cast("float").alias("prediction"))


def split_usable(ratings: DataFrame, seed: int = DEFAULT_SEED, test_fraction: float = 0.15) -> DataFrame:
    """Training rows tagged ``train``/``test`` by a seeded hash of (userId, movieId)."""
    return training_rows(ratings).withColumn("split", split_column(["userId", "movieId"], seed, test_fraction))


def holdout_predictions(ratings: DataFrame, seed: int = DEFAULT_SEED, setting: Setting | None = None) -> DataFrame:
    tagged = split_usable(ratings, seed)
    train = tagged.where("split = 'train'").drop("split")
    test = tagged.where("split = 'test'").drop("split")
    model = fit(train, setting or Setting(FACTOR_RANK, FACTOR_ITER, FACTOR_REG), seed)
    return predict(model, test).select("userId", "movieId", "rating", "prediction")


def holdout_report(predictions: DataFrame) -> DataFrame:
    """One row: RMSE over finite predictions, and the scored and cold row counts."""
    ok = finite(F.col("prediction"))
    return predictions.agg(
        F.sqrt(F.avg(F.when(ok, F.pow(F.col("prediction") - F.col("rating"), 2)))).alias("rmse"),
        F.count(F.when(ok, 1)).alias("scored_rows"),
        F.count(F.when(~ok, 1)).alias("cold_rows"),
    )


def error_by_activity(ratings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold-out error per bucket of users by their number of usable ratings."""
    n = F.col("n")
    bucket = F.when(n <= 5, "1-5").when(n <= 20, "6-20").when(n <= 100, "21-100").otherwise("over 100")
    users = training_rows(ratings).groupBy("userId").agg(F.count(F.lit(1)).alias("n")).select("userId", bucket.alias("bucket"))
    ok = finite(F.col("prediction"))
    per_user = (
        holdout_predictions(ratings, seed)
        .groupBy("userId")
        .agg(F.count(F.when(ok, 1)).alias("scored"), F.count(F.when(~ok, 1)).alias("cold"), F.sum(F.when(ok, F.pow(F.col("prediction") - F.col("rating"), 2))).alias("squares"))
    )
    return (
        users.join(per_user, "userId", "left")
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.coalesce(F.sum("scored"), F.lit(0)).alias("scored_rows"),
            F.coalesce(F.sum("cold"), F.lit(0)).alias("cold_rows"),
            F.sqrt(F.sum("squares") / F.nullif(F.sum("scored"), F.lit(0))).alias("rmse"),
        )
    )


def _for_each(spark: SparkSession, one: Callable, tasks: Sequence, parallelism: int, blocks: int) -> list:
    """What ``one`` returns for each of the tasks, all of which fit a model in so many blocks of users."""

    def alone(task):
        result = one(task)
        delete_unused(spark)
        return result

    workers = min(parallelism, PAIRS_AT_ONCE // blocks**2)
    if workers <= 1:
        return [alone(t) for t in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(inheritable_thread_target(spark)(alone), tasks))


def _score_settings(train: DataFrame, test: DataFrame, settings: Sequence[Setting], seed: int, parallelism: int, blocks: tuple[int, int]) -> list[float]:
    def one(s: Setting) -> float:
        model = estimator(s, seed, blocks=blocks).fit(train)
        value = rmse(model.transform(test))
        return float("nan") if value is None else value

    return _for_each(train.sparkSession, one, settings, parallelism, blocks[0])


def _first_best(scores: Sequence[float]) -> int:
    best, best_i = None, -1
    for i, v in enumerate(scores):
        if v == v and (best is None or v < best):
            best, best_i = v, i
    return best_i


def grid_search(ratings: DataFrame, spec: dict = SEARCH_GRID, seed: int = DEFAULT_SEED, test_fraction: float = 0.15, parallelism: int = 8) -> DataFrame:
    """Hold-out RMSE of every setting on one seeded split; ``is_best`` marks the first minimum."""
    spark = ratings.sparkSession
    tagged = split_usable(ratings, seed, test_fraction)
    ids, *blocks = measured(tagged)
    tagged = ids.encode(tagged)
    train = tagged.where("split = 'train'").drop("split").persist()
    test = tagged.where("split = 'test'").drop("split").persist()
    try:
        settings = grid(spec)
        scores = _score_settings(train, test, settings, seed, parallelism, blocks)
    finally:
        train.unpersist()
        test.unpersist()
    best = _first_best(scores)
    rows = [(s.rank, s.max_iter, s.reg_param, scores[i], i == best) for i, s in enumerate(settings)]
    return spark.createDataFrame(rows, "rank int, max_iter int, reg_param double, rmse double, is_best boolean")


def repeated_holdout(ratings: DataFrame, setting: Setting = Setting(15, 20, 0.05), runs: int = 5, seed: int = DEFAULT_SEED, test_fraction: float = 0.2, parallelism: int = 8) -> DataFrame:
    """RMSE over ``runs`` independent seeded 4:1 splits (test sets may overlap; not k-fold)."""
    spark = ratings.sparkSession
    usable = training_rows(ratings)
    ids, *blocks = measured(usable)
    usable = ids.encode(usable).persist()

    def one(run: int):
        tagged = usable.withColumn("split", split_column(["userId", "movieId"], seed + run, test_fraction))
        train = tagged.where("split = 'train'").drop("split")
        test = tagged.where("split = 'test'").drop("split")
        model = estimator(setting, seed + run, blocks=blocks).fit(train)
        error = rmse(model.transform(test).na.drop())
        return run, train.count(), test.count(), float("nan") if error is None else error

    try:
        rows = _for_each(spark, one, range(1, runs + 1), parallelism, blocks[0])
    finally:
        usable.unpersist()
    return spark.createDataFrame(rows, "run int, train_rows bigint, test_rows bigint, rmse double")


def cross_validate(ratings: DataFrame, spec: dict = CV_GRID, folds: int = 10, seed: int = DEFAULT_SEED, parallelism: int = 8) -> tuple[DataFrame, float | None]:
    """k-fold search on a seeded 90% of rows, then the winner's RMSE on the other 10%.

    Folds come from a different seed than the outer split, so the two are not
    correlated; cold-start rows are dropped when scoring. Returns the score
    table and the held-out RMSE of the refitted winner.
    """
    spark = ratings.sparkSession
    tagged = split_usable(ratings, seed, 0.10).withColumn("fold", fold_column(["userId", "movieId"], seed + 1, folds))
    ids, *blocks = measured(tagged)
    tagged = ids.encode(tagged)
    outer = tagged.where("split = 'train'").drop("split").persist()
    held = tagged.where("split = 'test'").drop("split")
    settings = grid(spec)
    tasks = [(s, f) for s in settings for f in range(folds)]

    def one(task):
        s, f = task
        model = estimator(s, seed, cold_start="drop", blocks=blocks).fit(outer.where(F.col("fold") != f))
        return rmse(model.transform(outer.where(F.col("fold") == f)))

    try:
        fold_scores = _for_each(spark, one, tasks, parallelism, blocks[0])
        means = []
        for i, _ in enumerate(settings):
            vals = [v for v in fold_scores[i * folds : (i + 1) * folds] if v is not None]
            means.append(float(np.mean(vals)) if vals else float("nan"))
        best = _first_best(means)
        winner = settings[best]
        final = estimator(winner, seed, cold_start="drop", blocks=blocks).fit(outer.drop("fold"))
        held_rmse = rmse(final.transform(held))
    finally:
        outer.unpersist()
    rows = [(s.rank, s.max_iter, s.reg_param, means[i], i == best) for i, s in enumerate(settings)]
    table = spark.createDataFrame(rows, "rank int, max_iter int, reg_param double, cv_rmse double, is_best boolean")
    return table, held_rmse


# ---------------------------------------------------------------- recommendations


def recommend(model: RatingModel, rated: DataFrame, k: int = 10, only: DataFrame | None = None) -> DataFrame:
    """Each user's ``k`` unrated movies with the highest predicted rating; ``only`` for the users it lists, if given.

    Ties go to the smaller id. The movies' factors are sent to the users, a million at a time, and no more than ``k``
    movies of a million leave a task for each user.
    """
    spark = rated.sparkSession
    seen = model.ids.encode(rated.select("userId", "movieId").distinct()).groupBy("userId").agg(F.collect_list("movieId").alias("seen"))
    users = model.als.userFactors.select(F.col("id").cast("bigint").alias("userId"), "features")
    if only is not None:
        users = users.join(model.ids.encode(only.select("userId")), "userId", "left_semi")
    users = users.join(seen, "userId", "left")
    movies = model.als.itemFactors
    parts = max(1, math.ceil(movies.count() / MOVIES_AT_ONCE))
    ranked = None
    for part in range(parts):
        sent = spark.sparkContext.broadcast(_longest_first(movies.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()))
        best = users.mapInArrow(_best_unseen(sent, k), "userId long, rank int, movieId long, prediction float")
        ranked = best if ranked is None else ranked.unionAll(best)
    if parts > 1:
        ranked = top_k_per_group(ranked.drop("rank"), ["userId"], [F.col("prediction").desc(), F.col("movieId").asc()], k)
    return model.ids.decode(ranked.select("userId", "rank", "movieId", "prediction"))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float32)


def _longest_first(movies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, factors and lengths of the factors."""
    factors = _matrix(movies["features"])
    lengths = np.linalg.norm(factors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    return movies["id"].to_numpy().astype(np.int64)[order], factors[order], lengths[order]


def _best_unseen(sent: Broadcast, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For batches of ``userId, features, seen``: each user's best ``k`` movies of those sent, without the seen ones.

    A prediction is at most the product of both lengths. Movies come longest first, so a user is done as soon as the next
    ones are too short to reach the ``k`` found.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, factors, lengths = sent.value
        by_id = np.argsort(ids)
        for batch in batches:
            for start in range(0, batch.num_rows, USERS_SCORED):
                users = batch.slice(start, USERS_SCORED)
                row, movie, score = _best_of(_matrix(users["features"]), *_places(users["seen"], ids, by_id), ids, factors, lengths, k)
                rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
                columns = [users["userId"].take(pa.array(row)), pa.array(rank, pa.int32()), pa.array(movie), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["userId", "rank", "movieId", "prediction"])

    return best


def _places(seen: pa.Array, ids: np.ndarray, by_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place among ``ids`` of every seen movie that is there, by place."""
    rows, movies = pc.list_parent_indices(seen).to_numpy(), pc.list_flatten(seen).to_numpy(zero_copy_only=False)
    if not len(ids) or not len(movies):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places = by_id[np.minimum(np.searchsorted(ids, movies, sorter=by_id), len(ids) - 1)]
    known = ids[places] == movies
    order = np.argsort(places[known], kind="stable")
    return rows[known][order], places[known][order]


def _best_of(users, seen_row, seen_place, ids, factors, lengths, k) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, movie and prediction of the best ``k`` movies of each row of ``users``, in order."""
    reach = np.linalg.norm(users, axis=1) * 1.0001
    row, movie, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
    mark = np.full(len(users), -np.inf, np.float32)
    for start in range(0, len(ids), MOVIES_SCORED):
        stop = min(start + MOVIES_SCORED, len(ids))
        left = np.flatnonzero(reach * lengths[start] >= mark)
        if not len(left):
            break
        scores = users[left] @ factors[start:stop].T
        place_of = np.full(len(users), -1)
        place_of[left] = np.arange(len(left))
        here = slice(*np.searchsorted(seen_place, [start, stop]))
        rows, places = place_of[seen_row[here]], seen_place[here] - start
        scores[rows[rows >= 0], places[rows >= 0]] = -np.inf
        least = mark[left]
        if start == 0 and stop > k:
            least = np.partition(scores, stop - k, axis=1)[:, stop - k]
        least = least - np.abs(least) * 1e-5
        new_row, new_place = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        # Summed in one order, so that a prediction doesn't depend on what is multiplied at once.
        exact = np.zeros(len(new_row), np.float32)
        for of_user, of_movie in zip(users[left[new_row]].T, factors[start + new_place].T):
            exact += of_user * of_movie
        row, movie = np.concatenate([row, left[new_row]]), np.concatenate([movie, ids[start + new_place]])
        score = np.concatenate([score, exact])
        order = np.lexsort((movie, -score, row))
        row, movie, score = row[order], movie[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        mark[row[rank == k - 1]] = score[rank == k - 1]
        row, movie, score = row[rank < k], movie[rank < k], score[rank < k]
    return row, movie, score


def fold_in(model: RatingModel, rated: DataFrame, reg_param: float = FACTOR_REG) -> DataFrame:
    """``userId, features``: factors of users that the model doesn't know, from their ratings of movies that it knows.

    They are what the next half-step of training would give these users with all movies left as they are: the least
    squared error plus ``reg_param`` times the number of ratings times the squared length of the factors.
    """
    known = rated.join(model.movie_factors(), "movieId").select("userId", "rating", "features")

    def solve(rows: pa.Table) -> pa.Table:
        movies, stars = np.array(rows["features"].to_pylist(), float), rows["rating"].to_numpy()
        factors = np.linalg.solve(movies.T @ movies + reg_param * len(stars) * np.eye(movies.shape[1]), movies.T @ stars)
        return pa.table({"userId": rows["userId"][:1], "features": pa.array([factors.tolist()], pa.list_(pa.float32()))})

    return known.groupBy("userId").applyInArrow(solve, "userId long, features array<float>")


def with_users(model: RatingModel, users: DataFrame, path: str) -> RatingModel:
    """A model with the movies of ``model`` and other ``users`` (``userId, features``), saved at ``path``."""
    spark, ids = users.sparkSession, model.ids
    lowest, highest = users.agg(F.min("userId"), F.max("userId")).first()
    if ids.users is not None or lowest is not None and not -SHORT <= lowest <= highest < SHORT:
        movies = ids.movies if ids.movies is not None else model.als.itemFactors.select(F.col("id").cast("bigint").alias("id"), F.col("id").alias("number"))
        ids = IdNumbers(_numbered(users, "userId"), movies)
    RatingModel(model.als, ids).save(path)
    ids.encode(users).select(F.col("userId").cast("int").alias("id"), "features").write.mode("overwrite").parquet(f"{path}/userFactors")
    return RatingModel.load(spark, path)


LOWEST, HIGHEST = 0.5, 5.0


def complete_scores(model: RatingModel, requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """``userId, movieId, rating, source``: a rating for every request, whatever is known about it.

    ``source`` says where it comes from: the model, or the mean of the movie, of the user, or of all ratings. A null id
    is an unknown one. Ratings are clipped to the scale.
    """
    usable = training_rows(ratings)
    movies = usable.groupBy("movieId").agg(F.avg("rating").alias("movie_mean"))
    users = usable.groupBy("userId").agg(F.avg("rating").alias("user_mean"))
    scored = predict(model, requests.select("userId", "movieId")).join(movies, "movieId", "left").join(users, "userId", "left")
    u, m = F.col("user_mean").isNotNull(), F.col("movie_mean").isNotNull()
    source = F.when(u & m, "model").when(m, "movie").when(u, "user").otherwise("overall")
    overall = F.lit(usable.agg(F.avg("rating")).first()[0]).cast("double")
    rating = F.when(u & m, F.col("prediction").cast("double")).otherwise(F.coalesce("movie_mean", "user_mean", overall))
    return scored.select("userId", "movieId", F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), rating)).alias("rating"), source.alias("source"))


def cold_start_categories(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Request rows per category: null_id, cold_both, cold_user, cold_movie or known."""
    usable = training_rows(ratings)
    users = usable.select("userId").distinct().withColumn("_u", F.lit(True))
    items = usable.select("movieId").distinct().withColumn("_m", F.lit(True))
    tagged = requests.join(users, "userId", "left").join(items, "movieId", "left")
    u, m = F.col("_u").isNotNull(), F.col("_m").isNotNull()
    cat = (
        F.when(F.col("userId").isNull() | F.col("movieId").isNull(), "null_id")
        .when(~u & ~m, "cold_both")
        .when(~u, "cold_user")
        .when(~m, "cold_movie")
        .otherwise("known")
    )
    return tagged.groupBy(cat.alias("category")).agg(F.count(F.lit(1)).alias("requests"))
