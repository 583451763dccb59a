"""Clusters of movies with similar features, by k-means on features of equal spread."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import named
from marquee.session import ensure_checkpoint_dir

MOVIES_PER_PARTITION, LEAST_PARTITIONS = 50_000, 8


def scaled_features(table: DataFrame, columns: Sequence[str]) -> tuple[Column, int]:
    """The columns as one array, each less its mean and in units of its population standard deviation, and the number of rows.

    A constant column is 0.
    """
    sides = [side(named(c)) for c in columns for side in (F.avg, F.stddev_pop, F.min, F.max)]
    n, *found = table.agg(F.count("*"), *sides).first()
    parts = zip(columns, found[::4], found[1::4], found[2::4], found[3::4])
    return F.array(*((named(c) - mean) / spread if n and low < high else F.lit(0.0) for c, mean, spread, low, high in parts)), n


def cluster_movies(wide: DataFrame, columns: Sequence[str], k: int = 10, seed: int = 42) -> DataFrame:
    """``tmdbId, cluster, distance``: every movie's cluster and its distance to the mean of that cluster.

    K-means starts from a sample that depends on how rows are dealt, so the movies are first dealt and sorted by their
    id into partitions whose number depends on theirs alone. The same movies and seed then give the same clusters on
    any cluster of machines.
    """
    ensure_checkpoint_dir(wide.sparkSession)
    scaled, n = scaled_features(wide, columns)
    points = wide.select("tmdbId", scaled.alias("point"))
    if not n:
        return points.select("tmdbId", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    parts = max(LEAST_PARTITIONS, math.ceil(n / MOVIES_PER_PARTITION))
    points = points.repartition(parts, "tmdbId").sortWithinPartitions("tmdbId").checkpoint().withColumn("features", array_to_vector("point"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6).fit(points)
    placed = model.transform(points).select("tmdbId", "point", F.col("prediction").alias("cluster")).checkpoint()
    means = placed.groupBy("cluster").agg(F.array(*(F.avg(F.col("point")[i]) for i in range(len(columns)))).alias("centre"))
    squares = F.zip_with("point", "centre", lambda x, c: (x - c) * (x - c))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return placed.join(F.broadcast(means), "cluster").select("tmdbId", "cluster", distance.alias("distance"))
