"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of ``least`` or more lie within a fixed distance of
each other. That distance is the width of a grid on the leading principal
dimensions, and vectors are sorted by their grid cells. Close vectors then tend
to lie close in the order, so intervals of it are joined recursively: two
intervals whose bounding boxes are further apart than the distance are skipped
with all they hold. Spark does this down to blocks, one task for each pair of
blocks that is left, and the task goes on within them.

What is left is compared by the leading dimensions first. With the length of the
other part of each vector they bound the cosine from above, which rules out
nearly all pairs; the cosine of the others is computed in full.

Equal vectors are one vector from the start. A pair of blocks returns one row for
each linked vector, not one for each link, so a large group of near copies stays
small.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.places import numbered
from marquee.session import ensure_checkpoint_dir
from marquee.tables import read_table

LEADING = 16
#: Vectors that the principal dimensions are learned from. They steer the order only, not the result.
SAMPLE = 10_000
#: A block has at most this many vectors, and there are at least ``BLOCKS`` of them if there are enough vectors.
BLOCK, SMALLEST_BLOCK, BLOCKS = 1 << 16, 1 << 10, 8
#: Intervals up to this size are compared.
INTERVAL = 1 << 10
_FANOUT = 8


def unit_vectors(vectors: pa.ChunkedArray | pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1 in double precision, shorter ones filled up with zeros, and their dimensions."""
    rows = [np.asarray(v, float) for v in vectors]
    sizes = np.array([len(r) for r in rows], np.int64)
    out = np.zeros((len(rows), sizes.max(initial=0)))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row / np.abs(row).max()
    return out / np.linalg.norm(out, axis=1, keepdims=True), sizes


def principal_dimensions(distinct: DataFrame) -> np.ndarray:
    """The leading principal dimensions, as columns, of a sample of the vectors' most common size."""
    sample = distinct.orderBy("key", "other_key").limit(SAMPLE).toPandas()["vector"]
    if sample.empty:
        return np.zeros((0, 0))
    units, sizes = unit_vectors(sample)
    size = np.bincount(sizes).argmax()
    units = units[sizes == size, :size]
    return np.linalg.eigh(np.atleast_2d(np.cov(units.T, ddof=0)))[1][:, ::-1][:, :LEADING]


def leading(units: np.ndarray, sizes: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Coordinates on the leading dimensions; zeros for vectors of another size."""
    fits = sizes == len(basis)
    out = np.zeros((len(units), LEADING))
    out[fits, : basis.shape[1]] = units[fits, : len(basis)] @ basis
    return out


def _usable() -> Column:
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))


def _apart(reach: float) -> Column:
    """Whether boxes ``x`` and ``y`` are further apart than ``reach``."""
    gaps = (F.greatest(F.col(f"x.low{i}") - F.col(f"y.high{i}"), F.col(f"y.low{i}") - F.col(f"x.high{i}"), F.lit(0.0)) for i in range(LEADING))
    return sum((gap * gap for gap in gaps), F.lit(0.0)) > reach * reach


def near_blocks(placed: DataFrame, reach: float) -> DataFrame:
    """Pairs ``a <= b`` of blocks that can hold vectors within ``reach``, found level by level from the whole order down."""
    sides = [F.min(F.col("place")[i]).cast("double").alias(f"low{i}") for i in range(LEADING)]
    sides += [F.max(F.col("place")[i]).cast("double").alias(f"high{i}") for i in range(LEADING)]
    boxes = placed.groupBy("block").agg(*sides).checkpoint()
    last, levels = boxes.agg(F.max("block")).first()[0] or 0, 1
    while _FANOUT**levels <= last:
        levels += 1
    pairs = placed.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))

    def parts(node: str) -> Column:
        return F.explode(F.sequence(F.col(node) * _FANOUT, F.col(node) * _FANOUT + _FANOUT - 1)).alias(node)

    for level in reversed(range(levels)):
        node = F.floor(F.col("block") / _FANOUT**level).alias("node")
        nodes = boxes.groupBy(node).agg(*(F.min(f"low{i}").alias(f"low{i}") for i in range(LEADING)), *(F.max(f"high{i}").alias(f"high{i}") for i in range(LEADING)))
        pairs = pairs.select(parts("a"), "b").select("a", parts("b")).where("a <= b")
        pairs = pairs.join(nodes.alias("x"), F.col("a") == F.col("x.node")).join(nodes.alias("y"), F.col("b") == F.col("y.node")).where(~_apart(reach)).select("a", "b")
    return pairs.checkpoint()


def merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking ``a`` with ``b``: each the smallest member of its component, if it was before."""
    while True:
        x, y = labels[a], labels[b]
        open_links = x != y
        if not open_links.any():
            return labels
        a, b, x, y = a[open_links], b[open_links], x[open_links], y[open_links]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


class IntervalJoin:
    """Links within one sequence of vectors, sorted by grid cells, or between two that stand one after the other."""

    def __init__(self, units: np.ndarray, sizes: np.ndarray, times: np.ndarray, places: np.ndarray, least: float) -> None:
        self.units, self.sizes, self.times, self.places, self.least = units, sizes, times, places, least
        rest = np.sqrt(np.maximum(1 - (places**2).sum(axis=1), 0))
        self.bounds = np.column_stack((places, rest)).astype(np.float32)
        self.reach = 2 - 2 * least + 1e-6
        self.links = np.zeros(len(units))
        self.labels = np.arange(len(units))
        self._box = lru_cache(None)(lambda start, end: (places[start:end].min(axis=0), places[start:end].max(axis=0)))

    def join(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        """Find the links between two intervals, each given by its start and end; both may be the same."""
        if a[0] == a[1] or b[0] == b[1]:
            return
        (low_a, high_a), (low_b, high_b) = self._box(*a), self._box(*b)
        if (np.maximum(np.maximum(low_a - high_b, low_b - high_a), 0) ** 2).sum() > self.reach:
            return
        if max(a[1] - a[0], b[1] - b[0]) <= INTERVAL:
            return self._compare(a, b)
        halves = [((s, (s + e) // 2), ((s + e) // 2, e)) if e - s > INTERVAL else ((s, e),) for s, e in (a, b)]
        for i, x in enumerate(halves[0]):
            for y in halves[1][i if a == b else 0 :]:
                self.join(x, y)

    def _compare(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        x, y = np.nonzero(self.bounds[slice(*a)] @ self.bounds[slice(*b)].T >= self.least - 1e-5)
        if 16 * len(x) > (a[1] - a[0]) * (b[1] - b[0]):
            x, y = np.nonzero(self.units[slice(*a)] @ self.units[slice(*b)].T >= self.least)
        x, y = x + a[0], y + b[0]
        keep = (x < y) & (self.sizes[x] == self.sizes[y])
        x, y = x[keep], y[keep]
        for at in range(0, len(x), 1 << 16):
            i, j = x[at : at + (1 << 16)], y[at : at + (1 << 16)]
            linked = np.einsum("ij,ij->i", self.units[i], self.units[j]) >= self.least
            i, j = i[linked], j[linked]
            self.links += np.bincount(i, self.times[j], len(self.links)) + np.bincount(j, self.times[i], len(self.links))
            self.labels = merged(self.labels, i, j)


def similar_vectors(vectors: DataFrame, *, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other rows whose cosine is at least ``least``, and
    ``component_id`` is the smallest ``vec_id`` that links lead to. Vectors that are null, empty or zero, or hold null
    or non-finite components, link with nothing, and neither do vectors of different size. Repeated rows are linked
    with each other.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    reach = float(np.sqrt(2 - 2 * least))
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"))
    rows = rows.withColumn("usable", _usable()).withColumn("key", F.xxhash64("vector")).withColumn("other_key", F.xxhash64(F.lit(1), "vector"))
    distinct = rows.where("usable").groupBy("key", "other_key").agg(F.first("vector").alias("vector"), F.min("vec_id").alias("first_id"), F.count("*").alias("times")).checkpoint()
    basis = principal_dimensions(distinct)

    @F.pandas_udf("array<double>")
    def place(batch: pd.Series) -> pd.Series:
        return pd.Series(list(leading(*unit_vectors(batch), basis)), dtype=object)

    placed = distinct.withColumn("place", place("vector"))
    cells = F.concat(F.array(F.size("vector").cast("long")), F.transform("place", lambda x: F.floor(x / reach)))
    placed = numbered(placed.select("*", cells.alias("cells"), F.lit(0).alias("all")), "all", ["cells", "key", "other_key"]).drop("cells", "all")
    size = F.least(F.lit(BLOCK), F.greatest(F.lit(SMALLEST_BLOCK), F.ceil(F.col("of") / BLOCKS)))
    placed = placed.withColumn("block", F.floor(F.col("at") / size)).checkpoint()

    pairs = near_blocks(placed, reach)
    members = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))

    def links(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        units, sizes = unit_vectors(rows["vector"].to_pandas())
        join = IntervalJoin(units, sizes, rows["times"].to_numpy().astype(float), leading(units, sizes, basis), least)
        whole, cut = len(rows), int((rows["block"].to_numpy() == rows["a"][0].as_py()).sum())
        join.join((0, cut), (0, cut) if cut == whole else (cut, whole))
        found = np.flatnonzero(join.links)
        at = rows["at"].to_numpy()
        return pa.table({"at": at[found], "links": join.links[found].astype(np.int64), "root": at[join.labels[found]]})

    found = placed.select("block", "at", "times", "vector").join(members, "block").groupBy("a", "b").applyInArrow(links, "at long, links long, root long").checkpoint()
    labels = components(found.select(F.col("at").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("at").agg(F.sum("links").alias("links")).join(labels.withColumnRenamed("node", "at"), "at")
    nodes = placed.select("key", "other_key", "at", "first_id", "times").join(linked, "at", "left").withColumn("label", F.coalesce("label", "at"))
    lowest = nodes.groupBy("label").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(lowest, "label").select(F.lit(True).alias("usable"), "key", "other_key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"))
    out = rows.drop("vector").join(nodes, ["usable", "key", "other_key"], "left").withColumn("component_id", F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id")))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all ``embeddings``: ``vec_id, n_links, component_id, kept``."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
