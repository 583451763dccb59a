"""Linked vectors equal those of a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import similar_vectors as module
from marquee.llm.similar_vectors import IntervalJoin, merged, near_blocks, similar_vectors

SCHEMA = "vec_id long, embedding array<double>, vector string"


def clustered(seed: int, centres: int, each: int, size: int = 12) -> np.ndarray:
    """Groups of near copies of all widths, so that cosines lie on both sides of any threshold."""
    rng = np.random.default_rng(seed)
    middle = np.repeat(rng.normal(size=(centres, size)), each, axis=0)
    return middle + rng.normal(size=middle.shape) * rng.uniform(0.01, 0.4, len(middle))[:, None]


def compared(ids: list[int], vectors: np.ndarray, least: float) -> dict[int, tuple[int, int]]:
    """Links and smallest linked id of every vector, by all pairs."""
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = units @ units.T >= least
    lowest = np.array(ids)
    while True:
        new = np.where(near, lowest[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (new == lowest).all():
            return {i: (int(n) - 1, int(low)) for i, n, low in zip(ids, near.sum(axis=1), lowest)}
        lowest = new


@pytest.mark.parametrize("least", [0.95, 0.8])
def test_many_blocks_equal_all_pairs(spark, monkeypatch, least):
    monkeypatch.setattr(module, "SMALLEST_BLOCK", 16)
    monkeypatch.setattr(module, "BLOCKS", 20)
    vectors = clustered(1, 40, 10)
    vectors[50] = 3 * vectors[7]
    ids = [2**60 + 7 * i % 401 for i in range(len(vectors))]
    rows = [(i, v.tolist(), "x") for i, v in zip(ids, vectors)]
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), least=least).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == compared(ids, vectors, least)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_intervals_equal_all_pairs():
    """More vectors than one comparison takes, with a dense group among them."""
    vectors = np.concatenate((clustered(2, 300, 8), clustered(3, 1, 500)))
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    places = units[:, :4]
    order = np.lexsort(np.floor(places / 0.3).T[::-1])
    join = IntervalJoin(units[order], np.full(len(units), 12), np.ones(len(units)), places[order], 0.95)
    join.join((0, len(units)), (0, len(units)))
    want = compared(list(range(len(units))), vectors[order], 0.95)
    assert {i: (int(n), int(low)) for i, (n, low) in enumerate(zip(join.links, join.labels))} == want


def test_distant_blocks_are_skipped(spark):
    places = [(b, [float(b % 8)] + [0.0] * (module.LEADING - 1)) for b in range(64)]
    pairs = {(r.a, r.b) for r in near_blocks(spark.createDataFrame(places, "block long, place array<double>"), 0.3).collect()}
    assert pairs == {(a, b) for a in range(64) for b in range(a, 64) if a % 8 == b % 8}


def test_merged_follows_chains():
    links = np.random.default_rng(4).permutation(99)
    assert (merged(np.arange(100), links, links + 1) == 0).all()


def test_unusable_repeated_and_ragged_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, v, "x") for i, v in enumerate([None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [inf, 1.0], [1e-300, 1e-300], [1e300, 1e300], [1.0, 1.0, 0.0], [1.0], [2.0]])]
    rows += [(20, [1.0, -1.0], "x"), (20, [1.0, -1.0], "x"), (None, [1.0, -1.0], "x"), (None, None, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in similar_vectors(table).collect()), key=lambda r: (r[0] is None, r[0] or 0, -r[1]))
    assert got[:7] == [(i, 0, i, True) for i in range(7)]
    assert got[7:12] == [(7, 1, 7, True), (8, 1, 7, False), (9, 0, 9, True), (10, 1, 10, True), (11, 1, 10, False)]
    assert got[12:] == [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False), (None, 0, None, True)]
    assert similar_vectors(table.limit(0)).collect() == []
