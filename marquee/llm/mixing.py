"""Mixing sources to target weights by balanced sampling.

Every source gets a share of all words, set by its weight and at most three
times its own size. A document of a source that owes ``r`` times its words is
taken ``floor(r)`` times for sure and once more with the probability that is
left. The cube method turns those probabilities into choices: a random walk
inside the cube of probabilities that never leaves the plane on which the
expected words and documents stay the same, so chance moves neither total.

The walk runs within small groups of each source at once. What a group can't
settle, two documents at most, meets again in the next, smaller level. A dozen
documents of each source wait for the end, where the choice among them that
comes nearest to the target settles the rest.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import broadcast_if_small
from marquee.session import ensure_checkpoint_dir
from marquee.tables import read_table

MOST_COPIES = 3
GROUP = 2_000
WAITING = 12
KEYS = ("doc_id", "source", "text_key", "size")


def word_count() -> F.Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (1, 2, 3)) -> dict[str | None, float]:
    """Words that each source should give: its share by weight, capped, the excess shared again.

    Sources take the weights in turn, in code point order, null last.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), set(order)
    while free:
        unit = left / sum(weight[s] for s in order if s in free)
        full = [s for s in order if s in free and weight[s] * unit > MOST_COPIES * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in free}
        for s in full:
            targets[s] = float(MOST_COPIES * sizes[s])
            left -= targets[s]
            free.remove(s)
    return targets


def cube_flight(chance: list[float], size: list[int], draw: random.Random, waiting: int = 0) -> list[float]:
    """Move probabilities to 0 or 1 with the sum and the size-weighted sum unchanged.

    At most two are left between, besides the last ``waiting``, which stay as they are.
    """
    chance, active = list(chance), []
    for k in range(len(chance) - waiting):
        if 0 < chance[k] < 1:
            active.append(k)
        while len(active) == 3:
            a, b, c = active
            way = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            _move(chance, active, way if any(way) else (1, -1, 0), draw)
            active = [i for i in active if 0 < chance[i] < 1]
    return chance


def _move(chance: list[float], units: Iterable[int], way: Sequence[float], draw: random.Random) -> None:
    """Go along ``way`` or against it to the cube's face, so that each chance stays the same on average."""
    steps = [(i, w) for i, w in zip(units, way) if w]
    ahead = min((1 - chance[i]) / w if w > 0 else -chance[i] / w for i, w in steps)
    back = min(chance[i] / w if w > 0 else (chance[i] - 1) / w for i, w in steps)
    step = ahead if draw.random() * (ahead + back) < back else -back
    for i, w in steps:
        moved = chance[i] + step * w
        chance[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved


def land(chance: list[float], size: list[int]) -> list[float]:
    """Settle the last few units by the choice whose words, then number, come nearest to what is expected."""
    units = [i for i, p in enumerate(chance) if 0 < p < 1]
    choices = (np.arange(1 << len(units))[:, None] >> np.arange(len(units))) & 1
    share = np.array([chance[i] for i in units])
    off = np.abs((choices - share) @ np.array([size[i] for i in units], float))
    best = np.lexsort((np.abs((choices - share).sum(axis=1)), off))[0]
    for i, taken in zip(units, choices[best]):
        chance[i] = float(taken)
    return chance


def plan_mix(docs: DataFrame, *, weights: Sequence[float] = (1, 2, 3), seed: int = 7) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, text_key, size, rows, source_size, target, copies``.

    Rows that agree in id, source and text are one unit of ``rows`` rows and
    share their fate. Only the table of sources reaches the driver.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    units = (
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), word_count().alias("size"))
        .groupBy(*KEYS)
        .agg(F.count("*").alias("rows"))
        .checkpoint()
    )
    totals = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("words"), F.count("*").alias("units")).collect()
    targets = source_targets({r.source: r.words for r in totals}, weights)
    table = [
        (r.source, r.words, targets[r.source], min(targets[r.source] / r.words, float(MOST_COPIES)) if r.words else 0.0, math.ceil(r.units / GROUP))
        for r in totals
    ]
    schema = "of string, source_size long, target double, ratio double, groups long"
    sources = broadcast_if_small(docs.sparkSession.createDataFrame(table, schema))
    open_units = units.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        *KEYS, "rows", "source_size", "target", "groups", F.floor("ratio").alias("copies"), (F.col("ratio") - F.floor("ratio")).alias("chance")
    )
    groups, level, settled = max([0, *(r[4] for r in table)]), 0, []
    while True:
        open_units = _settle(open_units, f"{seed}:{level}").checkpoint()
        if groups <= 1:
            break
        settled.append(open_units.where("chance IN (0, 1)"))
        open_units = open_units.where("chance NOT IN (0, 1)").withColumn("groups", F.ceil(F.col("groups") * 2 / GROUP))
        groups, level = math.ceil(groups * 2 / GROUP), level + 1
    for part in settled:
        open_units = open_units.unionByName(part)
    return open_units.select(*KEYS, "rows", "source_size", "target", (F.col("copies") + F.col("chance")).cast("long").alias("copies"))


def _settle(units: DataFrame, seed: str) -> DataFrame:
    """One level: walk in every group; a source with a single group lands."""

    def walk(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
        draw = random.Random(f"{seed}:{[part.as_py() for part in key]}")
        size = [words * times for words, times in zip(rows["size"].to_pylist(), rows["rows"].to_pylist())]
        last = rows["groups"][0].as_py() <= 1
        chance = cube_flight(rows["chance"].to_pylist(), size, draw, WAITING if last else 0)
        return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(land(chance, size) if last else chance, pa.float64()))

    group = F.pmod(F.xxhash64("doc_id", "text_key"), F.col("groups"))
    return units.groupBy("source", group.alias("group")).applyInArrow(walk, units.schema)


def mix_sources(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, all columns, with ``copies``, how often it takes each."""
    plan = plan_mix(docs).where("copies > 0").select(*(F.col(c).alias(f"mix_{c}") for c in ("doc_id", "source", "text_key")), F.col("copies").alias("mix_copies"))
    same = (
        docs["doc_id"].eqNullSafe(F.col("mix_doc_id"))
        & F.xxhash64(docs["text"]).eqNullSafe(F.col("mix_text_key"))
        & docs["source"].eqNullSafe(F.col("mix_source"))
    )
    return docs.join(plan, same).select(*(docs[c] for c in docs.columns if c != "copies"), F.col("mix_copies").alias("copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: ``doc_id, size, source_size, target, taken``.

    ``taken`` counts the words that the mix takes of a document, repeats
    included. A null text has size 0; a null source is a source of its own.
    Repeated rows are taken equally often. The same table gives the same mix.
    """
    plan = plan_mix(read_table(spark, folder, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")
    ).drop("row")
