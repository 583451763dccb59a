"""Near-duplicate documents by weighted MinHash.

A text is the weighted set of its runs of five words: how often a run occurs
times its inverse document frequency, so that passages many documents share
count for less. Improved consistent weighted sampling draws 36 samples of each
set such that two sets agree on a sample with the probability of their
weighted Jaccard similarity. Texts that agree on all three samples of one of
12 bands are candidates, and candidates are verified by their exact weighted
Jaccard similarity.

Exact copies are one text from the start. Within a band's bucket, texts are
first compared with its four most central members, those that share most
buckets with others, which compares a bucket of up to five texts in full. Where
classes still meet in a larger bucket, its texts are joined by their rarest
runs: two similar texts must share one of them, so no similar pair is lost and
few others are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from marquee.llm.batches import limit_batches
from marquee.llm.components import broadcast_if_small, components
from marquee.llm.hashing import mix, shingles
from marquee.session import ensure_checkpoint_dir
from marquee.tables import read_table

BANDS, PER_BAND = 12, 3
HUBS = 4
#: Texts with one rare run in common are compared in parts of this many.
TOGETHER = 1000
#: Document frequencies are counted by this many hashes of runs, a table of 1 MB whatever the corpus.
BUCKETS = 1 << 18
_FACTORS = mix(np.arange(1, BANDS * PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)
_BAND = mix(np.arange(1000, 1000 + BANDS * PER_BAND, dtype=np.uint64))
_rng = np.random.default_rng(11)
_R = _rng.gamma(2, 1, 1 << 12).astype(np.float32) + np.float32(1e-3)
_BETA = np.linspace(0, 1, 1 << 12, endpoint=False, dtype=np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, 1 << 16)).astype(np.float32)


def _buckets(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(46)).astype(np.int64)


def run_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket of runs, from 1 for a run in every document to 1.3 for a unique one.

    The median count, which is what unrelated runs add to a bucket, is taken off.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(BUCKETS, np.int32)
        for batch in batches:
            for text in batch["text"]:
                held[_buckets(shingles(text))] += 1  # once for each bucket, however often it is named
        used = np.flatnonzero(held)
        yield pd.DataFrame({"bucket": used.astype(np.int32), "docs": held[used]})

    table = docs.select("text").mapInPandas(count, "bucket int, docs int").groupBy("bucket").agg(F.sum("docs").alias("docs")).toArrow()
    held = np.zeros(BUCKETS)
    held[table["bucket"].to_numpy()] = table["docs"].to_numpy()
    held = np.maximum(held - np.median(held), 1)
    total = max(docs.count(), 2)
    return (1 + 0.3 * np.log(np.maximum(total / held, 1)) / np.log(total)).astype(np.float32)


def samples(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The consistent weighted samples of a set: one 64-bit value for each hash function."""
    best, chosen = np.full(len(_FACTORS), np.inf, np.float32), np.zeros(len(_FACTORS), np.uint64)
    hashes, log_weights = np.arange(len(_FACTORS)), np.log(weights)
    for at in range(0, len(runs), 1024):
        part = runs[at : at + 1024]
        draws = _FACTORS[:, None] * part
        r = _R.take((draws >> np.uint64(52)).view(np.int64), mode="clip")
        beta = _BETA.take((draws >> np.uint64(36)).view(np.int64) & 0xFFF, mode="clip")
        step = np.floor(log_weights[at : at + 1024] / r + beta)
        rank = _LOG_C.take((draws >> np.uint64(16)).view(np.int64) & 0xFFFF, mode="clip") - r * (step - beta + 1)
        low = rank.argmin(axis=1)
        better = rank[hashes, low] < best
        best[better] = rank[hashes, low][better]
        chosen[better] = mix(part[low] + step[hashes, low].astype(np.int64).astype(np.uint64))[better]
    return chosen


def weighted_runs(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    runs, times = np.unique(shingles(text), return_counts=True)
    return runs, times.astype(np.float32) * idf[_buckets(runs)]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][in_a], b[1][in_b]).sum())
    return shared / max(float(a[1].sum() + b[1].sum()) - shared, 1e-9)


def _text_key() -> Column:
    return F.unhex(F.md5("text"))


def _texts(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``node, first_doc, bands`` for every distinct text with a word: its hash, smallest document and band keys."""

    @F.pandas_udf("array<bigint>")
    def bands(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> np.ndarray | None:
            runs, weights = weighted_runs(text, idf)
            if not len(runs):
                return None
            keys = (samples(runs, weights) ^ _BAND) * _FACTORS
            return mix(keys.reshape(BANDS, PER_BAND).sum(axis=1)).view(np.int64)

        return pd.Series([one(t) for t in texts], dtype=object)

    signed = docs.select("doc_id", _text_key().alias("node"), bands("text").alias("bands")).where("bands IS NOT NULL")
    return signed.groupBy("node").agg(F.min("doc_id").alias("first_doc"), F.max("bands").alias("bands"))


def _weigh(packed: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    runs, times = np.unique(np.frombuffer(packed, np.uint64), return_counts=True)
    return runs, times.astype(np.float32) * idf[_buckets(runs)]


def _packed(nodes: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, runs``: the sorted runs of each of the distinct ``nodes``."""

    @F.pandas_udf(BinaryType())
    def pack(values: pd.Series) -> pd.Series:
        return pd.Series([np.sort(shingles(t)).tobytes() for t in values], dtype=object)

    wanted = texts.join(nodes, "node").select(F.col("node").alias("wanted"), "first_doc").checkpoint()
    return (
        docs.join(broadcast_if_small(wanted), F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .where(_text_key() == F.col("wanted"))
        .select(F.col("wanted").alias("node"), pack("text").alias("runs"))
        .dropDuplicates(["node"])
        .checkpoint()
    )


def _verified(pairs: DataFrame, packed: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """Those of the pairs (``a``, ``b``) of packed texts whose weighted similarity is at least ``least``."""

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([weighted_jaccard(_weigh(x, idf), _weigh(y, idf)) >= least for x, y in zip(a, b)], dtype=bool)

    one, other = packed.toDF("a", "runs_a"), packed.toDF("b", "runs_b")
    return pairs.join(one, "a").join(other, "b").where(alike("runs_a", "runs_b")).select("a", "b")


def _hub_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs of each bucket's texts with the ``HUBS`` most central of them."""
    rank = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("weight"), "node"))
    hubs = buckets.withColumn("rank", rank).where(F.col("rank") <= HUBS).select("band", F.col("node").alias("hub"))
    met = buckets.join(hubs, "band").where("node <> hub")
    return met.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _rare_run_pairs(labelled: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """Pairs of differently labelled texts (``node, label, runs``) that can be similar; no similar pair is missing.

    With the runs of all texts in one order, rarest first, what two texts share
    lies behind their first common run. A pair is therefore taken only at a run
    from which on both still have the weight that similar texts of their sizes
    must share, and only the first runs of a text can be such a run.
    """
    share = least / (1 + least) * (1 - 1e-5)  # of both weights together; less a margin for rounding

    def first_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, held = [], 0
            for node, label, packed in batch.itertuples(index=False):
                runs, weights = _weigh(packed, idf)
                order = np.lexsort((runs, -idf[_buckets(runs)]))
                weights = weights[order].astype(float)
                left = weights[::-1].cumsum()[::-1]
                first = left >= least * (1 - 1e-5) * left[0]
                out.append(pd.DataFrame({"node": node, "label": label, "total": left[0], "run": runs[order][first].view(np.int64), "rest": left[first]}))
                held += len(out[-1])
                if held > 100_000:
                    yield pd.concat(out)
                    out, held = [], 0
            if out:
                yield pd.concat(out)

    firsts = labelled.select("node", "label", "runs").mapInPandas(first_runs, "node binary, label binary, total double, run long, rest double").checkpoint()
    shared = firsts.groupBy("run").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.ceil(F.count("*") / TOGETHER).cast("int").alias("parts")).where("x <> y")
    firsts = firsts.join(shared.select("run", "parts"), "run")
    large = firsts.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    small = firsts.where(F.col("rest") >= 2 * share * F.col("total")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    x, y = large.alias("x"), small.alias("y")
    enough = F.least("x.rest", "y.rest") >= share * (F.col("x.total") + F.col("y.total"))
    met = x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.part") == F.col("y.part")) & F.expr("x.label <> y.label AND x.total >= y.total") & enough)
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, *, least: float = 0.8) -> DataFrame:
    """``doc_id, node, class_id``: every document with its text's hash and the smallest ``doc_id`` of its class."""
    ensure_checkpoint_dir(docs.sparkSession)
    limit_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    idf = run_weights(docs)
    texts = _texts(docs, idf).checkpoint()

    members = texts.select("node", F.explode("bands").alias("band"))
    buckets = members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band").checkpoint()
    central = buckets.groupBy("node").agg(F.sum("n").alias("weight"))
    buckets = buckets.join(central, "node").select("band", "node", "n", "weight").checkpoint()
    near_hubs = _hub_pairs(buckets).checkpoint()
    met = near_hubs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = _verified(near_hubs, _packed(met, texts, docs), idf, least).checkpoint()
    labels = components(links).checkpoint()

    crowded = buckets.where(F.col("n") > HUBS + 1).join(labels, "node", "left").select("band", "node", F.coalesce("label", "node").alias("label"))
    mixed = crowded.groupBy("band").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y").select("band")
    unsettled = crowded.join(mixed, "band").select("node", "label").distinct().checkpoint()
    if not unsettled.isEmpty():
        packed = _packed(unsettled.select("node"), texts, docs)
        pairs = _rare_run_pairs(packed.join(unsettled, "node"), idf, least).join(near_hubs, ["a", "b"], "left_anti").checkpoint()
        more = _verified(pairs, packed, idf, least).checkpoint()
        if not more.isEmpty():
            labels = components(links.unionAll(more)).checkpoint()

    grouped = texts.join(labels, "node", "left").select("node", "first_doc", F.coalesce("label", "node").alias("label"))
    classes = grouped.groupBy("label").agg(F.min("first_doc").alias("class_id"))
    by_text = grouped.join(classes, "label").select(F.col("node").alias("of_text"), "class_id").checkpoint()
    return (
        docs.select("doc_id", _text_key().alias("node"))
        .join(by_text, F.col("node") == F.col("of_text"), "left")
        .select("doc_id", "node", F.coalesce("class_id", "doc_id").alias("class_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with one of each class: the one with the smallest ``doc_id``.

    Documents without an id can't be told apart by it and all stay.
    """
    classes = near_duplicate_classes(docs).checkpoint()
    gone = broadcast_if_small(classes.where("doc_id <> class_id").select("doc_id", "node").checkpoint())
    kept = docs.join(gone.toDF("gone_doc", "gone_text"), (F.col("doc_id") == F.col("gone_doc")) & (_text_key() == F.col("gone_text")), "left_anti")
    again = classes.where("node IS NOT NULL").groupBy("doc_id", "node").count().where("count > 1")
    return kept if again.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: ``doc_id, class_id, class_size``.

    ``class_id`` is the smallest ``doc_id`` of the class. A null text, or one
    without a word, is like no other and forms a class of its own; a text of
    fewer than five words is one run. Repeated rows each get their row.
    """
    classes = near_duplicate_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id").checkpoint()
    sizes = classes.groupBy(F.col("class_id").alias("of_class")).agg(F.count("*").alias("class_size"))
    return classes.join(sizes, F.col("class_id").eqNullSafe(F.col("of_class"))).select("doc_id", "class_id", "class_size")
