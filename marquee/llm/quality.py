"""Document quality by supervised subword embeddings.

A text is a bag of hashed features: its words, its runs of two to four
characters, and a mark for each word that repeats the one before. Every
feature has a learned vector; a document is the mean of its vectors, and a
softmax over that mean gives the class. Vectors and output weights are
trained together by stochastic gradient descent.

The output is linear in the mean, so the trained model folds into one number
per feature, and scoring a corpus is a table look-up on each executor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from marquee.llm.batches import limit_batches
from marquee.llm.hashing import DARK_BYTES, mix, to_bytes, word_hashes, word_spans
from marquee.llm.labelled import held_out, training_rows
from marquee.tables import read_table

BUCKETS = 1 << 16
PIECE = 1 << 20


@dataclass
class QualityModel:
    """``weights``: each feature's share of the log-odds of class 1. ``bias``: those of an empty text."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, count = 0.0, 0
        for found in features(text):
            total += float(self.weights[found].sum(dtype=np.float64))
            count += len(found)
        return float(1 / (1 + np.exp(-(self.bias + total / max(count, 1)))))


def _pieces(text: str) -> list[str]:
    """The text in pieces of about a million characters, cut at blanks."""
    out, at = [], 0
    while at < len(text):
        cut = text.find(" ", at + PIECE, at + 2 * PIECE)
        cut = min(at + 2 * PIECE, len(text)) if cut < 0 else cut
        out.append(text[at:cut])
        at = cut
    return out


def features(text: str | None):
    """Arrays of feature numbers that together are all features of the text."""
    for piece in _pieces(text or ""):
        chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        gram = chars.copy()
        for n in range(1, 4):
            gram = gram[:-1] * np.uint32(0x01000193) + chars[n:]
            spread = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n)
            yield spread >> np.uint32(16)
        data = to_bytes(piece)
        words = word_hashes(data, *word_spans(data, DARK_BYTES))
        yield (words >> np.uint64(48)).astype(np.int64)
        again = int(mix(np.array([7], np.uint64))[0] >> np.uint64(48))
        once = int(mix(np.array([8], np.uint64))[0] >> np.uint64(48))
        yield np.where(words[1:] == words[:-1], again, once)


@F.pandas_udf(ArrayType(BinaryType()))
def _bag(texts: pd.Series) -> pd.Series:
    """Distinct feature numbers of each text and their shares of all its features."""

    def one(text: str | None) -> list[bytes]:
        counts = np.zeros(BUCKETS, np.float32)
        for found in features(text):
            counts += np.bincount(found, minlength=BUCKETS)
        which = np.flatnonzero(counts)
        return [which.astype(np.uint16).tobytes(), (counts[which] / max(counts.sum(), 1)).astype(np.float32).tobytes()]

    return texts.map(one, na_action=None)


def fit(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 4000, size: int = 8, epochs: int = 12, rate: float = 4.0, seed: int = 1
) -> QualityModel:
    """Learn from the labels of at most ``max_rows`` documents; without any, every score is 0.5."""
    limit_batches(docs.sparkSession)
    rows = training_rows(docs, labels, "quality", max_rows).select(_bag("text").alias("bag"), "label").collect()
    rows = [(np.frombuffer(r.bag[0], np.uint16), np.frombuffer(r.bag[1], np.float32), int(r.label > 0)) for r in rows]
    if not rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    rows.sort(key=lambda r: (len(r[0]), r[0].tobytes(), r[1].tobytes(), r[2]))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    out, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            which, share, label = rows[k]
            mean = share @ vectors[which]
            odds = mean @ out + bias
            odds = np.exp(odds - odds.max())
            error = odds / odds.sum()
            error[label] -= 1
            step = rate * (1 - done / steps)
            pull = out @ error
            out -= step * 0.1 * np.outer(mean, error)
            bias -= step * 0.01 * error
            vectors[which] -= (step * share)[:, None] * pull
            done += 1
    return QualityModel((vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def scorer(model: QualityModel) -> Callable:
    """A column function that scores a text column with the model."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score


def keep_good(docs: DataFrame, labels: DataFrame, *, least: float = 0.3) -> DataFrame:
    """The documents, all columns, whose score is at least ``least``."""
    return docs.where(scorer(fit(docs, labels))("text") >= least)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    A null text scores as an empty one. Repeated rows each get their row, with
    equal scores. Extra columns are ignored.
    """
    docs = read_table(spark, folder, "documents")
    score = scorer(fit(docs, read_table(spark, folder, "labels")))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )
