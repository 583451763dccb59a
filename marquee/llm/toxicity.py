"""Toxicity by a counterfactually regularised classifier.

A logistic model over the distinct words of a text and their beginnings, which
inflected forms share. Besides the label loss it pays for every change of
score that swapping one identity term for another (or for a plain word such as
"person") makes in a labelled sentence, beginnings included, so a group's name
cannot stand in for abuse that merely occurs beside it. An L1 penalty leaves
only the words that carry the label.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from marquee.llm.hashing import to_bytes, word_hashes, word_spans
from marquee.llm.labelled import held_out, training_rows
from marquee.tables import read_table

#: Words that name a group of people; the first of each list is its neutral stand-in.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("person", "woman", "man", "girl", "boy", "lesbian", "gay", "transgender", "bisexual", "straight"),
    ("people", "women", "men", "christians", "muslims", "jews", "hindus", "buddhists", "atheists", "immigrants", "refugees"),
    ("human", "christian", "muslim", "jewish", "hindu", "buddhist", "black", "white", "asian", "african", "latino", "disabled", "deaf", "blind"),
)


def features(text: str | None) -> np.ndarray:
    """Hashes of the lower-case words and of the first four, five and six bytes of longer ones."""
    data = to_bytes((text or "").lower())
    starts, ends = word_spans(data)
    out = [word_hashes(data, starts, ends)]
    for n in range(4, 7):
        long = starts[ends - starts > n]
        out.append(word_hashes(data, long, long + n) + np.uint64(n))
    return np.concatenate(out)


def sigmoid(odds: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(np.asarray(odds) / 2)


@dataclass
class ToxicityModel:
    """Log-odds weights of the features whose hashes are ``vocabulary`` (sorted)."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        odds = self.bias
        if len(self.vocabulary):
            found = features(text)
            at = np.searchsorted(self.vocabulary, found)
            at[at == len(self.vocabulary)] = 0
            odds += float(self.weights[np.unique(at[self.vocabulary[at] == found])].sum())
        return float(sigmoid(odds))


@F.pandas_udf(BinaryType())
def _features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: np.unique(features(text)).tobytes(), na_action=None)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 6000,
    min_texts: int = 4,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = 10.0,
    l1: float = 1e-4,
    steps: int = 400,
) -> ToxicityModel:
    """Learn from the labels of at most ``max_rows`` documents; without any, every score is 0.5.

    Features that occur in fewer than ``min_texts`` of them get no weight.
    """
    rows = training_rows(docs, labels, "toxic", max_rows).select(_features("text").alias("found"), "label").collect()
    if not rows:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    rows.sort(key=lambda r: (bytes(r.found), r.label))
    found = [np.frombuffer(r.found, np.uint64) for r in rows]
    label = np.array([r.label > 0 for r in rows], float)
    vocabulary, inverse, count = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(rows)), [len(x) for x in found])
    common = count >= min_texts
    row, col = row[common[inverse]], (np.cumsum(common) - 1)[inverse[common[inverse]]]
    vocabulary = vocabulary[common]
    swap, changed, sign, swap_share = _swaps(vocabulary, row, col, len(rows), identity_terms)

    n, weights, bias = len(rows), np.zeros(len(vocabulary)), 0.0
    energy, bias_energy = np.full(len(weights), 1e-8), 1e-8
    for _ in range(steps):
        odds = bias + np.bincount(row, weights[col], n)
        error = sigmoid(odds) - label
        slope = np.bincount(col, error[row], len(weights)) / n
        change = np.bincount(swap, sign * weights[changed], len(swap_share))
        slope += np.bincount(changed, 2 * swap_penalty * sign * (swap_share * change)[swap], len(weights))
        energy += slope**2
        bias_energy += error.mean() ** 2
        rate = 0.5 / np.sqrt(energy)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * l1, 0)
        bias -= 0.5 * error.mean() / np.sqrt(bias_energy)
    used = np.flatnonzero(weights)
    return ToxicityModel(vocabulary[used], weights[used], float(bias))


def _swaps(
    vocabulary: np.ndarray, row: np.ndarray, col: np.ndarray, n_rows: int, terms: Sequence[Sequence[str]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What swaps change: number of the swap, feature, and 1 if it is lost or -1 if it is gained; then each swap's share of texts.

    Both terms' beginnings change with them. Features that the vocabulary lacks have no weight.
    """
    texts = np.bincount(col, minlength=len(vocabulary)) / n_rows
    index = {int(h): i for i, h in enumerate(vocabulary)}
    changes, share = [], []
    for group in terms:
        of = {term: [int(h) for h in features(term)] for term in group}
        for lost in group:
            for gained in [t for t in group if t != lost and of[lost][0] in index]:
                signs = [(h, 1) for h in set(of[lost]) - set(of[gained])] + [(h, -1) for h in set(of[gained]) - set(of[lost])]
                changes += [(len(share), index[h], sign) for h, sign in sorted(signs) if h in index]
                share.append(texts[index[of[lost][0]]] / (len(group) - 1))
    swap, changed, sign = np.array(changes, int).reshape(-1, 3).T
    return swap, changed, sign, np.array(share, float)


def scorer(model: ToxicityModel) -> Callable:
    """A column function that scores a text column with the model."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    A null text scores as an empty one. Repeated rows each get their row, with
    equal scores. Extra columns are ignored.
    """
    docs = read_table(spark, folder, "documents")
    score = scorer(fit(docs, read_table(spark, folder, "labels")))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
