"""Benchmark decontamination: test items that documents contain.

A short item inside a long document has next to no Jaccard similarity with it,
so the search splits the items by size. For each size class a document is cut
into windows of matching length, and a window is a candidate for every item
that shares one of its minimum hashes. Minima are taken once, over the
smallest blocks, and joined upwards for larger windows. Minima of a few runs
would often miss, so the smallest items are looked up by runs of their own, as
many as make sure that a document with the item holds one. Candidates are then
verified exactly: an item is found when the document holds at least the
wanted share of the item's runs of five words.

Items meet documents as a look-up table of bounded size; a longer list of
items is searched for in several such tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import limit_batches
from marquee.llm.hashing import mix, shingles, to_bytes, word_spans
from marquee.tables import read_table

HASHES = 40
LONGEST_RUN = 5
#: Items with fewer runs are looked up by their runs.
FEW_RUNS = 8
#: Most items in one look-up table.
ITEMS = 20_000
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _minima(found: np.ndarray, block: int) -> np.ndarray:
    """For each block of shingles, one row of minimum hashes."""
    starts = np.arange(0, len(found), block)
    return np.stack([np.minimum.reduceat(found * f, starts) for f in _FACTORS], axis=1)


def _joined(minima: np.ndarray) -> np.ndarray:
    """Minima of every two neighbouring blocks; of the block itself if there is one only."""
    return np.minimum(minima[:-1], minima[1:]) if len(minima) > 1 else minima


class _Lookup:
    """Items by their hashes, with a quick test for the first 20 bits of a hash."""

    def __init__(self, items: list[int], hashes: list[np.ndarray]) -> None:
        values = np.concatenate(hashes)
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], np.repeat(items, [len(h) for h in hashes])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[values >> np.uint64(44)] = True

    def items(self, hashes: np.ndarray) -> set[int]:
        """The items that have one of the hashes."""
        hits = np.unique(hashes[self.maybe[hashes >> np.uint64(44)]])
        low, high = np.searchsorted(self.values, hits), np.searchsorted(self.values, hits, "right")
        return {i for a, b in zip(low[high > low], high[high > low]) for i in self.owners[a:b].tolist()}


class ItemIndex:
    """Items by run length (five words, or all words of a shorter item), then by size class."""

    def __init__(self, items: Iterable[tuple[object, str | None]], least: float) -> None:
        self.least = least
        self.ids, self.runs, few, classes = [], [], {}, {}
        for item_id, text in sorted(items, key=lambda x: (x[1] or "", str(x[0]))):
            length = min(LONGEST_RUN, len(word_spans(to_bytes((text or "").lower()))[0]))
            if length:
                found = np.unique(shingles(text, length))
                by_size = few if len(found) < FEW_RUNS else classes.setdefault(length, {})
                by_size.setdefault(length if by_size is few else len(found).bit_length(), []).append(len(self.ids))
                self.ids.append(item_id)
                self.runs.append(found)
        self.few = {length: _Lookup(members, [self._telling(i) for i in members]) for length, members in few.items()}
        self.classes = {
            length: [(size, _Lookup(members, [_minima(self.runs[i], len(self.runs[i]))[0] for i in members])) for size, members in sorted(by_size.items())]
            for length, by_size in classes.items()
        }

    def _telling(self, item: int) -> np.ndarray:
        """So many of the item's runs that whatever contains the item has one of them."""
        runs = self.runs[item]
        return runs[: int((1 - self.least) * len(runs) + 1e-9) + 1]

    def search(self, text: str | None) -> list[tuple[object, float]]:
        """The items that the text contains, each with the share of its runs that it holds."""
        out = []
        for length in sorted(self.few.keys() | self.classes.keys()):
            if len(word_spans(to_bytes(text))[0]) < length:
                continue
            found, minima, block = shingles(text, length), None, 0
            candidates = self.few[length].items(found) if length in self.few else set()
            for size, lookup in self.classes.get(length, ()):
                if minima is None:
                    block, minima = size, _minima(found, 1 << size)
                while block < size:
                    minima = np.minimum.reduceat(minima, np.arange(0, len(minima), 2), axis=0)
                    block += 1
                candidates |= lookup.items(_joined(minima).ravel())
            for i in sorted(candidates):
                share = float(np.isin(self.runs[i], found).mean())
                if share >= self.least:
                    out.append((self.ids[i], share))
        return out


def _indexes(items: DataFrame, least: float) -> list[ItemIndex]:
    limit_batches(items.sparkSession)
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    parts = -(-items.count() // ITEMS)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(parts, 1)))
    return [ItemIndex([tuple(r) for r in items.where(part == i).collect()], least) for i in range(parts)]


def _searcher(index: ItemIndex, id_type: str) -> Callable:
    @F.pandas_udf(f"array<struct<item_id:{id_type},containment:double>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "containment": c} for i, c in index.search(t)] for t in texts], dtype=object)

    return search


def find_items(docs: DataFrame, items: DataFrame, *, least: float = 0.8) -> DataFrame:
    """``doc_id, item_id, containment`` for every item that a document contains."""
    id_type = items.schema["item_id"].dataType.simpleString()
    found = [docs.select("doc_id", F.explode(_searcher(i, id_type)("text")).alias("hit")) for i in _indexes(items, least)]
    if not found:
        return docs.select("doc_id", F.lit(None).cast(id_type).alias("item_id"), F.lit(0.0).alias("containment")).where("false")
    return reduce(DataFrame.unionAll, found).select("doc_id", "hit.item_id", "hit.containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, *, least: float = 0.8) -> DataFrame:
    """The documents, all columns, that contain none of the items."""
    id_type = items.schema["item_id"].dataType.simpleString()
    for index in _indexes(items, least):
        docs = docs.where(F.size(_searcher(index, id_type)("text")) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains: ``doc_id, item_id, containment``.

    Letter case and punctuation don't matter. Null and wordless texts contain
    nothing and are in nothing; an item of fewer than five words is found
    where its words stand together. Repeated rows each give their pairs.
    """
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
