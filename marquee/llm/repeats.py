"""Repeated byte strings across a corpus, found by suffix sorting.

Every byte that lies in a string of ``length`` bytes which also starts earlier
in the corpus is removed. Sorting every suffix would move the corpus many times
over, so suffixes meet only where a repeat is possible:

1. Exact copies of a whole text are settled by its hash.
2. A text is cut into stretches of neighbouring strings that share their
   smallest 24-byte hash. Equal strings have equal smallest hashes, so a
   stretch whose hash occurs once holds no repeat and is dropped.
3. A stretch that is a whole copy of an earlier one is removed as it is.
4. The distinct stretches of one hash are sorted suffix by suffix: to a shallow
   depth by multikey sorting, eight bytes at a time, and from there, where
   prefixes are long and common, by what follows as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import BROADCAST_ROWS, broadcast_if_small
from marquee.llm.hashing import rolling_hashes, to_bytes, word_hashes
from marquee.session import ensure_checkpoint_dir
from marquee.tables import read_table

CORE = 24
SHALLOW = 16
#: Suffixes sorted at once.
CHUNK = 1 << 20
#: Distinct stretches of one hash that may meet in one task; more are compared string by string.
TOGETHER = 5_000


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, past-the-last start and smallest hash of each run of strings with the same smallest hash.

    The last array tells where that hash stands more than once in the text, as
    it does in a stretch that repeats itself.
    """
    n = len(data) - length + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), np.zeros(0, bool)
    width = length - CORE + 1
    hashes = rolling_hashes(data, CORE)
    padded = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(hashes)] = hashes
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(back[:n], ahead[width - 1 : width - 1 + n])
    starts = np.concatenate(([0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1))
    core = smallest[starts]
    maybe = np.zeros(1 << 16, bool)
    maybe[core >> np.uint64(48)] = True
    values, times = np.unique(hashes[maybe[hashes >> np.uint64(48)]], return_counts=True)
    return starts, np.append(starts[1:], n), core, times[np.searchsorted(values, core)] > 1


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A group number for each start; equal for equal strings of ``length`` bytes, in the order of their first bytes."""
    group = np.zeros(len(starts), np.int64)
    rest = rolling_hashes(data, length - SHALLOW)
    keys = [np.ascontiguousarray(data[starts[:, None] + np.arange(d, d + 8)]).view(">u8").ravel() for d in range(0, SHALLOW, 8)]
    for key in [*keys, rest[starts + SHALLOW]]:
        order = np.lexsort((key, group))
        new = np.ones(len(order), np.int64)
        new[1:] = (key[order][1:] != key[order][:-1]) | (group[order][1:] != group[order][:-1])
        group[order] = np.cumsum(new) - 1
    return group


def later_ranges(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """``doc_id, start, end``: what of the stretches ``bytes`` also starts earlier in one of them."""
    data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    sizes = rows["bytes"].map(len).to_numpy()
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    group = equal_strings(data, (np.cumsum(sizes) - sizes)[row] + offset, length)
    doc, at = rows["doc_id"].to_numpy()[row], rows["at"].to_numpy()[row] + offset
    order = np.lexsort((at, doc, group))
    later = np.zeros(len(row), bool)
    later[order[1:]] = group[order][1:] == group[order][:-1]
    found = np.flatnonzero(later)
    cut = np.flatnonzero((np.diff(found) > 1) | (np.diff(row[found]) > 0)) + 1
    first, last = found[np.concatenate(([0], cut))[: len(found)]], found[np.concatenate((cut - 1, [len(found) - 1]))[: len(found)]]
    return pd.DataFrame({"doc_id": doc[first], "start": at[first], "end": at[last] + length})


def _texts_once(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The documents without later copies of whole texts, and those copies as ranges to remove."""
    texts = docs.select("doc_id", F.md5("text").alias("key"), F.octet_length("text").alias("size")).where(F.col("size") >= length)
    first = texts.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = texts.join(first, "key").where("doc_id > first").select("doc_id", F.lit(0).alias("start"), F.col("size").alias("end")).distinct().checkpoint()
    later = broadcast_if_small(copies.select(F.col("doc_id").alias("copy")).distinct().checkpoint())
    return docs.join(later, F.col("doc_id") == F.col("copy"), "left_anti").where(F.octet_length("text") >= length), copies


def repeated_ranges(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """``doc_id, start, end``: byte ranges, possibly overlapping, that together are all bytes to remove."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs, copies = _texts_once(docs.select("doc_id", "text").where("doc_id IS NOT NULL"), length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                data = to_bytes(text)
                starts, ends, core, twice = stretches(data, length)
                whole = word_hashes(data, starts, ends + length - 1)
                out.append((np.full(len(starts), doc), starts.astype(np.int32), (ends + length - 1).astype(np.int32), core.view(np.int64), whole.view(np.int64), 1 + twice.astype(np.int32)))
            if out:
                yield pd.DataFrame(dict(zip(("doc_id", "start", "end", "core", "whole", "times"), map(np.concatenate, zip(*out)))))

    pieces = docs.mapInPandas(cut, "doc_id long, start int, end int, core long, whole long, times int")
    repeated = pieces.groupBy("core").agg(F.sum("times").alias("n")).where("n > 1").select("core").checkpoint()
    pieces = pieces.join(broadcast_if_small(repeated, 4 * BROADCAST_ROWS), "core").checkpoint()

    place = F.struct("doc_id", "start", "end")
    distinct = pieces.groupBy("core", "whole").agg(F.min(place).alias("first"), F.max("times").alias("times")).checkpoint()
    again = pieces.join(distinct, ["core", "whole"]).where(F.struct("doc_id", "start") > F.struct("first.doc_id", "first.start")).select("doc_id", "start", "end")
    kinds = distinct.groupBy("core").agg(F.sum("times").alias("kinds")).where("kinds > 1")
    unlike = distinct.join(kinds, "core").select("first.*", "core", (F.col("kinds") > TOGETHER).alias("crowded"))
    wanted = unlike.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_list(F.struct("start", "end", "core", "crowded")).alias("wanted")).checkpoint()

    at = F.col("piece")
    piece = F.substring(F.col("text").cast("binary"), at["start"] + 1, at["end"] - at["start"])
    read = (
        docs.join(broadcast_if_small(wanted, entries_of="wanted"), F.col("doc_id") == F.col("of_doc"))
        .select("doc_id", "text", F.explode("wanted").alias("piece"))
        .select("doc_id", at["start"].alias("at"), at["core"].alias("core"), at["crowded"].alias("crowded"), piece.alias("bytes"))
        .checkpoint()
    )

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for _, rows in batch.groupby((batch["core"] != batch["core"].shift()).cumsum()):
                if held and size > CHUNK and held[-1]["core"].iloc[-1] != rows["core"].iloc[0]:
                    yield later_ranges(pd.concat(held, ignore_index=True), length)
                    held, size = [], 0
                held.append(rows)
                size += int(rows["bytes"].map(len).sum())
        if held:
            yield later_ranges(pd.concat(held, ignore_index=True), length)

    ranges = "doc_id long, start int, end int"
    sorted_pieces = read.where("NOT crowded").drop("crowded").repartition("core").sortWithinPartitions("core").mapInPandas(sort, ranges)

    offset = F.explode(F.sequence(F.lit(0), F.length("bytes") - length)).alias("offset")
    strings = read.where("crowded").select("doc_id", "at", "bytes", offset)
    string = F.substring(F.col("bytes"), F.col("offset") + 1, F.lit(length))
    strings = strings.select("doc_id", (F.col("at") + F.col("offset")).alias("at"), F.xxhash64(string).alias("string"))
    first = strings.groupBy("string").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    crowded = strings.join(first, "string").where(F.struct("doc_id", "at") > F.col("first")).select("doc_id", F.col("at").alias("start"), (F.col("at") + length).alias("end"))
    return copies.unionAll(again).unionAll(sorted_pieces).unionAll(crowded)


def merge_ranges(starts: np.ndarray, ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The union of ranges, cut at ``size``, as separate ranges in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts, ends)):
        end = min(end, size)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        elif start < end:
            out.append((int(start), int(end)))
    return out


def remove_repeats(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """All columns of the documents, the ``removed`` ranges, and ``kept``, the bytes left; these replace columns of their names."""

    @F.pandas_udf("struct<removed:array<struct<start:int,end:int>>,kept:binary>")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        removed, kept = [], []
        for text, found in zip(texts, ranges):
            data = (text or "").encode("utf-8", "surrogatepass")
            merged = merge_ranges(*zip(*((r["start"], r["end"]) for r in found)), len(data)) if found is not None and len(found) else []
            edges = [0, *(e for r in merged for e in r), len(data)]
            removed.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pd.DataFrame({"removed": removed, "kept": kept})

    found = repeated_ranges(docs, length=length).groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set(F.struct("start", "end")).alias("ranges")).checkpoint()
    joined = docs.join(broadcast_if_small(found, entries_of="ranges"), docs["doc_id"] == F.col("of_doc"), "left")
    others = [docs[c] for c in docs.columns if c not in ("removed", "kept")]
    return joined.select(F.struct(*others).alias("doc"), cut(docs["text"], "ranges").alias("cut")).select("doc.*", "cut.removed", "cut.kept")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    Earlier means a smaller ``doc_id``, or an earlier place in the document. A
    null text is empty. A row without an id loses nothing and takes nothing
    from others. Rows that share an id count as one document: each loses the
    places that any of them loses.
    """
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select(
        "doc_id",
        (F.length("kept") + lost).cast("long").alias("n_bytes"),
        lost.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
