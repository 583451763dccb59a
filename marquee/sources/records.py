"""Reading CSV files whose quoted fields hold line breaks, many tasks to a file.

A line break may end a record or stand inside a field, and only the quotes
before it tell which. Spark's own reader therefore gives such a file to one
task. Here the lines of each split are read in parallel twice. The first time
only their quotes are counted, which tells the splits that begin inside a
field. The second time each split joins its lines into records; the few that
cross into the next split come in pieces and are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.sinks import CSV_OPTIONS

#: Kinds of text that a split gives: a record, the header, and the end, middle or start of a record that crosses splits.
RECORD, HEADER, END, MIDDLE, START = range(5)
_SCHEMA = pa.schema([("file", pa.int64()), ("block", pa.int64()), ("kind", pa.int32()), ("text", pa.string())])


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its split and whether it has an odd number of quotes."""
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value", (quotes % 2).cast("boolean").alias("odd"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines (``file, block, value, odd, inside``) of each split into records."""
    split, held, inside, first = None, [], False, RECORD

    def table(texts: list[str], kinds: list[int]) -> pa.RecordBatch:
        n = len(texts)
        return pa.RecordBatch.from_arrays([pa.array([split[0]] * n, pa.int64()), pa.array([split[1]] * n, pa.int64()), pa.array(kinds, pa.int32()), pa.array(texts, pa.string())], schema=_SCHEMA)

    def rest() -> list[pa.RecordBatch]:
        return [table(["\n".join(held)], [MIDDLE if first == END else START])] if held else []

    for batch in batches:
        places = np.stack([batch["file"].to_numpy(), batch["block"].to_numpy()])
        edges = np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *edges], [*edges, batch.num_rows]):
            part, now = batch.slice(a, b - a), (int(places[0, a]), int(places[1, a]))
            if now != split:
                yield from rest()
                split, held, inside = now, [], part["inside"][0].as_py()
                first = END if inside else RECORD if now[1] else HEADER
            odd = part["odd"].to_numpy(zero_copy_only=False)
            if not inside and first == RECORD and not odd.any():
                yield table(part["value"].to_pylist(), [RECORD] * part.num_rows)
                continue
            texts, kinds = [], []
            for line, turns in zip(part["value"].to_pylist(), odd):
                held.append(line)
                inside ^= bool(turns)
                if not inside:
                    texts.append("\n".join(held))
                    kinds.append(first)
                    held, first = [], RECORD
            yield table(texts, kinds)
    if split:
        yield from rest()


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The rows of headed CSV files with every column as text, exactly as written; an empty field is null."""
    lines = _lines(spark, path)
    splits = lines.groupBy("file", "block").agg((F.count_if("odd") % 2).alias("odd"))
    before = F.sum("odd").over(Window.partitionBy("file").orderBy("block")) - F.col("odd")
    inside = splits.select("file", "block", (before % 2 == 1).alias("inside")).where("inside")
    # Few splits begin inside a field, and only a broadcast leaves the lines in order.
    parts = lines.join(F.broadcast(inside), ["file", "block"], "left").select("file", "block", "value", "odd", F.coalesce("inside", F.lit(False)).alias("inside"))
    parts = parts.mapInArrow(_joined, "file long, block long, kind int, text string")

    in_order = Window.partitionBy("file").orderBy("block", "kind")
    crossing = parts.where(F.col("kind") >= END).withColumn("record", F.sum((F.col("kind") == START).cast("int")).over(in_order))
    pieces = F.array_sort(F.collect_list(F.struct("block", "kind", "text")))
    crossing = crossing.groupBy("file", "record").agg(F.array_join(pieces["text"], "\n").alias("text"))
    texts = parts.where(F.col("kind") == RECORD).select("text").unionAll(crossing.select("text")).where("text NOT IN ('', '\\r')")

    columns = spark.read.options(**CSV_OPTIONS).csv(path).columns
    schema = ", ".join(f"c{i} string" for i in range(len(columns)))
    whole = F.when(F.endswith("text", F.lit("\r")), F.left("text", F.length("text") - 1)).otherwise(F.col("text"))
    rows = texts.select(F.from_csv(whole, schema, CSV_OPTIONS | {"multiLine": "true", "lineSep": "\n"}).alias("row"))
    return rows.select(*(F.nullif(F.col(f"row.c{i}"), F.lit("")).alias(c) for i, c in enumerate(columns)))
