"""Structured Streaming jobs over the ratings feed.

The feed folder is read as a file stream with the declared schema. Every job
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off, and writes each micro-batch under its batch number: a batch that is
replayed after a failure overwrites its own output instead of adding to it,
which makes every sink exactly-once.

* :func:`ingest` appends clean rows and quarantined rows to two tables.
* :func:`latest` merges each batch into the current-ratings table.
* :func:`daily_counts` keeps per-day, per-movie counts as streaming state
  (no watermark: late rows update their own day and are never dropped), and
  refreshes the top movies of every day the batch touched.
* :func:`sessions` re-derives the sessions of the users a batch touched from
  all their clean rows so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.dates import utc_date
from marquee.operators.bucketed import BucketedTable
from marquee.operators.latest import LatestRatingsTable
from marquee.operators.topk import top_k_per_group
from marquee.plans.ratings_stats import parts_of
from marquee.sources.ratings import RATINGS_SCHEMA, classify, clean_ratings, timed_valid_ratings
from marquee.sources.sinks import is_file, list_dirs, remove_dir

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Counting the keys costs a look-up for each one written.
COUNT_KEYS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SESSION_GAP_SECONDS = 1800
#: A backlog of files is worked off in batches of this many.
FILES_PER_BATCH = 1000
#: The rows behind the sessions are kept in this many folders by user.
USER_BUCKETS = 16


def read_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a file stream; a folder streams its files, a single file streams alone.

    A file stream watches a folder, so a single-file feed is read as its
    folder filtered to that file's name.
    """
    reader = spark.readStream.schema(RATINGS_SCHEMA).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
    if is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``.

    State is kept in RocksDB, on the executors' disks, unless the session names another store. A query that is resumed
    keeps the store it began with.
    """
    conf = stream.sparkSession.conf
    chosen = conf.get(STATE_STORE, None)
    counted = conf.get(COUNT_KEYS, None)
    conf.set(STATE_STORE, chosen or ROCKSDB)
    conf.set(COUNT_KEYS, counted or "false")
    try:
        query = (
            stream.writeStream.foreachBatch(handler)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if chosen is None:
            conf.unset(STATE_STORE)
        if counted is None:
            conf.unset(COUNT_KEYS)
    query.awaitTermination()


def _batches(spark: SparkSession, root: str) -> list[str]:
    return [f"{root}/{d}" for d in list_dirs(spark, root) if d.startswith("batch=")]


# ---------------------------------------------------------------- ingest


def ingest(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Clean rows go to ``out/clean``, rejected rows with their reason to ``out/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = classify(batch).persist()
        try:
            clean = tagged.where(F.col("reason").isNull()).select("userId", "movieId", "rating", "rated_at")
            bad = tagged.where(F.col("reason").isNotNull()).select(*RATINGS_SCHEMA.fieldNames(), "reason")
            clean.write.mode("overwrite").parquet(f"{out}/clean/batch={batch_id}")
            bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        finally:
            tagged.unpersist()

    _run(read_stream(spark, source, files_per_batch), handle, f"{out}/_checkpoint")
    return read_clean(spark, out)


def read_clean(spark: SparkSession, out: str) -> DataFrame:
    parts = _batches(spark, f"{out}/clean")
    if not parts:
        return spark.createDataFrame([], "userId bigint, movieId bigint, rating double, rated_at timestamp")
    return spark.read.option("basePath", f"{out}/clean").parquet(*parts).drop("batch")


# ---------------------------------------------------------------- latest ratings


def latest(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    table = LatestRatingsTable(spark, f"{out}/latest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(clean_ratings(batch), version=batch_id)

    _run(read_stream(spark, source, files_per_batch), handle, f"{out}/_checkpoint")
    current = table.read()
    if current is None:
        return spark.createDataFrame([], "userId bigint, movieId bigint, rating double, rated_at timestamp")
    return current


# ---------------------------------------------------------------- daily counts and trending


def replaced(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """The new rows, and the old ones whose key none of them has."""
    return old.join(new.select(*key).distinct(), key, "left_anti").unionByName(new)


def daily_counts(spark: SparkSession, source: str, out: str, k: int = 10, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Per (UTC day, movie) counts and means, and the top ``k`` movies of each day."""
    empty_counts = "day date, movieId bigint, ratings bigint, mean_rating double"
    counts_table = BucketedTable(spark, f"{out}/daily", ["day"])
    trend_table = BucketedTable(spark, f"{out}/trending", ["day"])
    timed = timed_valid_ratings(read_stream(spark, source, files_per_batch)).where(F.col("rated_at").isNotNull())
    agg = timed.groupBy(utc_date("rated_at").alias("day"), "movieId").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum")
    )

    def handle(updated: DataFrame, batch_id: int) -> None:
        if trend_table.has(batch_id):
            return
        # Written once, since every further look at the batch would go through the state again.
        place = f"{out}/updated/batch={batch_id}"
        updated.select("day", "movieId", "ratings", (F.col("rating_sum") / F.col("ratings")).alias("mean_rating")).write.mode("overwrite").parquet(place)
        upd = spark.read.schema(empty_counts).parquet(place)
        try:
            counts_table.update(upd, batch_id, lambda old, new: replaced(old, new, ["day", "movieId"]))
            touched = counts_table.read_beside(upd, batch_id).join(upd.select("day").distinct(), "day", "left_semi")
            fresh = top_k_per_group(touched, ["day"], [F.col("ratings").desc(), F.col("movieId").asc()], k, salt_of=F.col("movieId"))
            trend_table.update(fresh.select("day", "rank", "movieId", "ratings"), batch_id, lambda old, new: replaced(old, new, ["day"]))
        finally:
            remove_dir(spark, place)

    _run(agg, handle, f"{out}/_checkpoint", output_mode="update")
    counts = counts_table.read() or spark.createDataFrame([], empty_counts)
    trend = trend_table.read() or spark.createDataFrame([], "day date, rank int, movieId bigint, ratings bigint")
    return counts, trend


# ---------------------------------------------------------------- sessions


def sessionize(timed: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of ``(userId, rated_at)`` rows: a gap above ``gap`` seconds starts a new one.

    Two levels keep each sort small: rows are first cut into sessions within a
    (user, UTC day) group; those pieces, far fewer than rows, are then chained
    per user, merging pieces whose start is within ``gap`` of the furthest end
    seen before them. Both times the rows are dealt out to as many tasks as
    they need, so that a task's memory does not grow with the feed.
    """
    parts = parts_of(timed)
    t = F.unix_seconds(F.col("rated_at"))
    day_w = Window.partitionBy("userId", "_day").orderBy("_t")
    pieces = (
        timed.select("userId", F.col("rated_at"), t.alias("_t"), utc_date("rated_at").alias("_day"))
        .repartition(parts, "userId", "_day")
        .withColumn("_new", F.coalesce((F.col("_t") - F.lag("_t").over(day_w)) > gap, F.lit(True)).cast("int"))
        .withColumn("_sid", F.sum("_new").over(day_w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("userId", "_day", "_sid")
        .agg(F.min("_t").alias("s"), F.max("_t").alias("e"), F.count(F.lit(1)).alias("n"))
        .repartition(parts, "userId")
    )
    user_w = Window.partitionBy("userId").orderBy("s", "e")
    prev_end = F.max("e").over(user_w.rowsBetween(Window.unboundedPreceding, -1))
    chained = pieces.withColumn("_new", F.coalesce((F.col("s") - prev_end) > gap, F.lit(True)).cast("int")).withColumn(
        "_gid", F.sum("_new").over(user_w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return chained.groupBy("userId", "_gid").agg(
        F.timestamp_seconds(F.min("s")).alias("session_start"),
        F.timestamp_seconds(F.max("e")).alias("session_end"),
        F.sum("n").alias("ratings"),
    ).drop("_gid")


def sessions(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    rows_table = f"{out}/rows"
    sess_table = BucketedTable(spark, f"{out}/sessions", ["userId"])
    bucket = F.pmod(F.xxhash64("userId"), F.lit(USER_BUCKETS)).cast("int").alias("bucket")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if sess_table.has(batch_id):
            return
        timed = timed_valid_ratings(batch).where(F.col("rated_at").isNotNull()).select("userId", "rated_at", bucket)
        timed.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{rows_table}/batch={batch_id}")
        timed = spark.read.schema("userId bigint, rated_at timestamp, bucket int").parquet(f"{rows_table}/batch={batch_id}")
        users = timed.select("userId", "bucket").distinct()
        touched = [r.bucket for r in users.select("bucket").distinct().collect()]
        parts = [p for p in _batches(spark, rows_table) if int(p.rsplit("=", 1)[1]) <= batch_id]
        rows = spark.read.schema("userId bigint, rated_at timestamp, batch bigint, bucket int").option("basePath", rows_table).parquet(*parts)
        fresh = sessionize(rows.where(F.col("bucket").isin(touched)).join(users, "userId", "left_semi"))
        sess_table.update(fresh, batch_id, lambda old, new: replaced(old, new, ["userId"]))

    _run(read_stream(spark, source, files_per_batch), handle, f"{out}/_checkpoint")
    return sess_table.read() or spark.createDataFrame([], "userId bigint, session_start timestamp, session_end timestamp, ratings bigint")
