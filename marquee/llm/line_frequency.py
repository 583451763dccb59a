"""Quality rules: counts within a document, and lines repeated across a host.

Two rules look at a document alone: too few words, or too many words in
repeated three-word windows. The third looks across documents. Each line is
normalised and hashed, the distinct documents that hold it are counted per
host (the ``source`` column), and lines above the limit are removed as
template text. A document that loses most of its words that way is rejected.

Everything is a column expression, so no document leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir
from marquee.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Most line hashes (8 bytes each) that are sent to every executor; more are joined by a shuffle.
BROADCAST_LINES = 1_000_000
#: A line of this many words is template text if so many documents of a host hold it, whatever their share.
LONG_LINE, MAX_DOCS = 5, 1000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _lines() -> Column:
    return F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ in letter case or white space only."""
    return F.xxhash64(F.trim(F.lower(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " "))))


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows found twice or more, each counted once."""
    windows = F.transform(
        words,
        lambda w, i: F.when(F.get(words, i + 2).isNotNull(), F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))),
    )

    def repeated(sorted_windows: Column) -> Column:
        def twin(i: Column) -> Column:
            return F.get(sorted_windows, i)["hash"]

        found = F.filter(sorted_windows, lambda w, i: F.coalesce(w["hash"] == twin(F.greatest(i, F.lit(1)) - 1), F.lit(False)) & (i > 0) | F.coalesce(w["hash"] == twin(i + 1), F.lit(False)))
        return F.sort_array(F.transform(found, lambda w: w["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda a, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - a, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return _let(_let(F.sort_array(F.array_compact(windows)), repeated), covered)


def frequent_lines(docs: DataFrame, *, max_share: float = 0.01, min_docs: int = 10, max_docs: int = MAX_DOCS) -> DataFrame:
    """``source, lines``: per host, the hashes of lines held by more than ``max_share`` of its documents and by over ``min_docs``.

    Lines of five words or more are also frequent once over ``max_docs`` documents of the host hold them, however
    large it is. Documents are told apart by ``doc_id``.
    """
    keyed = F.transform(_lines(), lambda line: F.struct(_line_hash(line).alias("line"), (F.regexp_count(line, F.lit(WORD)) >= LONG_LINE).alias("long")))
    lines = docs.select("source", "doc_id", F.explode(F.array_distinct(keyed)).alias("of")).select("source", "doc_id", "of.line", "of.long")
    held = lines.groupBy("source", "line", "long").agg(F.count_distinct("doc_id").alias("docs")).where(F.col("docs") > min_docs)
    hosts = docs.groupBy(F.col("source").alias("host")).agg(F.count_distinct("doc_id").alias("host_docs"))
    above = held.join(hosts, F.col("source").eqNullSafe(F.col("host"))).where((F.col("docs") > max_share * F.col("host_docs")) | F.col("long") & (F.col("docs") > max_docs))
    return above.groupBy("source").agg(F.collect_list("line").alias("lines"))


def judge_documents(docs: DataFrame, *, max_share: float = 0.01, min_docs: int = 10, max_docs: int = MAX_DOCS, most_removed: float = 0.5) -> DataFrame:
    """All columns of the documents with their counts and verdict in ``rules`` and what is left of the text in ``clean_text``.

    ``rules`` holds ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_removed_words, base_failed, kept``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    frequent = frequent_lines(docs, max_share=max_share, min_docs=min_docs, max_docs=max_docs).select(F.col("source").alias("host"), F.col("lines").alias("frequent")).checkpoint()
    if (frequent.agg(F.sum(F.size("frequent"))).first()[0] or 0) <= BROADCAST_LINES:
        frequent = F.broadcast(frequent)
    joined = docs.join(frequent, docs["source"].eqNullSafe(F.col("host")), "left")
    text = docs["text"]
    none = F.array().cast("array<bigint>")
    measured = joined.select(
        *(docs[c] for c in docs.columns),
        F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>")).alias("_words"),
        F.coalesce(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), F.array().cast("array<string>")).alias("_lines"),
        F.coalesce("frequent", none).alias("_frequent"),
    )
    in_template = F.filter("_lines", lambda line: F.array_contains(F.col("_frequent"), _line_hash(line)))
    counted = measured.withColumn(
        "rules",
        F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            _repeat_words(F.col("_words")).alias("n_repeat_words"),
            F.aggregate(in_template, F.lit(0).cast("long"), lambda n, line: n + F.regexp_count(line, F.lit(WORD))).alias("n_removed_words"),
        ),
    )
    rules = F.col("rules")
    failed = (rules["n_words"] < 50) | (100 * rules["n_repeat_words"] > 50 * rules["n_words"])
    clean = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(F.col("_frequent"), _line_hash(line)))
    return counted.select(
        *(F.col(c) for c in docs.columns if c not in ("rules", "clean_text")),
        rules.withField("base_failed", failed).withField("kept", ~failed & (rules["n_removed_words"] <= most_removed * rules["n_words"])).alias("rules"),
        F.array_join(clean, "\n").alias("clean_text"),
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document.

    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, n_removed_words``. A null text has no words and fails.
    A null source is a host of its own. Repeated rows each get their row and
    count as one document.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_words")
    return judge_documents(docs).select("doc_id", *(F.col(f"rules.{n}") for n in names))
