"""Licence notices by a positional index of rare words.

Short notices are indexed whole, licence texts by paragraph, so that a file
with part of a licence is found too. The notices' words are weighed by how few documents of the corpus hold them,
and the rarest of each notice become its postings: word and place. Every such
word in a file votes for the place where the notice would begin; a place on
which enough of a notice's rare words agree is a candidate, and the notice
counts when the file also has its mandatory key phrases.

Everything is a column expression, so no document leaves the JVM.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir
from marquee.tables import read_table

#: Phrases that alone prove a licence, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Well-known notices, and paragraphs of licence texts: label, wording, and the key phrases that must stand in the file.
NOTICES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("agpl-3", "licensed under the gnu affero general public license version 3", ("gnu affero general public license", "version 3")),
    ("all-rights-reserved", "all rights reserved", ("all rights reserved",)),
    ("apache-2", "licensed under the apache license version 2 0", ("apache license",)),
    (
        "apache-2",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
        "without warranties or conditions of any kind either express or implied",
        ("software distributed under the license is distributed on an as is basis",),
    ),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("redistribution and use in source and binary forms",)),
    (
        "bsd",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        ("redistributions of source code must retain the above copyright notice",),
    ),
    (
        "bsd",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
        "in the documentation and or other materials provided with the distribution",
        ("redistributions in binary form must reproduce the above copyright notice",),
    ),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4 0",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", ("creative commons attribution sharealike",)),
    ("gpl-2", "licensed under the gnu general public license version 2", ("gnu general public license", "version 2")),
    ("gpl-3", "licensed under the gnu general public license version 3", ("gnu general public license", "version 3")),
    (
        "gpl-2",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software "
        "foundation either version 2 of the license or at your option any later version",
        ("terms of the gnu general public license", "either version 2 of the license"),
    ),
    (
        "gpl-3",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software "
        "foundation either version 3 of the license or at your option any later version",
        ("terms of the gnu general public license", "either version 3 of the license"),
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies",
        ("for any purpose with or without fee is hereby granted",),
    ),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3", ("gnu lesser general public license", "version 3")),
    ("mit", "released under the mit license", ("mit license",)),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction",
        ("permission is hereby granted free of charge",),
    ),
    (
        "mit",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        ("shall be included in all copies or substantial portions of the software",),
    ),
    (
        "mit",
        "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of "
        "contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software",
        ("in no event shall the authors or copyright holders be liable",),
    ),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0", ("mozilla public license",)),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    (
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any "
        "damages arising from the use of this software",
        ("in no event will the authors be held liable for any damages",),
    ),
)

#: Rare words of a notice that are indexed, and the share of them that must agree on its place.
INDEXED_WORDS = 5
AGREEING = 0.6


def file_words() -> Column:
    """Lower-case words: ASCII letters and digits, and every other non-ASCII character."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    return F.coalesce(words, F.array().cast("array<string>"))


def _stands_at(words: Column, word: Column, at: Column, phrase: str) -> Column:
    first, *rest = phrase.split()
    return reduce(lambda found, i: found & (F.get(words, at + i + 1) == rest[i]), range(len(rest)), word == first)


def _postings(docs: DataFrame) -> list[tuple[int, str, int]]:
    """``(notice, word, place)`` for the rarest words of each notice; only counts of the notices' words are collected."""
    vocabulary = sorted({w for _, text, _ in NOTICES for w in text.split()})
    held = docs.select(F.explode(F.array_intersect(file_words(), F.array(*map(F.lit, vocabulary)))).alias("word")).groupBy("word").count()
    counts = dict(map(tuple, held.collect()))
    total = max([1, *counts.values()])
    idf = {w: math.log((1 + total) / (1 + counts.get(w, 0))) for w in vocabulary}
    out = []
    for number, (_, text, _) in enumerate(NOTICES):
        places = sorted(enumerate(text.split()), key=lambda x: (-idf[x[1]], x[0]))
        out += [(number, word, at) for at, word in places[:INDEXED_WORDS]]
    return out


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, places, licenses`` of every document.

    ``places`` lists label and first word of each phrase found; ``licenses``
    label and score, the share of the notice's indexed words that agree, of
    each notice found.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    postings = _postings(docs)
    rare = sorted({word for _, word, _ in postings})
    words = F.col("words")

    def phrase_at(word: Column, at: Column) -> Column:
        cases = [(_stands_at(words, word, at, phrase), F.struct(F.lit(label).alias("label"), at.cast("long").alias("at"))) for phrase, label in PHRASES.items()]
        return reduce(lambda chosen, case: chosen.when(*case), cases[1:], F.when(*cases[0]))

    def rare_at(word: Column, at: Column) -> Column:
        return F.when(word.isin(rare), F.struct(word.alias("word"), at.alias("at")))

    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_key"), file_words().alias("words")).select(
        "doc_id",
        "text_key",
        F.size(words).cast("long").alias("n_words"),
        F.array_compact(F.transform(words, phrase_at)).alias("places"),
        F.array_compact(F.transform(words, rare_at)).alias("rare"),
        "words",
    )
    # Only files with a rare word need their words joined into one string.
    joined = F.when(F.size("rare") > 0, F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))
    has_phrases = [
        F.when(reduce(Column.__and__, [F.col("joined").contains(f" {phrase} ") for phrase in phrases]), F.lit(number))
        for number, (_, _, phrases) in enumerate(NOTICES)
    ]
    scanned = (
        scanned.withColumn("joined", joined)
        .withColumn("proved", F.array_compact(F.array(*has_phrases)))
        .select("doc_id", "text_key", "n_words", "places", F.when(F.size("proved") > 0, F.col("rare")).alias("rare"), "proved")
        .checkpoint()
    )
    index = F.broadcast(spark.createDataFrame(postings, "notice int, posted string, place int"))
    needed = {n: sum(p[0] == n for p in postings) for n in range(len(NOTICES))}
    notices = F.broadcast(spark.createDataFrame([(n, label, needed[n]) for n, (label, _, _) in enumerate(NOTICES)], "notice int, label string, indexed int"))
    votes = (
        scanned.select("doc_id", "text_key", "proved", F.explode("rare").alias("hit"))
        .join(index, F.col("hit.word") == F.col("posted"))
        .where(F.array_contains("proved", F.col("notice")))
        .groupBy("doc_id", "text_key", "notice", (F.col("hit.at") - F.col("place")).alias("start"))
        .agg(F.count_distinct("place").alias("agree"))
        .join(notices, "notice")
        .where(F.col("agree") >= AGREEING * F.col("indexed"))
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"))
        .agg(F.collect_set(F.struct("label", (F.col("agree") / F.col("indexed")).alias("score"))).alias("licenses"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & F.col("text_key").eqNullSafe(F.col("of_text"))
    return scanned.join(votes, same, "left").select("doc_id", "n_words", "places", F.coalesce("licenses", F.array().cast("array<struct<label:string,score:double>>")).alias("licenses"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``. The base columns are about the phrases alone; ``labels`` adds the
    notices. ``score`` is 1 where a phrase stands, else the best notice's. A
    null text counts as empty. Repeated rows each get their row.
    """
    found = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.col("places.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("licenses.label"))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("licenses.score"), F.lit(0.0))).alias("score"),
    )
