"""Operators and column functions on small hand-built rows, checked by brute force."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from marquee.functions.dates import rating_time
from marquee.functions.literals import literal_names, record_count
from marquee.functions.text import bigrams, normalize_text, tokenize, year_in_text
from marquee.operators import topk
from marquee.operators.topk import global_rank, top_k_per_group


def brute_cosine(rows):
    by_movie = defaultdict(dict)
    for u, m, r in rows:
        by_movie[m][u] = r
    out = {}
    for a, b in itertools.combinations(sorted(by_movie), 2):
        common = set(by_movie[a]) & set(by_movie[b])
        if not common:
            continue
        dot = sum(by_movie[a][u] * by_movie[b][u] for u in common)
        na = math.sqrt(sum(v * v for v in by_movie[a].values()))
        nb = math.sqrt(sum(v * v for v in by_movie[b].values()))
        out[(a, b)] = dot / (na * nb)
    return out


def test_top_k_per_group_shuffles_only_candidates(spark, capsys, monkeypatch):
    df = spark.range(500).selectExpr("id % 3 AS g", "id AS item", "id % 7 AS score")
    first = lambda: top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("item").asc()], 5, salt_of=F.col("item"))
    few = first()
    few.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    monkeypatch.setattr(topk, "LARGE_K", 1)
    assert sorted(few.collect()) == sorted(first().collect())


def test_top_k_per_group_with_ties_and_a_dominant_group(spark):
    rng = random.Random(3)
    rows = [(0, i, float(rng.randint(0, 20))) for i in range(500)]
    rows += [(g, i, float(rng.randint(0, 5))) for g in range(1, 6) for i in range(rng.randint(1, 15))]
    df = spark.createDataFrame(rows, "g long, item long, score double")
    ranked = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("item").asc()], 10, salt_of=F.col("item"), salt=4)
    got = defaultdict(list)
    for r in ranked.collect():
        got[r.g].append((r.rank, r.item))
    groups = defaultdict(list)
    for g, i, s in rows:
        groups[g].append((-s, i))
    for g, items in groups.items():
        want = [(n + 1, i) for n, (_, i) in enumerate(sorted(items)[:10])]
        assert sorted(got[g]) == want


def test_global_rank_numbers_every_row_once(spark):
    rows = [(i, float(i % 17)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(5)
    ranked = global_rank(df, [F.col("v").desc(), F.col("id").asc()], partitions=4).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r.id) for r in ranked) == [(n + 1, r[0]) for n, r in enumerate(want)]


def test_rating_time_formats(spark):
    # Made-up feed timestamps, valid and broken.
    rows = [("0",), ("1262304000",), ("2010-01-01 00:00:00",), ("2010-13-01 00:00:00",), ("2010-01-01",), ("12a",), (None,), ("",)]
    df = spark.createDataFrame(rows, "t string").select(F.unix_seconds(rating_time("t")).alias("s"))
    assert [r.s for r in df.collect()] == [0, 1262304000, 1262304000, None, None, None, None, None]


def test_literal_names_odd_inputs(spark):
    # Made-up catalogue list literals: quoting, escapes, None ids and names, broken text.
    rows = [
        ("[{'id': 18, 'name': 'Drama'}, {'id': 80, 'name': 'Crime'}]", ["Drama", "Crime"], 2),
        ("[]", [], 0),
        (None, None, None),
        ('[{\'name\': "Nature\'s Films", \'id\': None}]', ["Nature's Films"], 1),
        ("[{'name': 'A\\xa0B', 'id': 1}, {'name': 'A\\xa0B', 'id': 1}]", ["A\xa0B", "A\xa0B"], 2),
        ("[{'name': None, 'id': 3}]", [None], 1),
        ("[{'name': 'Science Fiction', 'id': 878}", None, None),
        ("not a list", None, None),
        ("[{'name': 'Curly {brace}', 'id': 2}]", ["Curly {brace}"], 1),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "g string")
    got = df.select(literal_names("g").alias("n"), record_count("g").alias("c")).collect()
    for (text, names, count), row in zip(rows, got):
        assert row.n == names, text
        assert row.c == count, text


def test_text_functions(spark):
    df = spark.createDataFrame([("Sci-Fi, and the  MOON!",), ("",), (None,)], "t string")
    toks = df.select(tokenize(normalize_text("t")).alias("w")).collect()
    assert toks[0].w == ["scifi", "and", "the", "moon"]
    assert toks[1].w == []
    bg = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "w array<string>").select(bigrams("w").alias("b")).collect()
    assert [r.b for r in bg] == [["a b", "b c"], [], []]


def test_year_in_text_rules(spark):
    rows = [
        ("Set in 1968.", "x19505", 1950),
        ("2017 and 2018", None, 2017),
        (None, "no year 1929 or 2018", None),
        ("1930", "1999", 1930),
        (None, None, None),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "title string, overview string")
    got = [r.y for r in df.select(year_in_text(["title", "overview"]).alias("y")).collect()]
    assert got == [y for _, _, y in rows]
