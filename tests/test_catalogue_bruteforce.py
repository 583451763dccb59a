"""Catalogue jobs against a plain-Python computation over the same lines.

Lists are read with ``ast.literal_eval``; everything else is direct loops,
so each rule is stated once more, independently of the Spark plans.
"""

from __future__ import annotations

import ast
import datetime as dt
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from marquee.jobs import catalogue

DIGITS_ID = re.compile(r"[0-9]{1,18}")
ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def load_lines(folder):
    return pq.read_table(os.path.join(folder, "movie_catalogue.parquet")).to_pylist()


def literal_names(text):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if not isinstance(value, list) or not all(isinstance(d, dict) for d in value):
        return None
    return [d["name"] for d in value if "name" in d]


def deduped(lines):
    first = {}
    for line in lines:
        if line["id"] is not None and DIGITS_ID.fullmatch(line["id"]):
            key = int(line["id"])
            if key not in first or line["line_no"] < first[key]["line_no"]:
                first[key] = line
    return first


def year_of(text):
    if text is None or not ISO_DATE.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text).year
    except ValueError:
        return None


def text_year(line):
    texts = [t for t in (line["title"], line["overview"]) if t is not None]
    found = [y for y in range(1930, 2018) if any(str(y) in t for t in texts)]
    return min(found) if found else None


def ranked_counts(counter):
    order = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))
    return {name: (n, i + 1) for i, (name, n) in enumerate(order)}


def peer_years(movies):
    dated = {k: year_of(m["release_date"]) for k, m in movies.items()}
    out = {}
    for key, m in movies.items():
        names = literal_names(m["production_companies"])
        if dated[key] is not None or not names:
            continue
        years = []
        for name in names:
            if name is None:
                continue
            for other, om in movies.items():
                text = om["production_companies"]
                if dated[other] is not None and text is not None and name in text:
                    years.append(dated[other])
        if years:
            out[key] = round(sum(years) / len(years))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    if request.param == "odd":
        from tests.conftest import odd_dir_of

        odd = odd_dir_of(data_root)
        if odd is None:
            pytest.skip("no odd-rows folder")
        return odd
    return os.path.join(data_root, request.param)


def test_parse_genre_names(spark, folder):
    want = {}
    for line in load_lines(folder):
        names = literal_names(line["genres"])
        want[line["line_no"]] = (names, None if names is None else len(ast.literal_eval(line["genres"])))
    got = {r.line_no: (r.genre_names, r.genre_count) for r in catalogue.parse_genre_names(spark, folder).collect()}
    assert got == want


def test_genre_counts_and_flags(spark, folder):
    movies = deduped(load_lines(folder))
    counts = Counter(n for m in movies.values() for n in (literal_names(m["genres"]) or []) if n is not None)
    want = ranked_counts(counts)
    got = {r.genre: (r.n, r.rank) for r in catalogue.genre_counts(spark, folder).collect()}
    assert got == want
    vocab = [g for g, (_, rank) in want.items() if rank <= 10]
    flags = {(k, g): int(m["genres"] is not None and g in m["genres"]) for k, m in movies.items() for g in vocab}
    got_flags = {(r.tmdbId, r.genre): r.flag for r in catalogue.genre_flags(spark, folder).collect()}
    assert got_flags == flags


def test_year_in_text(spark, folder):
    movies = deduped(load_lines(folder))
    got = {r.tmdbId: r.text_year for r in catalogue.year_in_text(spark, folder).collect()}
    assert got == {k: text_year(m) for k, m in movies.items()}


def test_company_peer_mean_year(spark, folder):
    movies = deduped(load_lines(folder))
    got = {r.tmdbId: r.peer_mean_year for r in catalogue.company_peer_mean_year(spark, folder).collect()}
    assert got == peer_years(movies)


def imputed_dates(movies):
    """``tmdbId -> (date, rule)`` by the four fallback rules."""
    years = [y for y in (year_of(m["release_date"]) for m in movies.values()) if y is not None]
    max_year = max(years) if years else None
    mean_year = round(sum(years) / len(years)) if years else None
    peers = peer_years(movies)
    out = {}
    for key, m in movies.items():
        if year_of(m["release_date"]) is not None:
            out[key] = (dt.date.fromisoformat(m["release_date"]), 0)
            continue
        ty = text_year(m)
        if m["status"] == "Planned" and max_year is not None:
            y, rule = max_year, 1
        elif ty is not None:
            y, rule = ty, 2
        elif key in peers:
            y, rule = peers[key], 3
        elif mean_year is not None:
            y, rule = mean_year, 4
        else:
            y, rule = None, None
        out[key] = (dt.date(y, 1, 1) if y is not None else None, rule)
    return out


def test_impute_release_dates(spark, folder):
    movies = deduped(load_lines(folder))
    got = {r.tmdbId: (r.release_date, r.rule) for r in catalogue.impute_release_dates(spark, folder).collect()}
    assert got == imputed_dates(movies)


def test_language_and_status_codes(spark, folder):
    movies = deduped(load_lines(folder))
    langs = ranked_counts(Counter(m["original_language"] for m in movies.values() if m["original_language"] is not None))
    top = {lang for lang, (_, rank) in langs.items() if rank <= 20}
    bucket = {k: (m["original_language"] if m["original_language"] in top else "other") for k, m in movies.items()}
    codes = {v: i for i, v in enumerate(sorted(set(bucket.values())))}
    got = {r.tmdbId: (r.language_bucket, r.original_language_enc) for r in catalogue.encode_language(spark, folder).collect()}
    assert got == {k: (b, codes[b]) for k, b in bucket.items()}

    statuses = Counter(m["status"] for m in movies.values() if m["status"] is not None)
    mode = min(statuses.items(), key=lambda kv: (-kv[1], kv[0]))[0] if statuses else None
    filled = {k: (m["status"] if m["status"] is not None else mode) for k, m in movies.items()}
    scodes = {v: i for i, v in enumerate(sorted({v for v in filled.values() if v is not None}))}
    got = {r.tmdbId: (r.status_filled, r.status) for r in catalogue.impute_encode_status(spark, folder).collect()}
    assert got == {k: (f, scodes.get(f)) for k, f in filled.items()}
