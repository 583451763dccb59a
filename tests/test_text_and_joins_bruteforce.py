"""Text features and rating-to-catalogue joins against plain-Python loops."""

from __future__ import annotations

import os
import string
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from marquee.jobs import catalogue, ratings
from tests.test_catalogue_bruteforce import deduped, imputed_dates, literal_names, load_lines, ranked_counts

PUNCT = str.maketrans("", "", string.punctuation)


def normalised(text):
    return text.lower().translate(PUNCT)


def stop_words(folder):
    return {r["word"] for r in pq.read_table(os.path.join(folder, "stop_words.parquet")).to_pylist()}


def tokens(text, stops):
    if text is None:
        return []
    return [w for w in normalised(text).split() if w not in stops]


def decade(date):
    return None if date is None else round(date.year, -1)


def valid_rows(folder):
    rows = pq.read_table(os.path.join(folder, "movie_ratings.parquet")).to_pylist()
    return [r for r in rows if r["movieId"] is not None and r["rating"] is not None and 0.5 <= r["rating"] <= 5.0]


def links(folder):
    return pq.read_table(os.path.join(folder, "movie_links.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    if request.param == "odd":
        from tests.conftest import odd_dir_of

        odd = odd_dir_of(data_root)
        if odd is None:
            pytest.skip("no odd-rows folder")
        return odd
    return os.path.join(data_root, request.param)


def test_tokens_bigrams_and_flags(spark, folder):
    movies = deduped(load_lines(folder))
    stops = stop_words(folder)
    want_tokens = {k: tokens(m["overview"], stops) for k, m in movies.items()}
    got_tokens = {r.tmdbId: r.tokens for r in catalogue.overview_tokens(spark, folder).collect()}
    assert got_tokens == want_tokens

    pairs = Counter(f"{a} {b}" for t in want_tokens.values() for a, b in zip(t, t[1:]))
    want_counts = ranked_counts(pairs)
    got_counts = {r.bigram: (r.n, r.rank) for r in catalogue.bigram_counts(spark, folder).collect()}
    assert got_counts == want_counts

    vocab = [b for b, (_, rank) in want_counts.items() if rank <= 13]
    want_flags = {
        (k, b.replace(" ", "_")): int(m["overview"] is not None and b in normalised(m["overview"]))
        for k, m in movies.items()
        for b in vocab
    }
    got_flags = {(r.tmdbId, r.feature): r.flag for r in catalogue.bigram_flags(spark, folder).collect()}
    assert got_flags == want_flags


def test_decades(spark, folder):
    movies = deduped(load_lines(folder))
    dates = imputed_dates(movies)
    want = {k: decade(d) for k, (d, _) in dates.items()}
    assert {r.tmdbId: r.year for r in catalogue.release_decade(spark, folder).collect()} == want
    per = Counter(want.values())
    assert {r.decade: r.movies for r in catalogue.movies_per_decade(spark, folder).collect()} == dict(per)


def test_company_movie_counts(spark, folder):
    movies = deduped(load_lines(folder))
    per = Counter(n for m in movies.values() for n in set(literal_names(m["production_companies"]) or []) if n is not None)
    got = {r.company: (r.movies, r.rank) for r in catalogue.company_movie_counts(spark, folder).collect()}
    assert got == ranked_counts(per)


def test_genre_and_decade_rating_stats(spark, folder):
    movies = deduped(load_lines(folder))
    tmdb_of = {r["movieId"]: r["tmdbId"] for r in links(folder)}
    decades = {k: decade(d) for k, (d, _) in imputed_dates(movies).items()}
    by_genre = defaultdict(list)
    by_decade = defaultdict(list)
    for r in valid_rows(folder):
        t = tmdb_of.get(r["movieId"])
        if t is None or t not in movies:
            continue
        for g in {g for g in (literal_names(movies[t]["genres"]) or []) if g is not None}:
            by_genre[g].append(r["rating"])
        by_decade[decades[t]].append(r["rating"])
    got = {r.genre: (r.ratings, r.mean_rating) for r in ratings.genre_rating_stats(spark, folder).collect()}
    assert set(got) == set(by_genre)
    for g, vals in by_genre.items():
        assert got[g][0] == len(vals)
        assert got[g][1] == pytest.approx(sum(vals) / len(vals), rel=1e-9)
    got = {r.decade: (r.ratings, r.mean_rating) for r in ratings.decade_rating_stats(spark, folder).collect()}
    assert set(got) == set(by_decade)
    for d, vals in by_decade.items():
        assert got[d][0] == len(vals)
        assert got[d][1] == pytest.approx(sum(vals) / len(vals), rel=1e-9)


def test_unlinked_ratings(spark, folder):
    movies = deduped(load_lines(folder))
    link = {r["movieId"]: r["tmdbId"] for r in links(folder)}
    rows = pq.read_table(os.path.join(folder, "movie_ratings.parquet")).to_pylist()
    per = Counter(r["movieId"] for r in rows if r["movieId"] is not None)
    want = {}
    for m, n in per.items():
        if m not in link:
            want[m] = ("no_link", n)
        elif link[m] is None:
            want[m] = ("null_tmdb", n)
        elif link[m] not in movies:
            want[m] = ("no_catalogue", n)
    got = {r.movieId: (r.reason, r.ratings) for r in ratings.unlinked_ratings(spark, folder).collect()}
    assert got == want


def test_build_movie_features(spark, folder):
    movies = deduped(load_lines(folder))
    stops = stop_words(folder)
    got = defaultdict(dict)
    for r in catalogue.build_movie_features(spark, folder).collect():
        got[r.tmdbId][r.feature] = r.value
    assert set(got) == set(movies)
    names = {frozenset(f) for f in got.values()}
    assert len(names) == 1

    genres = ranked_counts(Counter(n for m in movies.values() for n in (literal_names(m["genres"]) or []) if n is not None))
    toks = {k: tokens(m["overview"], stops) for k, m in movies.items()}
    bigrams = ranked_counts(Counter(f"{a} {b}" for t in toks.values() for a, b in zip(t, t[1:])))
    langs = ranked_counts(Counter(m["original_language"] for m in movies.values() if m["original_language"] is not None))
    top = {lang for lang, (_, rank) in langs.items() if rank <= 20}
    bucket = {k: (m["original_language"] if m["original_language"] in top else "other") for k, m in movies.items()}
    lcodes = {v: i for i, v in enumerate(sorted(set(bucket.values())))}
    statuses = Counter(m["status"] for m in movies.values() if m["status"] is not None)
    mode = min(statuses.items(), key=lambda kv: (-kv[1], kv[0]))[0] if statuses else None
    filled = {k: (m["status"] if m["status"] is not None else mode) for k, m in movies.items()}
    scodes = {v: i for i, v in enumerate(sorted({v for v in filled.values() if v is not None}))}
    dates = imputed_dates(movies)
    for k, m in movies.items():
        want = {
            "popularity": m["popularity"] or 0.0,
            "vote_average": m["vote_average"] or 0.0,
            "vote_count": m["vote_count"] or 0.0,
            "status": float(scodes[filled[k]]) if filled[k] is not None else None,
            "original_language_enc": float(lcodes[bucket[k]]),
            "year": float(decade(dates[k][0]) or 0),
        }
        for g, (_, rank) in genres.items():
            if rank <= 10:
                want[g] = float(m["genres"] is not None and g in m["genres"])
        for b, (_, rank) in bigrams.items():
            if rank <= 13:
                want[b.replace(" ", "_")] = float(m["overview"] is not None and b in normalised(m["overview"]))
        assert got[k] == want, k


def test_enrich_keeps_every_rating(spark, folder):
    enriched = catalogue.enrich_ratings(spark, folder)
    raw = pq.read_table(os.path.join(folder, "movie_ratings.parquet")).num_rows
    assert enriched.count() == raw
    movies = deduped(load_lines(folder))
    link = {r["movieId"]: r for r in links(folder) if r["tmdbId"] is not None}
    for r in enriched.select("movieId", "tmdbId", "imdbId", "popularity").collect():
        hit = link.get(r.movieId)
        if hit is None or hit["tmdbId"] not in movies:
            assert r.popularity is None
        else:
            assert (r.tmdbId, r.imdbId) == (hit["tmdbId"], hit["imdbId"])
            assert r.popularity == (movies[hit["tmdbId"]]["popularity"] or 0.0)


STATUSES = {"Released", "Rumored", "Post Production", "In Production", "Planned", "Canceled"}
LIST_COLUMNS = ("genres", "production_companies", "production_countries", "spoken_languages")


def test_catalogue_validation_report(spark, folder):
    import re

    from tests.test_catalogue_bruteforce import year_of

    lines = load_lines(folder)
    counts = Counter()
    seen = {}
    for line in sorted(lines, key=lambda r: r["line_no"]):
        for col, value in line.items():
            if value is None:
                counts[(col, "null")] += 1
        if line["id"] is not None and not re.fullmatch(r"[0-9]{1,18}", line["id"]):
            counts[("id", "not_digits")] += 1
        if line["release_date"] is not None and year_of(line["release_date"]) is None:
            counts[("release_date", "not_date")] += 1
        for col in LIST_COLUMNS:
            if line[col] is not None and literal_names(line[col]) is None:
                counts[(col, "not_list")] += 1
        if line["status"] is not None and line["status"] not in STATUSES:
            counts[("status", "unknown_status")] += 1
        if line["id"] is not None and re.fullmatch(r"[0-9]{1,18}", line["id"]):
            key = int(line["id"])
            if key in seen:
                counts[("id", "repeated_id")] += 1
            seen[key] = True
    got = {(r.column_name, r.problem): r.lines for r in catalogue.catalogue_validation_report(spark, folder).collect()}
    assert got == dict(counts)
