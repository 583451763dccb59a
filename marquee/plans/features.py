"""Catalogue jobs: from the raw export to one numeric feature set per movie.

Every job starts from the deduplicated catalogue (earliest line per usable id). The pieces are:

* counts and vocabularies: genres, languages, statuses, overview bigrams;
* release-date imputation by four fallback rules (latest year for planned
  movies, a year written in the text, the mean year of company peers, the
  catalogue mean year) and rounding to a decade;
* flags: 0/1 per top genre and per top overview bigram, by substring match;
* :func:`build_features`, the wide table the rating models consume.

Vocabularies are fitted once per catalogue in :class:`Vocabulary` and are the
only values that reach the driver; each is bounded by its ``k``.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.literals import literal_names, record_count
from marquee.functions.dates import nearest_decade, parse_date, year_start
from marquee.functions.text import contains_flag, named, normalize_text, overview_tokens, year_in_text
from marquee.operators.peers import substring_matches
from marquee.operators.topk import global_rank, top_k

TOP_GENRES = 10
TOP_BIGRAMS = 13
TOP_LANGUAGES = 20
OTHER_LANGUAGE = "other"
YEAR_RANGE = (1930, 2017)


def dated(movies_df: DataFrame) -> DataFrame:
    """Movies with their parsed ``date`` (null when not a valid ISO date) and ``year``."""
    d = parse_date("release_date")
    return movies_df.withColumn("date", d).withColumn("year", F.year(d))


# ---------------------------------------------------------------- genres


def genre_names(catalogue: DataFrame) -> DataFrame:
    """Per catalogue line: the genre names and the number of genre records."""
    return catalogue.select(
        "line_no", literal_names("genres").alias("genre_names"), record_count("genres").alias("genre_count")
    )


def _name_counts(movies_df: DataFrame, names: F.Column, out: str) -> DataFrame:
    return (
        movies_df.select(F.explode(names).alias(out))
        .where(F.col(out).isNotNull())
        .groupBy(out)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def genre_counts(movies_df: DataFrame) -> DataFrame:
    """Times each genre name is listed (repeats count), ranked by count then name."""
    counts = _name_counts(movies_df, literal_names("genres"), "genre")
    return global_rank(counts, [F.col("n").desc(), F.col("genre").asc()])


def top_genres(movies_df: DataFrame, k: int = TOP_GENRES) -> list[str]:
    counts = _name_counts(movies_df, literal_names("genres"), "genre")
    return [r.genre for r in top_k(counts, [F.col("n").desc(), F.col("genre").asc()], k).collect()]


def flags_long(movies_df: DataFrame, text: F.Column, vocab: list[str], label: str, value_name: str = "flag", rename=None) -> DataFrame:
    """``(tmdbId, label, flag)`` for every movie and vocabulary term, by substring match."""
    if not vocab:
        return movies_df.select("tmdbId", F.lit(None).cast("string").alias(label), F.lit(0).alias(value_name)).limit(0)
    pairs = F.array(
        *[F.struct(F.lit(rename(v) if rename else v).alias("k"), contains_flag(text, v).alias("f")) for v in vocab]
    )
    return movies_df.select("tmdbId", F.explode(pairs).alias("x")).select(
        "tmdbId", F.col("x.k").alias(label), F.col("x.f").alias(value_name)
    )


def genre_flags(movies_df: DataFrame, vocab: list[str]) -> DataFrame:
    return flags_long(movies_df, F.col("genres"), vocab, "genre")


# ---------------------------------------------------------------- dates


def release_year_stats(movies_df: DataFrame) -> DataFrame:
    """Mean and latest year of the dated movies, and the dated and undated counts."""
    d = dated(movies_df)
    return d.agg(
        F.avg("year").alias("mean_year"),
        F.max("year").cast("int").alias("max_year"),
        F.count("date").alias("dated"),
        F.sum(F.when(F.col("date").isNull(), 1).otherwise(0)).cast("bigint").alias("undated"),
    )


def text_years(movies_df: DataFrame) -> DataFrame:
    return movies_df.select("tmdbId", year_in_text(["title", "overview"], *YEAR_RANGE).alias("text_year"))


def company_peer_mean_year(movies_df: DataFrame) -> DataFrame:
    """Rounded mean year of the dated peers of each undated movie's company names.

    A peer is a dated movie whose raw company text contains the name. Every
    (name, peer) match counts, so a peer matched by two names counts twice.
    Dated movies are first reduced to one row per distinct company text with
    a year sum and count; the substring test is an equi-join on pieces.
    """
    d = dated(movies_df)
    texts = (
        d.where(F.col("date").isNotNull() & F.col("production_companies").isNotNull())
        .groupBy(F.col("production_companies").alias("text"))
        .agg(F.sum("year").alias("year_sum"), F.count(F.lit(1)).alias("peers"))
    )
    targets = (
        d.where(F.col("date").isNull())
        .select("tmdbId", F.explode(literal_names("production_companies")).alias("name"))
        .where(F.col("name").isNotNull())
    )
    per_name = (
        substring_matches(targets.select("name").distinct(), texts, "name", "text")
        .groupBy("name")
        .agg(F.sum("year_sum").alias("year_sum"), F.sum("peers").alias("peers"))
    )
    return (
        targets.join(per_name, "name")
        .groupBy("tmdbId")
        .agg(F.sum("year_sum").alias("s"), F.sum("peers").alias("n"))
        .where(F.col("n") > 0)
        .select("tmdbId", F.bround(F.col("s") / F.col("n"), 0).cast("int").alias("peer_mean_year"))
    )


def impute_release_dates(movies_df: DataFrame, stats: dict | None = None) -> DataFrame:
    """Known dates stay (rule 0); missing ones take 1 January of the first rule's year.

    1. status exactly ``Planned``: the latest known year;
    2. a year from 1930 to 2017 written in the title or overview: the smallest;
    3. company peers: their rounded mean year;
    4. the rounded mean year of the catalogue.
    Both columns stay null when no rule applies.
    """
    if stats is None:
        stats = release_year_stats(movies_df).first().asDict()
    max_year = stats.get("max_year")
    mean_year = stats.get("mean_year")
    d = dated(movies_df).select("tmdbId", "date", "status", "title", "overview")
    d = d.join(company_peer_mean_year(movies_df), "tmdbId", "left").withColumn(
        "text_year", year_in_text(["title", "overview"], *YEAR_RANGE)
    )
    r1 = (F.col("status") == F.lit("Planned")) & F.lit(max_year is not None)
    mean_round = F.bround(F.lit(mean_year).cast("double"), 0).cast("int") if mean_year is not None else F.lit(None).cast("int")
    rule = (
        F.when(F.col("date").isNotNull(), 0)
        .when(r1, 1)
        .when(F.col("text_year").isNotNull(), 2)
        .when(F.col("peer_mean_year").isNotNull(), 3)
        .when(F.lit(mean_year is not None), 4)
    )
    year = (
        F.when(rule == 1, F.lit(max_year))
        .when(rule == 2, F.col("text_year"))
        .when(rule == 3, F.col("peer_mean_year"))
        .when(rule == 4, mean_round)
    )
    release = F.when(rule == 0, F.col("date")).otherwise(year_start(year))
    return d.select("tmdbId", release.alias("release_date"), rule.cast("int").alias("rule"))


def release_decade(imputed: DataFrame) -> DataFrame:
    return imputed.select("tmdbId", nearest_decade(F.year("release_date")).alias("year"))


# ---------------------------------------------------------------- languages and statuses


def language_counts(movies_df: DataFrame) -> DataFrame:
    return (
        movies_df.where(F.col("original_language").isNotNull())
        .groupBy("original_language")
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def language_top_counts(movies_df: DataFrame, k: int = TOP_LANGUAGES) -> DataFrame:
    return top_k(language_counts(movies_df), [F.col("movies").desc(), F.col("original_language").asc()], k)


def _codes(values: list[str]) -> dict[str, int]:
    return {v: i for i, v in enumerate(sorted(values))}


def _code_column(c: F.Column, codes: dict[str, int]) -> F.Column:
    if not codes:
        return F.lit(None).cast("int")
    m = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return m[c].cast("int")


def language_bucket(top: list[str]) -> F.Column:
    keep = F.array(*[F.lit(x) for x in top]) if top else F.array().cast("array<string>")
    lang = F.col("original_language")
    return F.when(lang.isNotNull() & F.array_contains(keep, lang), lang).otherwise(F.lit(OTHER_LANGUAGE))


def fit_languages(movies_df: DataFrame, k: int = TOP_LANGUAGES) -> tuple[list[str], dict[str, int]]:
    """The top-``k`` languages and the sorted codes of the buckets they leave (``other`` included)."""
    languages = [r.original_language for r in language_top_counts(movies_df, k).collect()]
    buckets = movies_df.select(language_bucket(languages).alias("b")).distinct().collect()
    return languages, _codes([r.b for r in buckets])


def encode_language(movies_df: DataFrame, languages: list[str], codes: dict[str, int]) -> DataFrame:
    bucket = language_bucket(languages)
    return movies_df.select(
        "tmdbId", bucket.alias("language_bucket"), _code_column(bucket, codes).alias("original_language_enc")
    )


def status_filled(mode: str | None) -> F.Column:
    return F.coalesce(F.col("status"), F.lit(mode).cast("string"))


def status_mode(movies_df: DataFrame) -> str | None:
    """The most common status; ties go to the smaller value."""
    statuses = movies_df.where(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    mode_row = statuses.orderBy(F.col("n").desc(), F.col("status").asc()).limit(1).collect()
    return mode_row[0].status if mode_row else None


def status_codes(movies_df: DataFrame) -> DataFrame:
    """``status_filled, status``: every status and its place among all of them in sorted order.

    A missing status is filled with one that occurs, so it adds no code. The codes are a table of their own that the
    movies are joined to, so any number of distinct statuses can be coded.
    """
    distinct = movies_df.where("status IS NOT NULL").select(F.col("status").alias("status_filled")).distinct()
    return global_rank(distinct, [F.col("status_filled").asc()]).select("status_filled", (F.col("rank") - 1).alias("status"))


def impute_encode_status(movies_df: DataFrame, mode: str | None, codes: DataFrame | None = None) -> DataFrame:
    """``tmdbId, status_filled, status``: the filled status and its code.

    With ``codes`` from other movies, a status that they lack is filled like a missing one.
    """
    if codes is None:
        filled, codes = movies_df.select("tmdbId", status_filled(mode).alias("status_filled")), status_codes(movies_df)
    else:
        known = codes.select(F.col("status_filled").alias("status"), F.col("status_filled").alias("known"))
        filled = movies_df.join(known, "status", "left").select("tmdbId", F.coalesce("known", F.lit(mode).cast("string")).alias("status_filled"))
    return filled.join(codes, "status_filled", "left").select("tmdbId", "status_filled", "status")


# ---------------------------------------------------------------- overview text


def tokens(movies_df: DataFrame, stop_words: list[str]) -> DataFrame:
    return movies_df.select("tmdbId", overview_tokens("overview", stop_words).alias("tokens"))


def overview_bigrams(movies_df: DataFrame, stop_words: list[str]) -> DataFrame:
    """Adjacent token pairs per movie, joined by one space.

    Spark ML's ``NGram`` takes the token column as one input, so the token
    expression is computed once per row rather than once per pair.
    """
    grams = NGram(n=2, inputCol="tokens", outputCol="bigrams")
    return grams.transform(tokens(movies_df, stop_words)).select("tmdbId", "bigrams")


def _bigram_totals(movies_df: DataFrame, stop_words: list[str]) -> DataFrame:
    return (
        overview_bigrams(movies_df, stop_words)
        .select(F.explode("bigrams").alias("bigram"))
        .groupBy("bigram")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def bigram_counts(movies_df: DataFrame, stop_words: list[str]) -> DataFrame:
    """Occurrences of every bigram (not movies), ranked by count then bigram."""
    return global_rank(_bigram_totals(movies_df, stop_words), [F.col("n").desc(), F.col("bigram").asc()])


def top_bigrams(movies_df: DataFrame, stop_words: list[str], k: int = TOP_BIGRAMS) -> list[str]:
    rows = top_k(_bigram_totals(movies_df, stop_words), [F.col("n").desc(), F.col("bigram").asc()], k).collect()
    return [r.bigram for r in rows]


def bigram_feature_name(bigram: str) -> str:
    return bigram.replace(" ", "_")


def bigram_flags(movies_df: DataFrame, vocab: list[str]) -> DataFrame:
    """0/1 per movie and top bigram: substring of the normalised overview (stop words kept)."""
    return flags_long(movies_df, normalize_text("overview"), vocab, "feature", rename=bigram_feature_name)


# ---------------------------------------------------------------- companies


def company_movie_counts(movies_df: DataFrame) -> DataFrame:
    """Distinct movies per exact company name, ranked by count then name."""
    counts = (
        movies_df.select("tmdbId", F.explode(F.array_distinct(literal_names("production_companies"))).alias("company"))
        .where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("movies"))
    )
    return global_rank(counts, [F.col("movies").desc(), F.col("company").asc()])


# ---------------------------------------------------------------- vocabulary and wide table


BASE_FEATURES = ["popularity", "vote_average", "vote_count", "status", "original_language_enc", "year"]
#: Columns that share a table with the flags.
RESERVED_COLUMNS = ["userId", "movieId", "rating", "timestamp", "tmdbId", "imdbId", "imdb_id", "release_date", *BASE_FEATURES]


@dataclass
class Vocabulary:
    """Everything fitted on one catalogue that shapes the feature table."""

    genres: list[str]
    bigrams: list[str]
    languages: list[str]
    language_codes: dict[str, int]
    status_mode: str | None
    mean_year: float | None
    max_year: int | None

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> Vocabulary:
        return cls(**json.loads(text))

    def flag_names(self) -> list[str]:
        return list(self.genres) + [bigram_feature_name(b) for b in self.bigrams]

    def flag_columns(self) -> list[str]:
        """The flags' column names: numbered where a name differs from another column's in letter case at most."""
        taken, out = {c.lower() for c in RESERVED_COLUMNS}, []
        for name in self.flag_names():
            column, n = name, 1
            while column.lower() in taken:
                n += 1
                column = f"{name}_{n}"
            taken.add(column.lower())
            out.append(column)
        return out


def fit_vocabulary(movies_df: DataFrame, stop_words: list[str]) -> Vocabulary:
    """Fit the genre, bigram, language and status vocabularies and the year statistics."""
    genres = top_genres(movies_df)
    bigram_vocab = top_bigrams(movies_df, stop_words)
    languages, language_codes = fit_languages(movies_df)
    stats = release_year_stats(movies_df).first()
    return Vocabulary(
        genres=genres,
        bigrams=bigram_vocab,
        languages=languages,
        language_codes=language_codes,
        status_mode=status_mode(movies_df),
        mean_year=None if stats.mean_year is None else float(stats.mean_year),
        max_year=None if stats.max_year is None else int(stats.max_year),
    )


def save_vocabulary(vocab: Vocabulary, codes: DataFrame, path: str) -> None:
    """Keep a vocabulary and the status codes of its catalogue below ``path``, for movies that are encoded later."""
    spark = codes.sparkSession
    spark.createDataFrame([(vocab.to_json(),)], "vocabulary string").coalesce(1).write.mode("overwrite").text(f"{path}/vocabulary")
    codes.write.mode("overwrite").parquet(f"{path}/status_codes")


def load_vocabulary(spark: SparkSession, path: str) -> tuple[Vocabulary, DataFrame]:
    """A saved vocabulary and its status codes."""
    return Vocabulary.from_json(spark.read.text(f"{path}/vocabulary").first()[0]), spark.read.parquet(f"{path}/status_codes")


def encode_new_movies(new_movies: DataFrame, vocab: Vocabulary, codes: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Features of dated movies by the vocabulary and status codes of others, and the vocabulary they follow.

    Languages that the vocabulary lacks share the bucket ``other``, which always has a code. No movie's features
    depend on another new movie.
    """
    vocab = replace(vocab, language_codes=_codes(list({*vocab.language_codes, OTHER_LANGUAGE})))
    releases = dated(new_movies).select("tmdbId", F.col("date").alias("release_date"))
    return build_features(new_movies, vocab, releases, codes), vocab


def build_features(movies_df: DataFrame, vocab: Vocabulary, releases: DataFrame | None = None, codes: DataFrame | None = None) -> DataFrame:
    """Wide feature table, one row per movie.

    Columns: ``tmdbId``, ``imdb_id``, the imputed ``release_date``, the numeric
    features (null as 0), the status and language codes, the release decade
    (0 when no date is known), then one 0/1 column per genre and per bigram.
    ``releases`` (``tmdbId, release_date``) and status ``codes`` are worked out from the movies unless given.
    """
    imputed = releases if releases is not None else impute_release_dates(movies_df, {"mean_year": vocab.mean_year, "max_year": vocab.max_year})
    lang = language_bucket(vocab.languages)
    norm_overview = normalize_text("overview")
    cols = [
        "tmdbId",
        "imdb_id",
        F.coalesce(F.col("popularity"), F.lit(0.0)).alias("popularity"),
        F.coalesce(F.col("vote_average"), F.lit(0.0)).alias("vote_average"),
        F.coalesce(F.col("vote_count"), F.lit(0.0)).alias("vote_count"),
        F.coalesce(_code_column(lang, vocab.language_codes), F.lit(0)).alias("original_language_enc"),
    ]
    flags = [contains_flag(F.col("genres"), g) for g in vocab.genres] + [contains_flag(norm_overview, b) for b in vocab.bigrams]
    cols += [flag.alias(name) for flag, name in zip(flags, vocab.flag_columns())]
    statuses = impute_encode_status(movies_df, vocab.status_mode, codes).select("tmdbId", F.coalesce("status", F.lit(0)).alias("status"))
    wide = movies_df.select(*cols).join(imputed.select("tmdbId", "release_date"), "tmdbId").join(statuses, "tmdbId")
    wide = wide.withColumn("year", F.coalesce(nearest_decade(F.year("release_date")), F.lit(0)))
    return wide.select("tmdbId", "imdb_id", "release_date", *BASE_FEATURES, *map(named, vocab.flag_columns()))


def features_long(wide: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``(tmdbId, feature, value)`` from the wide table."""
    names = zip(BASE_FEATURES + vocab.flag_names(), BASE_FEATURES + vocab.flag_columns())
    pairs = F.array(*[F.struct(F.lit(n).alias("k"), named(c).cast("double").alias("v")) for n, c in names])
    return wide.select("tmdbId", F.explode(pairs).alias("x")).select(
        "tmdbId", F.col("x.k").alias("feature"), F.col("x.v").alias("value")
    )


def link_catalogue(movies_df: DataFrame, links: DataFrame) -> DataFrame:
    """Every catalogue movie with the ratings-side ids that link to it (or nulls)."""
    good = links.where(F.col("tmdbId").isNotNull()).select("tmdbId", "movieId", "imdbId")
    return movies_df.select("tmdbId").join(good, "tmdbId", "left")
