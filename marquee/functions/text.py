"""Column expressions over free text: normalisation, tokens, bigrams and flags.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every ASCII punctuation character, as a Java character class.
ASCII_PUNCTUATION = r"\p{Punct}"
# Runs of Unicode white space; the no-break space counts as white space.
UNICODE_SPACE_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Unicode lower case with every ASCII punctuation character deleted.

    ``'The sci-fi HERO'`` becomes ``'the scifi hero'``; accented letters stay.
    """
    return F.regexp_replace(F.lower(_col(c)), ASCII_PUNCTUATION, "")


def tokenize(c: Column | str) -> Column:
    """Split on runs of Unicode white space and drop empty tokens."""
    return F.array_remove(F.split(_col(c), UNICODE_SPACE_RUN), "")


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop tokens found in ``stop_words``, keeping order and repeats."""
    words = sorted(set(stop_words))
    if not words:
        return _col(tokens)
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(_col(tokens), lambda w: ~F.array_contains(stop, w))


def overview_tokens(c: Column | str, stop_words: Iterable[str]) -> Column:
    """Normalised, tokenised text without stop words; null text gives ``[]``."""
    toks = remove_stop_words(tokenize(normalize_text(c)), stop_words)
    return F.coalesce(toks, F.array().cast("array<string>"))


def bigrams(tokens: Column | str) -> Column:
    """Adjacent token pairs joined by one space; fewer than two tokens give ``[]``."""
    # Zipping the array with itself shifted by one keeps ``tokens`` out of the
    # lambda: Catalyst may inline the token expression, and inside a lambda it
    # would be recomputed for every element.
    t = _col(tokens)
    pairs = F.greatest(F.size(t) - 1, F.lit(0))
    head = F.slice(t, 1, pairs)
    tail = F.slice(t, 2, pairs)
    return F.coalesce(
        F.zip_with(head, tail, lambda a, b: F.concat(a, F.lit(" "), b)), F.array().cast("array<string>")
    )


def contains_flag(c: Column | str, term: str) -> Column:
    """1 when the text holds ``term`` as a case-sensitive substring, else 0 (also for null)."""
    return F.coalesce(_col(c).contains(F.lit(term)).cast("int"), F.lit(0))


def year_in_text(cols: Iterable[Column | str], lo: int = 1930, hi: int = 2017) -> Column:
    """The smallest year in ``[lo, hi]`` whose four digits occur in any of the texts.

    There are no word boundaries and no text has priority; null texts are
    ignored. Null when no year occurs.
    """
    text = F.concat_ws("\n", *[_col(c) for c in cols])
    years = F.sequence(F.lit(lo), F.lit(hi))
    return F.array_min(F.filter(years, lambda y: F.instr(text, y.cast("string")) > 0))


def named(column: str) -> Column:
    """The column of exactly this name, whatever characters are in it."""
    return F.col("`" + column.replace("`", "``") + "`")
