"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find secrets with a telling form. The random field finds others
by their surroundings: every token is tagged as the begin of a secret, inside
one or outside, from its shape, the words and characters beside it, and how
much the file looks like code. It is trained on a bounded sample of the
corpus into which made-up credentials are written at known places.

Tags are decoded by Viterbi. A token whose scores put "outside" so far ahead
that no neighbour can overturn it splits the chain, so the search itself only
runs over the few stretches that are left, with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import limit_batches
from marquee.llm.hashing import to_bytes, word_hashes, word_spans
from marquee.tables import read_table

_KEYS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "field")

OUTSIDE, BEGIN, INSIDE = range(3)
_VALUE = np.array([chr(b).isalnum() or chr(b) in "+/_-." if b < 128 else True for b in range(256)])
_GLYPH = np.array([1 if 48 <= b <= 57 else 2 if 65 <= b <= 90 else 3 if 97 <= b <= 122 else 4 if b > 127 else 0 for b in range(256)], np.uint8)
_BESIDE = np.zeros(256, np.int64)
for _i, _c in enumerate(" \n=:\"'@,", 1):
    _BESIDE[ord(_c)] = _i
_WORDS = 1 << 12
_SHAPES = 8 * 32
#: Where the numbers of each kind of feature begin.
_AT = np.cumsum([0, _SHAPES, _SHAPES, _SHAPES, _WORDS, _WORDS, 9 * 8, 9 * 8, 4 * 8])
N_FEATURES = len(_AT) - 1

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of every match of the fixed patterns, in code points."""
    found = []
    lower = text.lower()
    if any(key in lower for key in _KEYS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def token_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each token in bytes, and one row of feature numbers per token."""
    starts, ends = word_spans(data, _VALUE)
    if not len(starts):
        return starts, ends, np.zeros((0, N_FEATURES), np.int64)
    glyph = _GLYPH[data]
    has = [np.maximum.reduceat(glyph == g, starts) & True for g in (1, 2, 3, 4)]
    turns = np.zeros(len(data) + 1, np.int32)
    np.cumsum(glyph[1:] != glyph[:-1], out=turns[1:-1])
    turn = turns[ends - 1] - turns[starts]
    length = np.minimum(np.log2(ends - starts).astype(np.int64), 7)
    shape = length * 32 + (has[0] + 2 * has[1] + 4 * has[2] + 8 * has[3]).astype(np.int64) + 16 * (turn > 3)
    word = (word_hashes(data, starts, ends) >> np.uint64(52)).astype(np.int64)
    before = np.where(starts > 0, _BESIDE[data[starts - 1]], 1)
    after = np.where(ends < len(data), _BESIDE[data[np.minimum(ends, len(data) - 1)]], 1)
    code = min(3, int(64 * np.isin(data, np.frombuffer(b"=;{}", np.uint8)).mean()))
    edge = np.zeros(1, np.int64)
    columns = (
        shape,
        np.concatenate((edge, shape[:-1])),
        np.concatenate((shape[1:], edge)),
        np.concatenate((edge, word[:-1])),
        np.concatenate((word[1:], edge)),
        before * 8 + length,
        after * 8 + length,
        code * 8 + length,
    )
    return starts, ends, np.stack(columns, axis=1) + _AT[:-1]


@dataclass
class SecretField:
    """Scores of each feature for each tag, and of each tag after another."""

    scores: np.ndarray
    moves: np.ndarray

    def tag(self, features: np.ndarray) -> np.ndarray:
        """The best sequence of tags."""
        scores = self.scores[features].sum(axis=1)
        tags = np.zeros(len(scores), np.int64)
        sure = 2 * float(self.moves.max() - self.moves.min())
        unsure = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= sure)
        for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1) if len(unsure) else ():
            tags[run] = self._viterbi(scores[run], run[0] > 0, run[-1] < len(scores) - 1)
        return tags

    def _viterbi(self, scores: np.ndarray, after: bool, before: bool) -> list[int]:
        """Best tags of a stretch that stands after, or before, a token that is surely outside."""
        best = scores[0] + (self.moves[OUTSIDE] if after else 0)
        came = []
        for row in scores[1:]:
            ways = best[:, None] + self.moves
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        tags = [int((best + (self.moves[:, OUTSIDE] if before else 0)).argmax())]
        for back in reversed(came):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str, least: int = 8) -> list[Span]:
        """Start and end, in code points, of each tagged secret with ``least`` characters and a digit at least."""
        data = to_bytes(text)
        starts, ends, features = token_features(data)
        tags = self.tag(features)
        if not tags.any():
            return []
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        found: list[list[int]] = []
        for i in np.flatnonzero(tags):
            if tags[i] == INSIDE and i and tags[i - 1]:
                found[-1][1] = int(chars[ends[i]])
            else:
                found.append([int(chars[starts[i]]), int(chars[ends[i]])])
        return [("field", a, b) for a, b in found if b - a >= least and re.search("[0-9]", text[a:b])]


def secret_spans(text: str | None, field: SecretField) -> list[Span]:
    """Spans of the patterns, and those of the field that touch none of them, in order."""
    text = text or ""
    found = pattern_spans(text)
    added = [s for s in field.spans(text) if all(s[2] <= a or b <= s[1] for _, a, b in found)]
    return sorted(found + added, key=lambda s: (s[1], KINDS.index(s[0])))


def _made_up(rng: np.random.Generator) -> tuple[str, str, str]:
    """An invented credential with the words before and after it."""
    sets = ("0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    value = "".join(rng.choice(list(sets[rng.integers(3)]), rng.integers(14, 44)))
    forms = (
        ("password=", ""), ('token = "', '"'), ("secret: ", ""), ("api_key=", ""), ("Authorization: Bearer ", ""), ("access key ", ""),
        ("credentials: ", ""), ("private_key = '", "'"), ("pwd=", ""), ("login with ", ""), ("", ""), ("ghp_", ""), ("sk-", ""),
    )
    before, after = forms[rng.integers(len(forms))]
    if before in ("ghp_", "sk-"):
        return "", before + value, ""
    return before, value, after


def _joined_texts(texts: list[str], least: int) -> list[str]:
    """The texts, with short ones joined by line breaks until each has ``least`` words, so that the field learns from them too."""
    out, held, words = [], [], 0
    for text in texts:
        held.append(text)
        words += len(text.split())
        if words >= least:
            out.append("\n".join(held))
            held, words = [], 0
    return [*out[:-1], "\n".join([*out[-1:], *held])] if held and out else out or ["\n".join(held * least)] * bool(words)


def fit_field(docs: DataFrame, *, max_docs: int = 400, window: int = 24, steps: int = 120, seed: int = 3) -> SecretField:
    """Train on at most ``max_docs`` documents, chosen by a hash of their id, with made-up secrets written into them."""
    limit_batches(docs.sparkSession)
    chosen = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    texts = sorted(r.text or "" for r in docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text").collect())
    rng = np.random.default_rng(seed)
    features, tags = [], []
    for text in _joined_texts(texts, window) or [""]:
        words, known = text.split(" "), []
        for at in sorted(rng.choice(len(words) + 1, min(3, len(words)), replace=False), reverse=True):
            words.insert(at, "\0")
        parts = " ".join(words).split("\0")
        text = parts[0]
        for part in parts[1:]:
            before, value, after = _made_up(rng)
            known.append((len(to_bytes(text + before)), len(to_bytes(text + before + value))))
            text += before + value + after + part
        for kind, a, b in pattern_spans(text):
            a = text.rfind("=", a, b - 1) + 1 or a if kind == "assign" else a
            known.append((len(to_bytes(text[:a])), len(to_bytes(text[:b]))))
        starts, ends, found = token_features(to_bytes(text))
        tag = np.zeros(len(starts), np.int64)
        for a, b in known:
            inside = np.flatnonzero((starts >= a) & (ends <= b))
            tag[inside] = INSIDE
            tag[inside[:1]] = BEGIN
        # Card numbers, addresses and long words look most like secrets, so their surroundings are shown too.
        alike = np.flatnonzero((tag == OUTSIDE) & ((ends - starts > 14) | ((found[:, 0] & 1) > 0)))
        middles = np.concatenate((np.flatnonzero(tag == BEGIN), rng.integers(0, len(tag), 4), rng.permutation(alike)[:8]))
        for m in middles:
            at = int(np.clip(m - rng.integers(window), 0, max(len(tag) - window, 0)))
            if len(tag) >= window:
                features.append(found[at : at + window])
                tags.append(tag[at : at + window])
    return _train(np.array(features).reshape(-1, window, N_FEATURES), np.array(tags, np.int64).reshape(-1, window), steps)


def _train(features: np.ndarray, tags: np.ndarray, steps: int) -> SecretField:
    """Maximum likelihood with a small L2 penalty, all windows at once, by forward and backward sums."""
    scores, moves = np.zeros((_AT[-1], 3)), np.zeros((3, 3))
    if not len(features):
        scores[:, OUTSIDE] = 1.0
        return SecretField(scores, moves)
    n, length = tags.shape
    told = np.eye(3)[tags]
    told_moves = np.einsum("nti,ntj->ij", told[:, :-1], told[:, 1:])
    flat = features.reshape(n * length, -1)
    energy, move_energy = np.full(scores.shape, 1e-6), np.full((3, 3), 1e-6)
    for _ in range(steps):
        here = scores[features].sum(axis=2)
        ahead, back = np.zeros_like(here), np.zeros_like(here)
        ahead[:, 0] = here[:, 0]
        for t in range(1, length):
            ahead[:, t] = here[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
        for t in range(length - 2, -1, -1):
            back[:, t] = np.logaddexp.reduce(moves + (here[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        error = (np.exp(ahead + back - total[:, None, None]) - told).reshape(n * length, 3)
        pairs = ahead[:, :-1, :, None] + moves + (here + back)[:, 1:, None, :] - total[:, None, None, None]
        slope = np.stack([sum(np.bincount(column, error[:, y], len(scores)) for column in flat.T) for y in range(3)], axis=1) / n + 1e-4 * scores
        move_slope = (np.exp(pairs).sum(axis=(0, 1)) - told_moves) / n
        energy += slope**2
        move_energy += move_slope**2
        scores -= 0.2 * slope / np.sqrt(energy)
        moves -= 0.2 * move_slope / np.sqrt(move_energy)
    return SecretField(scores.astype(np.float32), moves.astype(np.float32))


def finder(field: SecretField) -> Callable:
    """A column function that lists the secrets of a text column."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t, field)] for t in texts], dtype=object)

    return find


def redact_secrets(docs: DataFrame, *, mark: str = "[secret]") -> DataFrame:
    """The documents, all columns, with ``mark`` for every secret in ``text`` and ``n_chars`` to match."""
    field = fit_field(docs)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            at, out = 0, []
            for _, start, end in secret_spans(text, field):
                if start >= at:
                    out += [text[at:start], mark]
                at = max(at, end)
            return "".join([*out, text[at:]]) if out else text

        return texts.map(one, na_action="ignore")

    redacted = docs.withColumn("text", redact("text"))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists ``kind:start:end``; the counts and the hash are about the
    patterns' spans alone. A null text counts as empty. Repeated rows each get
    their row.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", finder(fit_field(docs))("text").alias("found"))
    kinds = F.col("found.kind")
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    base = F.filter("found", lambda s: s["kind"] != "field")
    return found.select("doc_id", *count, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
