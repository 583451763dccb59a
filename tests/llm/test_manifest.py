"""The manifest equals a tree that is hashed in one loop, and its proofs reveal every change."""

from __future__ import annotations

from hashlib import sha256

import pytest

from marquee.llm.manifest import build_manifest, fold, proofs, verify

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string"


def digest(text: str) -> str:
    return sha256(text.encode("utf-8")).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def top(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [digest("".join(digests[i : i + 8])) for i in range(0, len(digests), 8)]
    return digests[0]


def roots(rows: list[tuple]) -> tuple[dict, str]:
    """Each language's subroot, and the root, without Spark."""
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: top([leaf(r) for r in sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])]) for lang in langs}
    return subroots, top(list(subroots.values()))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    out = [(i, None if i % 7 == 0 else "web", "en", None if i % 5 == 0 else i, f"Text {i} é", "x") for i in range(2**40, 2**40 + 74)]
    out += [(i, "web", "de", 1, None if i == 3 else "", "x") for i in range(9)]
    return out + [(100, "web", None, 1, "alone", "x"), (101, "web", "", 1, "A" * 50_000, "x")]


@pytest.mark.parametrize("levels", [0, 1, 4])
def test_roots_and_proofs(spark, rows, levels):
    """74 leaves leave the last subtree of each level incomplete; small blocks make several rounds of exchange."""
    subroots, root = roots(rows)
    lang = {r[0]: r[2] for r in rows}
    leaves = {r[0]: leaf(r) for r in rows}
    found = proofs(build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), levels=levels)).collect()
    assert sorted(r.doc_id for r in found) == sorted(lang)
    for r in found:
        assert (r.leaf, r.subroot, r.root) == (leaves[r.doc_id], subroots[lang[r.doc_id]], root)
        assert fold(r.leaf, [tuple(step) for step in r.proof]) == root


def test_verify_finds_changed_and_missing_documents(spark, rows):
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    changed = [(*r[:4], "other", "x") if r[0] == 4 else r for r in rows if r[0] != 5]
    checked = {r.doc_id: r for r in verify(manifest, spark.createDataFrame(changed, SCHEMA)).collect()}
    assert {i for i, r in checked.items() if not r.verified} == {4, 5}
    assert checked[5].folded_root is None and checked[4].folded_root not in (None, checked[4].root)


def test_null_and_repeated_ids_and_empty_tables(spark):
    odd = spark.createDataFrame([(None, None, None, None, None, "x"), (None, None, None, None, None, "x"), (2**60 + 1, "a", "en", 1, "b", "x"), (2**60 + 1, "a", "en", 1, "c", "x")], SCHEMA)
    checked = verify(build_manifest(odd), odd).collect()
    assert sorted((r.doc_id or 0 for r in checked)) == [0, 0, 2**60 + 1, 2**60 + 1]
    assert all(r.verified for r in checked)
    assert verify(build_manifest(odd.limit(0)), odd).collect() == []
