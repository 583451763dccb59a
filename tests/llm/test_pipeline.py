"""The corpus pipeline on a small corpus that the test makes up: every stage's decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline

_draw = random.Random(8)
WORDS = ["".join(_draw.choice("abcdefghijklmnop") for _ in range(_draw.randint(2, 7))) for _ in range(500)]


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def test_stages(spark, tmp_path):
    item = prose(30, 900)
    # The password is made up for the test.
    texts = [prose(80, i) for i in range(200)]
    junk = [" ".join(f"{w}$$$" for w in prose(80, 300 + i).split()) for i in range(100)]
    special = {300: texts[3], 301: f"{texts[4]} more", 302: f"{prose(50, 700)} {item} {prose(50, 701)}", 303: f"{prose(60, 702)} password=hunter2hunter2 {prose(60, 703)}"}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in [*enumerate(texts + junk), *special.items()]] + [(None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()} - {None}
        if name != "mixing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = set(range(200))
    assert ids["quality"] == clean | special.keys()
    assert ids["near_duplicates"] == clean | {302, 303}
    assert ids["decontamination"] == ids["secrets"] == clean | {303}
    kept = {r.doc_id: r for r in spark.read.parquet(f"{tmp_path}/secrets").collect()}
    assert "hunter2" not in kept[303].text and "[secret]" in kept[303].text and kept[303].n_chars == len(kept[303].text)
    assert all(kept[i].text == texts[i] for i in clean)
    assert ids["mixing"] and ids["mixing"] <= ids["secrets"] and min(r.copies for r in docs.collect()) > 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()
