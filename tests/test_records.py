"""CSV records with line breaks inside, read in splits that cut through them."""

from __future__ import annotations

import csv
import random

import pytest

from marquee.sources.records import read_csv_records


@pytest.fixture
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "1"}
    old = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in old.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_survive_any_split(spark, tmp_path, small_splits, line_end):
    draw = random.Random(4)
    pieces = ["a", "é ", '"', ",", "\n", "\r\n", " ", "\\", "NA", "'", "long " * 30]
    rows = [[str(i), *("".join(draw.choices(pieces, k=draw.randint(0, 9))) for _ in range(2))] for i in range(300)]
    rows[7][1] = '"\n' * 400  # spans several splits
    for i, part in enumerate((rows[:200], rows[200:])):
        with open(tmp_path / f"part{i}.csv", "w", newline="") as f:
            csv.writer(f, lineterminator=line_end).writerows([["id", "one text", "other"], *part])
    table = read_csv_records(spark, str(tmp_path))
    assert table.columns == ["id", "one text", "other"] and table.rdd.getNumPartitions() > 20
    assert sorted(map(tuple, table.collect())) == sorted(tuple(v or None for v in r) for r in rows)


def test_header_without_rows(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n")
    assert read_csv_records(spark, str(tmp_path)).collect() == []
