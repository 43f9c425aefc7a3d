"""Records with quoted line breaks come out whole, wherever a file is cut into blocks."""

from __future__ import annotations

import csv
import random
from collections import Counter

import pytest

from clicktrail.sources.delimited import read_delimited


@pytest.fixture
def small_blocks(spark):
    """Files are cut every 150 bytes, so that records and values span blocks."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], "150")
    spark.conf.set(names[1], "1")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_equals_reading_in_one_piece(spark, small_blocks, tmp_path, line_end):
    # Made-up values; some are longer than several blocks.
    rng = random.Random(3)
    pieces = ["a", "b c", ";", '"', "\n", "\n\n", "é", "12", '";"\n']
    expected = []
    for part in range(2):
        rows = [[f"{part}-{i}"] + ["".join(rng.choices(pieces, k=rng.choice([1, 1, 3, 8]))) for _ in range(2)] for i in range(60)]
        rows[20][1], rows[40][2] = "long\n" * 130, "x" * 400
        with open(tmp_path / f"part-{part}.csv", "w", newline="", encoding="utf-8") as out:
            csv.writer(out, delimiter=";", lineterminator=line_end).writerows([["id", "first", "second"], *rows])
        expected += rows
    found = read_delimited(spark, str(tmp_path))
    assert found.columns == ["id", "first", "second"]
    assert sorted(map(list, found.collect())) == sorted(expected)


def test_plain_lines_need_no_ordering(spark, small_blocks, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("id;v\n" + "".join(f'{i};"x;{i}"\n' for i in range(100)) + "\n;\n")
    found = read_delimited(spark, str(tmp_path / "a.csv"))
    assert {(r.id, r.v) for r in found.collect()} == {(str(i), f"x;{i}") for i in range(100)} | {(None, None)}
    found.explain()
    assert "Window" not in capsys.readouterr().out


@pytest.mark.parametrize("text, problem", [('id;v\n1;"open\n2;b\n', "pair up"), ("v;id\n1;2\n", "header")])
def test_broken_files_are_named(spark, tmp_path, text, problem):
    (tmp_path / "a.csv").write_text("id;v\n" + "1;2\n" * 30)
    (tmp_path / "b.csv").write_text(text)
    with pytest.raises(ValueError, match=problem):
        read_delimited(spark, str(tmp_path))


def test_a_filtered_record_is_parsed_once(spark, tmp_path):
    # Made-up rows: too short, too long, empty, blank, repeated, with a separator in quotes, and the header again.
    (tmp_path / "a.csv").write_text('id;v\n1;a\n1;a\n2\n3;b;c\n;\n \n\n4;""\n5;"x;y"\nid;v\n;z\n')
    found = read_delimited(spark, str(tmp_path / "a.csv"))
    assert Counter(map(tuple, found.collect())) == Counter([
        ("1", "a"), ("1", "a"), ("2", None), ("3", "b"), (None, None), ("4", None), ("5", "x;y"), (None, "z")])
    kept = found.where("id > 1 and v is not null")
    assert sorted(map(tuple, kept.collect())) == [("3", "b"), ("5", "x;y")]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
