"""Loading folders of CSV files by path.  All files are made up for the tests, some damaged on purpose."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from tillroll.plans.rfm_job import rfm_job
from tillroll.schemas import RAW_COLUMNS
from tillroll.sources.csv_folder import csv_records, import_csv_folder


def export(rows, columns, end="\r\n", last=True):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end).writerows([columns, *rows])
    return out.getvalue().encode("latin-1")[: None if last else -len(end)]


@pytest.fixture()
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "700b", "spark.sql.files.openCostInBytes": "1b"}
    before = {n: spark.conf.get(n) for n in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_records_are_found_wherever_a_file_is_split(spark, small_splits, tmp_dir):
    draw = random.Random(7)
    fields = ["plain", "", 'say "hi"', "two\nlines", "many\r\n\r\nline\n\nbreaks" * 30, "a,b", "É", '"']
    rows = [[draw.choice(fields) for _ in range(3)] + [str(k)] for k in range(300)]
    Path(tmp_dir, "1.csv").write_bytes(export(rows, ["a", "b\nb", "c", "d"], end="\n", last=False))
    found = csv_records(spark, tmp_dir).orderBy("split", "line").collect()
    assert len({r["split"] for r in found}) > 10
    assert [next(csv.reader(io.StringIO(r["record"], newline=""))) for r in found] == [["a", "b\nb", "c", "d"], *rows]


def test_damaged_records_and_incomplete_files_are_set_aside(spark, tmp_dir):
    line = ["1", "A", "TEA, SET", "2", "3/7/2023 9:05", "2.5", "77.0", "France"]
    other = [*RAW_COLUMNS[::-1], "Store"]
    source, target = Path(tmp_dir, "in"), f"{tmp_dir}/out"
    source.mkdir()
    bad = [[*line[:3], "6 pcs", *line[4:]], [*line[:5], "2,50", *line[6:]], line[:6], [*line, "more"], [*line[:3], "9" * 30, *line[4:]]]
    (source / "11.csv").write_bytes(export([line, line, *bad], RAW_COLUMNS, last=False))
    (source / "12.csv").write_bytes(export([[*line[::-1], "x"], ["", "NA", "", "", "-5", "NULL", "", "N/A", ""]], other))
    (source / "13.csv").write_bytes(export([line[:7]], RAW_COLUMNS[:7]))
    (source / "14.csv").write_bytes(b"")
    first = import_csv_folder(spark, str(source), target)
    typed = (*line[:3], 2, line[4], Decimal("2.5000"), *line[6:])
    none = (None, None, None, -5, *[None] * 4)
    assert Counter(map(tuple, first.lines.collect())) == {(11, *typed): 2, (12, *typed): 1, (12, *none): 1}
    assert Counter(r["problem"] for r in first.damaged_records.collect()) == {"Quantity": 2, "UnitPrice": 1, "fields": 2}
    missing = {r["file"][-6:-4]: r["missing"] for r in first.incomplete_files.collect()}
    assert missing == {"13": ["Country"]}
    assert rfm_job(first.lines, f"{tmp_dir}/rfm").rfm.count() == 1

    again = import_csv_folder(spark, str(source / "12.csv"), target)  # one file; replaces all outputs
    assert again.lines.count() == 2 and again.damaged_records.count() == again.incomplete_files.count() == 0
