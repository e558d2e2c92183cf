"""CSV export parsing against Python's csv module, on built files and the export tables."""

from __future__ import annotations

import csv
import io
import os

import pytest

from tillroll.schemas import EXPORT_FILES_SCHEMA, RAW_COLUMNS, MissingColumnsError
from tillroll.sources.csv_exports import parse_exports, read_transactions_csv

NULLS = {"", "NA", "N/A", "NULL"}


def brute_force(content: bytes) -> list[tuple]:
    """Reference parse: csv module for structure, raw text for the quoted/unquoted null rule."""
    text = content.decode("latin-1")
    rows = list(csv.reader(io.StringIO(text, newline="")))
    header, data = rows[0], rows[1:]
    # Re-scan each raw field to know whether it was quoted.
    quoted = []
    for rec in _raw_records(text)[1:]:
        quoted.append([tok.startswith('"') for tok in _raw_fields(rec)])
    out = []
    for rec, q in zip(data, quoted):
        vals = []
        for c in RAW_COLUMNS:
            i = header.index(c)
            v = rec[i]
            vals.append(None if (not q[i] and v in NULLS) else v)
        out.append(tuple(vals))
    return out


def _raw_records(text: str) -> list[str]:
    recs, cur, inq = [], [], False
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == '"':
            inq = not inq
        if not inq and ch in "\r\n":
            if ch == "\r" and i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
            recs.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    if cur:
        recs.append("".join(cur))
    return recs


def _raw_fields(rec: str) -> list[str]:
    fields, cur, inq = [], [], False
    for ch in rec:
        if ch == '"':
            inq = not inq
        if ch == "," and not inq:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _as_text(rows):
    return sorted(
        (tuple("\x00" if v is None else str(v) for v in r) for r in rows)
    )


def _files(spark, contents):
    import datetime as dt

    return spark.createDataFrame(
        [(i, f"exports/f{i}.csv", dt.datetime(2023, 1, 1), bytearray(c)) for i, c in enumerate(contents)],
        EXPORT_FILES_SCHEMA,
    )


# Made-up export files for the test: column orders differ, one has an extra
# column, quoted fields hold commas, doubled quotes and line breaks.
FILE_A = (
    'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n'
    '1,10,"CAFÉ 7"" X, Y",2,1/3/2022 10:00,2.5,2004711.0,France\r\n'
    '2,11,"two\nlines",1,1/3/2022 10:00,1,NA,"NA"\r\n'
    '3,12,,1,1/3/2022 10:00,1.125,N/A,NULL\r\n'
).encode("latin-1")
FILE_B = (
    'Country,Channel,CustomerID,UnitPrice,InvoiceDate,Quantity,Description,StockCode,InvoiceNo\n'
    '"Germany",web,5,-3,2/3/2022 9:05,-4,"",20,C9\n'
    'Germany,,5,3,2/3/2022 9:05,4,plain,20,9\n'
).encode("latin-1")


def test_built_files_parse_like_the_csv_module(spark):
    got = read_transactions_csv(_files(spark, [FILE_A, FILE_B])).collect()
    want = brute_force(FILE_A) + brute_force(FILE_B)
    norm = [tuple(None if v is None else (str(v.normalize()) if k == 5 else str(v)) for k, v in enumerate(r)) for r in got]
    want_norm = []
    for r in want:
        r = list(r)
        if r[5] is not None:
            from decimal import Decimal

            r[5] = str(Decimal(r[5]).normalize())
        want_norm.append(tuple(r))
    assert sorted(norm, key=str) == sorted(want_norm, key=str)
    by_no = {r.InvoiceNo: r for r in got}
    assert by_no["1"].Description == 'CAFÉ 7" X, Y' and by_no["1"].CustomerID == "2004711.0"
    assert by_no["2"].Description == "two\nlines" and by_no["2"].CustomerID is None and by_no["2"].Country == "NA"
    assert by_no["3"].Description is None and by_no["3"].Country is None
    assert by_no["C9"].Description == "" and by_no["C9"].Quantity == -4


def test_missing_header_column_names_the_file(spark):
    bad = b"InvoiceNo,StockCode,Quantity\n1,2,3\n"
    with pytest.raises(MissingColumnsError, match="f1.csv"):
        parse_exports(_files(spark, [FILE_A, bad]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_tables_parse_like_the_csv_module(spark, folder):
    root = os.environ["TEST_DATA_DIR"]
    files = spark.read.parquet(f"{root}/{folder}/export_files.parquet")
    got = read_transactions_csv(files).collect()
    want = []
    for r in files.select("content").collect():
        want += brute_force(bytes(r.content))
    assert len(got) == len(want)
    got_t = _as_text([(*r[:5], None if r[5] is None else format(r[5].normalize(), "f"), *r[6:]) for r in got])
    from decimal import Decimal

    want_t = _as_text(
        [(*r[:3], None if r[3] is None else str(int(r[3])), r[4],
          None if r[5] is None else format(Decimal(r[5]).normalize(), "f"), *r[6:]) for r in want]
    )
    assert got_t == want_t
