"""Parsing raw CSV exports held as binary file contents.

Each row of the exports table is one whole ISO-8859-1 CSV file.  Parsing uses
built-in Spark SQL functions only, one file per row, so files are parsed in
parallel and no file ever passes through the driver:

* ``decode`` turns the bytes into text;
* one regular expression splits the text into records, where a record is a run
  of unquoted characters and quoted fields (which may hold commas, doubled
  quotes and line breaks) ending in LF or CRLF;
* a second expression splits each record into raw field tokens;
* the first record of each file is its header, and columns are found by exact
  header name, so files may order their columns differently or carry extras.

Unquoted empty fields and the unquoted tokens ``NA``, ``N/A`` and ``NULL`` are
null; quoted text is kept exactly, with ``""`` read as one quote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import PRICE, RAW_COLUMNS, MissingColumnsError

ENCODING = "ISO-8859-1"
NULL_TOKENS = ("", "NA", "N/A", "NULL")

# One record: unquoted runs and quoted fields (possessive, so long records do
# not backtrack), then the line end or the end of the file.
_RECORD = r'(?!\z)((?:[^"\r\n]++|"(?:[^"]++|"")*+")*+)(?:\r?\n|\z)'
# One field token and the comma after it.  A record yields one extra empty
# token at its end; columns are looked up by header position, so it is unused.
_FIELD = r'("(?:[^"]++|"")*+"|[^,"]*+)(?:,|\z)'


def _field_value(token: Column) -> Column:
    quoted = token.startswith('"')
    inner = F.regexp_replace(F.substring(token, 2, F.length(token) - 2), '""', '"')
    return F.when(quoted, inner).when(~token.isin(*NULL_TOKENS), token)


def _tokens(record: Column) -> Column:
    return F.regexp_extract_all(record, F.lit(_FIELD), 1)


def export_records(files: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per data record of every file, with the file's header names.

    The header is read from the same row as the records, so no join is needed
    to line values up with column names.
    """
    text = F.decode(F.col(content_col), ENCODING)
    keep = [c for c in files.columns if c != content_col]
    split = files.select(*keep, F.regexp_extract_all(text, F.lit(_RECORD), 1).alias("_records"))
    # Header names are computed before the records are exploded, so each
    # record row carries the short header list, not the whole file.
    with_header = split.select(
        *keep,
        F.transform(_tokens(F.element_at("_records", 1)), _field_value).alias("header"),
        F.slice("_records", 2, 1 << 30).alias("_records"),
    )
    records = with_header.select(
        *keep, "header", F.posexplode("_records").alias("record_no", "record")
    ).where(F.col("record") != "")
    return records.withColumn("tokens", _tokens(F.col("record")))


def check_headers(files: DataFrame, required: Sequence[str] = RAW_COLUMNS, content_col: str = "content") -> None:
    """Fail naming the files whose header lacks a required column, and the columns."""
    text = F.decode(F.col(content_col), ENCODING)
    first_line = F.regexp_extract(text, _RECORD, 1)
    header = F.transform(_tokens(first_line), _field_value)
    req = F.array(*[F.lit(c) for c in required])
    name = F.col("file_name") if "file_name" in files.columns else F.lit("<file>")
    bad = (
        files.select(name.alias("file_name"), F.array_except(req, header).alias("missing"))
        .where(F.size("missing") > 0)
        .orderBy("file_name")
        .collect()
    )
    if bad:
        detail = "; ".join(f"{r['file_name']}: {', '.join(r['missing'])}" for r in bad)
        raise MissingColumnsError(f"export files lack required columns: {detail}")


def parse_exports(files: DataFrame, *, keep: Sequence[str] = (), check: bool = True) -> DataFrame:
    """Typed eight-column invoice lines from CSV export files, columns found by header name.

    ``keep`` names file columns to carry onto every line (e.g. ``file_name``).
    With ``check``, a file whose header lacks a column fails the call first.
    """
    if check:
        check_headers(files)
    data = export_records(files.select(*keep, "content"))
    values = {}
    for c in RAW_COLUMNS:
        pos = F.array_position(F.col("header"), F.lit(c)).cast("int")
        token = F.when(pos > 0, F.element_at(F.col("tokens"), pos))
        values[c] = _field_value(token)
    typed = {
        "InvoiceNo": values["InvoiceNo"],
        "StockCode": values["StockCode"],
        "Description": values["Description"],
        "Quantity": values["Quantity"].cast("bigint"),
        "InvoiceDate": values["InvoiceDate"],
        "UnitPrice": values["UnitPrice"].cast(PRICE),
        "CustomerID": values["CustomerID"],
        "Country": values["Country"],
    }
    return data.select(*keep, *[typed[c].alias(c) for c in RAW_COLUMNS])


def read_transactions_csv(files: DataFrame) -> DataFrame:
    """The eight typed raw columns of every data record of every export file."""
    return parse_exports(files, check=False)
