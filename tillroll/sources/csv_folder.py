"""Loading CSV exports by path, a large file by many tasks.

Spark reads the files line by line, each split of a file on its own.  A line break ends
a record only outside quotes, so a task must know whether its split begins inside a
quoted field.  That follows from the number of quotes before it in the file: each split
counts its own, and the counts of the splits before are added up.  Lines that hold a
whole record, nearly all of them, stay where they are; only the lines of records
with line breaks inside are brought together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.schemas import PRICE, RAW_COLUMNS
from tillroll.sources.csv_exports import ENCODING, _field_value

#: A field and the comma after it; quotes may hold commas, line breaks and doubled quotes.
_FIELD = r'((?:[^",]++|"(?:[^"]++|"")*+")*+),'
_WHOLE = r"[+-]?[0-9]+"
_SPLIT = ["file", "split"]


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a CSV file, or of all files of a folder, as text.

    Returns ``file``, ``split`` (where the part of the file begins that holds the record's
    first line), ``line``, which orders the records of a split, and ``record`` without its
    line end.  Line breaks inside quotes are kept as they are.  Blank lines are no records.
    """
    text = F.decode(F.col("value").cast("binary"), ENCODING)
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"')))
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            text.alias("text"),
        )
        .withColumn("line", F.monotonically_increasing_id())
        .withColumn("turns", quotes % 2)  # 1 if the line begins or ends a field with line breaks
    )
    in_file = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*_SPLIT).agg(F.sum("turns").alias("own"))  # a row for each split
    splits = splits.select(*_SPLIT, F.coalesce(F.sum("own").over(in_file), F.lit(0)).alias("before"))
    in_split = Window.partitionBy(*_SPLIT).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    passed = F.coalesce(F.sum("turns").over(in_split), F.lit(0)) + F.col("before")
    lines = lines.join(splits, _SPLIT).withColumn("passed", passed)

    whole = (F.col("passed") % 2 == 0) & (F.col("turns") == 0)
    parts = lines.where(~whole).groupBy("file", F.floor(F.col("passed") / 2).alias("number"))
    parts = parts.agg(F.array_sort(F.collect_list(F.struct("split", "line", "text"))).alias("parts"))
    first = F.col("parts")[0]
    joined = parts.select(
        "file", first["split"].alias("split"), first["line"].alias("line"), F.array_join("parts.text", "\n").alias("text")
    )
    record = F.regexp_replace("text", r"\r\z", "").alias("record")
    texts = lines.where(whole).select(*_SPLIT, "line", "text").unionByName(joined)
    return texts.select(*_SPLIT, "line", record).where("record != ''")


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), 1)


@dataclass
class ImportedFolder:
    """The outputs of one import, as tables read back from where they were written."""

    lines: DataFrame
    damaged_records: DataFrame
    incomplete_files: DataFrame


def import_csv_folder(spark: SparkSession, path: str, output_dir: str) -> ImportedFolder:
    """Load CSV exports into invoice lines, setting aside what can't be read.

    ``path`` is a folder of CSV files or one file.  Columns are found by the names in each file's header.
    Below ``output_dir`` these tables are written, replacing those of an earlier run:

    * ``records``: in ``outcome=loaded`` the invoice lines with their eight columns, in
      ``outcome=damaged`` records with more or fewer fields than the header, or with a quantity or price
      that is no number or too large, each with its ``file``, text and ``problem``;
    * ``incomplete_files``: files without one of the eight columns, which are set aside whole,
      and the ``missing`` columns.

    Empty files are passed over.  ``file_id`` is the number that names the file, null if the name is another.
    """
    records = csv_records(spark, path)
    first = F.min_by("record", F.struct("split", "line"))
    named = F.transform(_fields(F.col("record")), _field_value)
    headers = records.groupBy("file").agg(first.alias("record"), F.min(F.struct("split", "line")).alias("head"))
    headers = headers.select("file", "head", named.alias("header")).checkpoint()

    wanted = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    incomplete = headers.select("file", F.array_except(wanted, "header").alias("missing")).where(F.size("missing") > 0)
    incomplete.write.mode("overwrite").parquet(f"{output_dir}/incomplete_files")

    complete = headers.where(F.size(F.array_except(wanted, "header")) == 0)
    data = records.join(complete, "file").where(F.struct("split", "line") > F.col("head"))
    data = data.withColumn("fields", _fields(F.col("record")))
    value = {c: _field_value(F.get("fields", F.array_position("header", F.lit(c)).cast("int") - 1)) for c in RAW_COLUMNS}
    quantity, price = value["Quantity"].try_cast("bigint"), value["UnitPrice"].try_cast(PRICE)

    def bad(column: str, number: Column, form: str) -> Column:
        return value[column].isNotNull() & (~value[column].rlike(rf"\A{form}\z") | number.isNull())

    problem = (
        F.when(F.size("fields") != F.size("header"), "fields")
        .when(bad("Quantity", quantity, _WHOLE), "Quantity")
        .when(bad("UnitPrice", price, _WHOLE + r"(\.[0-9]+)?"), "UnitPrice")
    )
    typed = value | {"Quantity": quantity, "UnitPrice": price}
    loaded = F.col("problem").isNull()
    outcome = data.withColumn("problem", problem).select(
        "file",
        F.regexp_extract("file", r"/([0-9]{1,18})\.csv\z", 1).try_cast("bigint").alias("file_id"),
        *[F.when(loaded, v).alias(c) for c, v in typed.items()],
        F.when(~loaded, F.col("record")).alias("record"),
        "problem",
        F.when(loaded, "loaded").otherwise("damaged").alias("outcome"),
    )
    outcome.write.mode("overwrite").partitionBy("outcome").parquet(f"{output_dir}/records")

    written = spark.read.schema(outcome.schema).parquet(f"{output_dir}/records")
    return ImportedFolder(
        written.where("outcome = 'loaded'").select("file_id", *RAW_COLUMNS),
        written.where("outcome = 'damaged'").select("file", "file_id", "record", "problem"),
        spark.read.schema(incomplete.schema).parquet(f"{output_dir}/incomplete_files"),
    )
