"""Column contracts shared by the operators and the guard that checks them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The eight raw invoice-line columns, in the order the exports document them.
RAW_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

#: Money is held as an exact decimal inside the jobs; prices carry at most 3 places.
PRICE = T.DecimalType(18, 4)
AMOUNT = T.DecimalType(38, 4)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

CALENDAR_COLUMNS = ["Year", "Month", "Day", "Hour", "DayOfWeek", "Weekend"]

CLEAN_COLUMNS = RAW_COLUMNS + CALENDAR_COLUMNS + [
    "TotalAmount",
    "ProductCategory",
    "ItemsPerTransaction",
    "UniqueItemsPerTransaction",
]

# The 13-column RFM table contract: (column, Spark simple type name).
RFM_CONTRACT = [
    ("CustomerID", "string"),
    ("Recency", "bigint"),
    ("Frequency", "bigint"),
    ("Monetary", "double"),
    ("R_score", "bigint"),
    ("F_score", "bigint"),
    ("M_score", "bigint"),
    ("RFM_Score", "bigint"),
    ("LastPurchaseDate", "string"),
    ("FirstPurchaseDate", "string"),
    ("Customer_Lifetime_Days", "bigint"),
    ("Avg_Transaction_Value", "double"),
    ("Country", "string"),
]
RFM_COLUMNS = [c for c, _ in RFM_CONTRACT]

# The RFM table as saved (and as the snapshot table stores it), in file order.
SAVED_RFM_COLUMNS = [
    "CustomerID",
    "Frequency",
    "Monetary",
    "Total_Items",
    "Unique_Products",
    "Country",
    "Avg_Transaction_Value",
    "LastPurchaseDate",
    "FirstPurchaseDate",
    "Customer_Lifetime_Days",
    "Recency",
    "R_score",
    "F_score",
    "M_score",
    "RFM_Score",
]

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Frequency", T.DoubleType()),
        T.StructField("Monetary", T.DoubleType()),
        T.StructField("Total_Items", T.DoubleType()),
        T.StructField("Unique_Products", T.DoubleType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Avg_Transaction_Value", T.DoubleType()),
        T.StructField("LastPurchaseDate", T.StringType()),
        T.StructField("FirstPurchaseDate", T.StringType()),
        T.StructField("Customer_Lifetime_Days", T.DoubleType()),
        T.StructField("Recency", T.DoubleType()),
        T.StructField("R_score", T.LongType()),
        T.StructField("F_score", T.LongType()),
        T.StructField("M_score", T.LongType()),
        T.StructField("RFM_Score", T.LongType()),
    ]
)

METRICS = ["Recency", "Frequency", "Monetary"]

FEED_COLUMNS = ["line_id", *RAW_COLUMNS, "batch_id", "received_at"]

FEED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + list(RAW_SCHEMA.fields)
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)


class MissingColumnsError(ValueError):
    """Raised before any work starts when an input lacks columns that a job reads."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail fast, naming every missing column, before a plan is built on ``df``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")
    return df
