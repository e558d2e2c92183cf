"""Cleaning of raw invoice lines into the 18-column clean line table.

The steps run in a fixed order, each on the rows the previous step kept:

1. drop_incomplete      any null (or NaN price) drops the line
2. drop_duplicates      one copy of each identical raw row
3. normalize_ids        customer ids such as ``2004711.0`` become ``2004711``
4. drop_cancellations   invoices starting with a capital ``C``
5. parse_invoice_date   ``M/d/yyyy H:mm`` text to a zone-less timestamp
6. calendar_features    Year, Month, Day, Hour, DayOfWeek (Monday 0), Weekend
7. drop_nonpositive     quantity and unit price must both be positive
8. line_amount          TotalAmount = Quantity x UnitPrice, exact
9. iqr_outlier_filter   three successive IQR fences: quantity, price, amount
10. normalize_country   trimmed of Unicode white space and upper-cased
11. product_category    first keyword rule on the description
12. items_per_invoice   invoice total of Quantity on every line
13. unique_items_per_invoice  distinct StockCode count of the invoice

Money is carried as exact decimals (``UnitPrice`` decimal(18,4), ``TotalAmount``
decimal(38,4)) so sums do not depend on partition order and values on a fence
stay; ``as_reported`` converts them to doubles for output.

Scale notes: repeated rows are found among the lines of an invoice, in as many
tasks as the number of lines asks for.  The distinct lines are written once, as
columns, because the three outlier passes, the final filter, the audit and the
quarantine each read them.  The per-invoice totals are hash aggregates with
map-side combining, joined back to the lines; adaptive execution can split that
join when one invoice is hot.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import scratch_path
from tillroll.functions import (
    calendar_columns,
    category_of,
    is_cancellation,
    normalize_country_text,
    normalize_customer_id,
    parse_invoice_time,
)
from tillroll.operators.quantiles import approx_quantiles, decimal_literal, exact_quantiles
from tillroll.schemas import AMOUNT, CLEAN_COLUMNS, PRICE, RAW_COLUMNS, require_columns

OUTLIER_COLUMNS = ("Quantity", "UnitPrice", "TotalAmount")
# Stage flags of de-duplicated lines: kept so far, cancelled, non-positive.
STAGE_KEPT, STAGE_CANCELLED, STAGE_NONPOSITIVE = 0, 1, 2
IQR_FACTOR = Decimal("1.5")
#: Columns whose stored values the steps rewrite; the quarantine returns them as they were.
REWRITTEN = ("InvoiceDate", "UnitPrice", "CustomerID")
#: Lines in which one task looks for repeated rows; more lines make more tasks, not larger ones.
TASK_LINES = 500_000


# ---------------------------------------------------------------------------
# Single steps (DataFrame -> DataFrame)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop lines with a null in any column; a NaN price counts as null."""
    return df.na.drop("any")


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of each identical row, compared on raw stored values."""
    return df.distinct()


def normalize_ids(df: DataFrame) -> DataFrame:
    """Ids as text; whole-number customer ids written as plain integer digits."""
    return df.withColumns(
        {
            "InvoiceNo": F.col("InvoiceNo").cast("string"),
            "StockCode": F.col("StockCode").cast("string"),
            "CustomerID": normalize_customer_id(F.col("CustomerID").cast("string")),
        }
    )


def drop_cancellations(df: DataFrame) -> DataFrame:
    """Drop lines of invoices whose number starts with a capital C."""
    return df.where(~is_cancellation(F.col("InvoiceNo")))


def parse_invoice_date(df: DataFrame) -> DataFrame:
    """InvoiceDate text to timestamp_ntz; an unparseable value fails the job."""
    return df.withColumn("InvoiceDate", parse_invoice_time(F.col("InvoiceDate")))


def calendar_features(df: DataFrame) -> DataFrame:
    """Add Year, Month, Day, Hour, DayOfWeek (Monday = 0) and Weekend (0/1)."""
    return df.withColumns(calendar_columns(F.col("InvoiceDate")))


def _complete() -> Column:
    cond = F.lit(True)
    for c in RAW_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond & ~F.isnan(F.col("UnitPrice").cast("double"))


def _positive() -> Column:
    return (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)


def drop_nonpositive(df: DataFrame) -> DataFrame:
    """Keep lines with Quantity > 0 and UnitPrice > 0."""
    return df.where(_positive())


def exact_price(df: DataFrame) -> DataFrame:
    """UnitPrice as the exact decimal it stands for (doubles print as at most 4 places)."""
    return df.withColumn("UnitPrice", F.col("UnitPrice").cast(PRICE))


def line_amount(df: DataFrame) -> DataFrame:
    """TotalAmount = Quantity x UnitPrice, exact (decimal), not rounded."""
    amount = (F.col("Quantity").cast("decimal(20,0)") * F.col("UnitPrice").cast(PRICE)).cast(AMOUNT)
    return df.withColumn("TotalAmount", amount)


@dataclass(frozen=True)
class Fence:
    """Inclusive bounds kept by one outlier pass, with the quartiles behind them."""

    column: str
    q1: Any
    q3: Any
    lower: Any
    upper: Any
    rows_in: int

    def keep(self) -> Column:
        c = F.col(self.column)
        if self.rows_in == 0:
            return F.lit(True)
        return (c >= decimal_literal(self.lower)) & (c <= decimal_literal(self.upper))


def _fence(column: str, q1: Any, q3: Any, n: int) -> Fence:
    if n == 0:
        return Fence(column, None, None, None, None, 0)
    q1, q3 = Decimal(q1), Decimal(q3)
    iqr = q3 - q1
    return Fence(column, q1, q3, q1 - IQR_FACTOR * iqr, q3 + IQR_FACTOR * iqr, n)


def _quartiles_of_counts(values: np.ndarray, counts: np.ndarray) -> tuple[Decimal, Decimal, int]:
    """Exact Q1 and Q3 (linear interpolation) of integer values with multiplicities."""
    order = np.argsort(values, kind="stable")
    v, c = values[order], counts[order]
    cum = np.cumsum(c)
    n = int(cum[-1])
    out = []
    for p in (Fraction(1, 4), Fraction(3, 4)):
        pos = (n - 1) * p
        i = int(pos)
        f = pos - i
        lo = int(v[np.searchsorted(cum, i, side="right")])
        hi = int(v[np.searchsorted(cum, min(i + 1, n - 1), side="right")])
        out.append(Decimal(lo) + Decimal(f.numerator) / Decimal(f.denominator) * Decimal(hi - lo))
    return out[0], out[1], n


def _fences_from_pairs(pairs: pa.Table) -> list[Fence] | None:
    """All three passes from (Quantity, UnitPrice, lines) counts; TotalAmount is their product.

    Prices are taken in exact ten-thousandths, so every value is an integer and
    the quartiles and fences are exact.
    """
    qty = np.asarray(pairs.column("Quantity").to_numpy(), dtype=np.int64)
    price_u = np.array([int(d.scaleb(4)) for d in pairs.column("UnitPrice").to_pylist()], dtype=np.int64)
    count = np.asarray(pairs.column("count").to_numpy(), dtype=np.int64)
    if int(np.abs(qty).max()) * int(np.abs(price_u).max()) >= 2**62:
        return None  # amounts could overflow 64-bit units; use the pass-by-pass route
    columns = {"Quantity": (qty, 0), "UnitPrice": (price_u, 4), "TotalAmount": (qty * price_u, 4)}
    keep = np.ones(len(qty), dtype=bool)
    fences = []
    for column in OUTLIER_COLUMNS:
        values, scale = columns[column]
        if not keep.any():
            fences.append(_fence(column, None, None, 0))
            continue
        q1, q3, n = _quartiles_of_counts(values[keep], count[keep])
        unit = Decimal(1).scaleb(-scale)
        fence = _fence(column, q1 * unit, q3 * unit, n)
        fences.append(fence)
        # Integer values inside inclusive decimal bounds: ceil(lower) <= x <= floor(upper).
        lowest = int(fence.lower.scaleb(scale).to_integral_value(rounding=ROUND_CEILING))
        highest = int(fence.upper.scaleb(scale).to_integral_value(rounding=ROUND_FLOOR))
        keep &= (values >= lowest) & (values <= highest)
    return fences


def outlier_fences(
    df: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    *,
    approximate: bool = False,
    accuracy: int | None = None,
    max_pairs: int = 200_000,
) -> list[Fence]:
    """Fences of successive IQR passes; each pass sees only the previous survivors.

    For the standard three passes, the (Quantity, UnitPrice) pair counts decide
    all of them (TotalAmount is their product), so when the distinct pairs are
    few - a catalogue's prices times order sizes - one bounded fetch replaces
    three dependent passes.  Otherwise each pass takes its own exact quantiles.
    """
    if not approximate and tuple(columns) == OUTLIER_COLUMNS:
        counted = df.groupBy("Quantity", "UnitPrice").count().limit(max_pairs + 1).toArrow()
        if 0 < counted.num_rows <= max_pairs:
            fences = _fences_from_pairs(counted)
            if fences is not None:
                return fences
    fences: list[Fence] = []
    current = df
    for c in columns:
        if approximate:
            q = approx_quantiles(current, [c], ("0.25", "0.75"), accuracy=accuracy or 10_000)[c]
        else:
            q = exact_quantiles(current, [c], ("0.25", "0.75"))[c]
        fence = _fence(c, q.quantiles[0], q.quantiles[1], q.n)
        fences.append(fence)
        current = current.where(fence.keep())
    return fences


def apply_fences(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    for fence in fences:
        df = df.where(fence.keep())
    return df


def iqr_outlier_filter(df: DataFrame, *, approximate: bool = False) -> DataFrame:
    """Three successive inclusive IQR filters on Quantity, UnitPrice, TotalAmount."""
    return apply_fences(df, outlier_fences(df, approximate=approximate))


def normalize_country(df: DataFrame) -> DataFrame:
    """Country trimmed of Unicode white space and upper-cased."""
    return df.withColumn("Country", normalize_country_text(F.col("Country")))


def product_category(df: DataFrame) -> DataFrame:
    """ProductCategory from the first keyword rule matching the description."""
    return df.withColumn("ProductCategory", category_of(F.col("Description")))


def _invoice_totals(df: DataFrame, with_unique: bool) -> DataFrame:
    items = df.groupBy("InvoiceNo").agg(F.sum("Quantity").alias("ItemsPerTransaction"))
    if not with_unique:
        return items
    # Two-level distinct count: (invoice, product) pairs first, then per invoice,
    # so neither level needs a whole invoice in one task before combining.
    unique = (
        df.select("InvoiceNo", "StockCode")
        .distinct()
        .groupBy("InvoiceNo")
        .agg(F.count("*").alias("UniqueItemsPerTransaction"))
    )
    return items.join(unique, "InvoiceNo")


def items_per_invoice(df: DataFrame) -> DataFrame:
    """ItemsPerTransaction: sum of Quantity over the rows of the same invoice."""
    return df.join(_invoice_totals(df, with_unique=False), "InvoiceNo", "left").select(
        *df.columns, "ItemsPerTransaction"
    )


def unique_items_per_invoice(df: DataFrame) -> DataFrame:
    """UniqueItemsPerTransaction: distinct StockCode texts of the invoice."""
    unique = (
        df.select("InvoiceNo", "StockCode")
        .distinct()
        .groupBy("InvoiceNo")
        .agg(F.count("*").alias("UniqueItemsPerTransaction"))
    )
    return df.join(unique, "InvoiceNo", "left").select(*df.columns, "UniqueItemsPerTransaction")


def invoice_features(df: DataFrame) -> DataFrame:
    """Steps 12 and 13 in one pass: both invoice measures joined back once.

    Every line's invoice has totals, so a left join keeps exactly the lines;
    unlike an inner join it lets Catalyst drop the whole branch when a later
    query does not use the two invoice columns.
    """
    totals = _invoice_totals(df, with_unique=True)
    return df.join(totals, "InvoiceNo", "left").select(
        *df.columns, "ItemsPerTransaction", "UniqueItemsPerTransaction"
    )


def as_reported(df: DataFrame) -> DataFrame:
    """Money columns as doubles, the type the line tables are published with."""
    casts = {c: F.col(c).cast("double") for c in ("UnitPrice", "TotalAmount") if c in df.columns}
    return df.withColumns(casts)


# ---------------------------------------------------------------------------
# The composed job


@dataclass
class CleaningRun:
    """The clean lines plus what the run learned on the way (for audits)."""

    raw: DataFrame
    staged: DataFrame
    prepared: DataFrame
    fences: list[Fence]
    clean: DataFrame


def spread_input(df: DataFrame) -> DataFrame:
    """Deal the lines to tasks by invoice, about ``TASK_LINES`` to each.

    The number of tasks follows the number of lines, so the memory that one task needs to
    find repeated rows stays the same however large the table is.  Lines of an invoice
    have much in common; side by side they take less room in shuffles and files.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_LINES))
    return df.repartition(tasks, "InvoiceNo")


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Steps 1 and 2: each complete row once, with the number of its ``_copies``."""
    return spread_input(raw).transform(drop_incomplete).groupBy(*RAW_COLUMNS).agg(F.count("*").alias("_copies"))


def run_cleaning(
    raw: DataFrame,
    *,
    approximate: bool = False,
) -> CleaningRun:
    """Clean raw invoice lines; returns the clean table with the fences used."""
    require_columns(raw, RAW_COLUMNS, "invoice lines")
    raw = raw.select(*RAW_COLUMNS)
    stored = {f"_raw_{c}": F.col(c) for c in REWRITTEN}
    dedup = distinct_lines(raw).withColumns(stored).transform(normalize_ids).transform(exact_price)
    # Steps 4 and 7 as flags rather than filters, so the written rows also answer
    # the audit and the quarantine.  Dates are parsed for every line that survives the
    # cancellation step, exactly where the step order parses them.
    stage = (
        F.when(is_cancellation(F.col("InvoiceNo")), F.lit(STAGE_CANCELLED))
        .when(~_positive(), F.lit(STAGE_NONPOSITIVE))
        .otherwise(F.lit(STAGE_KEPT))
    )
    staged = dedup.withColumn("_stage", stage).withColumn(
        "InvoiceDate",
        F.when(F.col("_stage") != STAGE_CANCELLED, parse_invoice_time(F.col("InvoiceDate"))),
    )
    # The three outlier passes, the final filter and the audit all read these rows, each
    # only the columns it needs.  They are written anew on every run, so a later run over
    # the same path sees new input.
    path = scratch_path(raw.sparkSession, "clean_lines", uuid.uuid4().hex)
    staged.write.parquet(path)
    staged = raw.sparkSession.read.schema(staged.schema).parquet(path)
    staged = staged.transform(calendar_features).transform(line_amount)
    prepared = staged.where(F.col("_stage") == STAGE_KEPT).drop("_stage", "_copies", *stored)
    fences = outlier_fences(prepared, approximate=approximate)
    # Only the raw columns are shuffled for the invoice totals; the others are worked out after.
    clean = (
        apply_fences(prepared, fences)
        .select(*RAW_COLUMNS)
        .transform(invoice_features)
        .transform(calendar_features)
        .transform(line_amount)
        .transform(normalize_country)
        .transform(product_category)
        .select(*CLEAN_COLUMNS)
    )
    return CleaningRun(raw, staged, prepared, fences, clean)


def clean_lines(raw: DataFrame, *, approximate: bool = False) -> DataFrame:
    """Raw invoice lines to the 18-column clean table (money as exact decimals)."""
    return run_cleaning(raw, approximate=approximate).clean


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Raw invoice lines to the 18-column clean table as published (money as doubles)."""
    return as_reported(clean_lines(raw))


# ---------------------------------------------------------------------------
# Audit and quarantine

AUDIT_STEPS = [
    "missing_values",
    "duplicates",
    "cancellations",
    "nonpositive",
    "outliers_quantity",
    "outliers_unitprice",
    "outliers_totalamount",
    "final",
]


def cleaning_audit(raw: DataFrame, run: CleaningRun | None = None) -> DataFrame:
    """Rows removed by each cleaning step, in order, and the final clean row count."""
    run = run or run_cleaning(raw)
    spark = raw.sparkSession
    raw_counts = run.raw.agg(
        F.count("*").alias("raw"),
        F.count_if(_complete()).alias("complete"),
    ).first()
    complete = raw_counts["complete"]
    dc = run.staged.agg(
        F.count("*").alias("dedup"),
        F.count_if(F.col("_stage") != STAGE_CANCELLED).alias("kept_cancel"),
        F.count_if(F.col("_stage") == STAGE_KEPT).alias("kept_positive"),
    ).first()
    after = [raw_counts["raw"], complete, dc["dedup"], dc["kept_cancel"], dc["kept_positive"]]
    # Each outlier pass's input size is known from its quantiles; the last
    # pass's output is counted once.
    pass_inputs = [f.rows_in for f in run.fences]
    final = apply_fences(run.prepared, run.fences).count()
    after += pass_inputs[1:] + [final]
    rows = []
    for k, step in enumerate(AUDIT_STEPS[:-1]):
        rows.append((k + 1, step, after[k] - after[k + 1], after[k + 1]))
    rows.append((len(AUDIT_STEPS), "final", 0, final))
    return spark.createDataFrame(
        rows, "step_order int, step string, rows_removed bigint, rows_after bigint"
    )


def cleaning_rejects(raw: DataFrame, run: CleaningRun | None = None) -> DataFrame:
    """Every raw line the cleaning removes, with the first step that removed it.

    Rows keep their raw stored values.  Of k identical complete rows, k - 1 are
    tagged as duplicates; the cleaning has counted them.
    """
    run = run or run_cleaning(raw)
    stored = [
        F.col(f"_raw_{c}" if c in REWRITTEN else c).cast(run.raw.schema[c].dataType).alias(c) for c in RAW_COLUMNS
    ]
    missing = run.raw.where(~_complete()).select(*RAW_COLUMNS, F.lit("missing_values").alias("reason"))
    duplicates = (
        run.staged.where("_copies > 1")
        .withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_copies"))))
        .select(*stored, F.lit("duplicates").alias("reason"))
    )
    reason = F.when(F.col("_stage") == STAGE_CANCELLED, "cancellations")
    reason = reason.when(F.col("_stage") == STAGE_NONPOSITIVE, "nonpositive")
    names = {"Quantity": "outliers_quantity", "UnitPrice": "outliers_unitprice", "TotalAmount": "outliers_totalamount"}
    for fence in run.fences:
        reason = reason.when(~fence.keep(), names[fence.column])
    later = run.staged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*stored, "reason")
    return missing.unionByName(duplicates).unionByName(later)
