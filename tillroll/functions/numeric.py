"""Rounding and number-to-text rules for reports and saved tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_away(c: Column, places: int, as_decimal: T.DecimalType | None = None) -> Column:
    """Round half away from zero, exactly, by rounding the decimal value.

    Doubles are first turned into the decimal they print as (shortest form), so
    2.675 rounds to 2.68 as a person would expect. The result is a double.
    """
    dec = c.cast(as_decimal or T.DecimalType(38, 10))
    return F.round(dec, places).cast("double")


def exact_quotient(amount: Column, count: Column) -> Column:
    """Money divided by a count, to fifteen decimal places (plain division keeps six)."""
    return amount.cast(T.DecimalType(24, 4)) / count.cast(T.DecimalType(10, 0))


def whole_number_text(c: Column) -> Column:
    """Plain integer digits ('-' for negatives, no separators); null becomes ''."""
    return F.coalesce(c.cast(T.DecimalType(38, 0)).cast("string"), F.lit(""))


def fixed_decimal_text(c: Column, places: int = 2) -> Column:
    """Round half away from zero and print exactly ``places`` decimals; null becomes ''."""
    dec = F.round(c.cast(T.DecimalType(38, 10)), places).cast(T.DecimalType(38, places))
    return F.coalesce(dec.cast("string"), F.lit(""))
