"""Text rules: customer ids, cancellations, countries and product categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Product categories: the first rule whose keyword occurs anywhere in the
# upper-cased description wins; lines matching no rule are "Others".
CATEGORY_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("Gifts", ("GIFT",)),
    ("Sets", ("SET", "PACK")),
    ("Bags", ("BAG", "HANDBAG")),
    ("Seasonal", ("CHRISTMAS", "XMAS")),
]
DEFAULT_CATEGORY = "Others"

# Short weekday names, Monday first (DayOfWeek 0..6).
DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# A customer id written as a decimal number with a whole value, e.g. "2004711.0".
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"
# The Unicode White_Space characters (tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space, ideographic space), trimmed from both ends.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_customer_id(c: Column) -> Column:
    """Whole decimal numbers become plain integer digits; other text is kept."""
    as_int = c.try_cast(T.DecimalType(38, 0)).cast("string")
    return F.when(c.rlike(_WHOLE_NUMBER), F.coalesce(as_int, c)).otherwise(c)


def is_cancellation(invoice_no: Column) -> Column:
    """Cancelled invoices start with a capital C (case-sensitive)."""
    return invoice_no.startswith("C")


def normalize_country_text(c: Column) -> Column:
    """Strip Unicode white space at both ends, then apply full Unicode upper-casing."""
    return F.upper(F.btrim(c, F.lit(UNICODE_WHITE_SPACE)))


def category_of(
    description: Column,
    rules: Sequence[tuple[str, Sequence[str]]] = CATEGORY_RULES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """First-match keyword category of a description (substring test, any case)."""
    text = F.upper(description)
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            hit = text.contains(w.upper())
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
