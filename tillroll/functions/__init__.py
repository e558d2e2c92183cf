"""Column expressions used by the operators; all are built-in Spark SQL functions."""

from tillroll.functions.calendar import calendar_columns, parse_invoice_time
from tillroll.functions.numeric import (
    exact_quotient,
    fixed_decimal_text,
    round_half_away,
    whole_number_text,
)
from tillroll.functions.text import (
    CATEGORY_RULES,
    DAY_NAMES,
    category_of,
    is_cancellation,
    normalize_country_text,
    normalize_customer_id,
)

__all__ = [
    "CATEGORY_RULES",
    "DAY_NAMES",
    "calendar_columns",
    "category_of",
    "exact_quotient",
    "fixed_decimal_text",
    "is_cancellation",
    "normalize_country_text",
    "normalize_customer_id",
    "parse_invoice_time",
    "round_half_away",
    "whole_number_text",
]
