"""Every deterministic query against its reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tillroll.operators.reference_sql import STATEMENTS
from tillroll.plans import from_tables

NAMES = sorted(STATEMENTS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(from_tables, name)(spark, sf001)
    assert_same_rows(df, sf001, STATEMENTS[name])


@pytest.mark.parametrize("name", ["clean_transactions", "cleaning_audit", "rfm_scores", "sales_by_month", "null_counts", "customer_profile"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(from_tables, name)(spark, odd)
    assert_same_rows(df, odd, STATEMENTS[name])
