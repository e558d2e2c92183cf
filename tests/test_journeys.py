"""Cluster interpretation, code history, cohorts and matched cancellations by their laws and by brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from tillroll.plans import from_tables as q
from tillroll.sources import tables


def test_interpretation_covers_every_cluster_and_customer(spark, sf0001):
    rows = q.cluster_interpretation(spark, sf0001).collect()
    assert sorted(r["Cluster"] for r in rows) == list(range(5))
    assert sum(r["size"] for r in rows) == tables.rfm_snapshot(spark, sf0001).count()


def test_cohorts_add_up(spark, sf0001):
    rows = q.cohort_retention(spark, sf0001).collect()
    total = q.sales_summary(spark, sf0001).first()
    starts = [r for r in rows if r["months_later"] == 0]
    assert all(r["retention"] == 1 for r in starts)
    assert sum(r["cohort_size"] for r in starts) == total["total_customers"]
    assert abs(sum(r["sales"] for r in rows) - total["total_sales"]) < 1e-6 * total["total_sales"]


def test_backtest_counts_buyers_of_the_month_after(spark, sf0001):
    clean = q.clean_transactions(spark, sf0001).checkpoint()
    months = defaultdict(float)
    for r in clean.collect():
        months[r["CustomerID"], r["InvoiceDate"].year, r["InvoiceDate"].month] += r["TotalAmount"]
    expected = defaultdict(lambda: [0, 0, 0.0])
    for r in q.rfm_monthly_history(spark, sf0001).collect():
        own = expected[r["as_of"], r["RFM_Score"]]
        spent = months.get((r["CustomerID"], r["as_of"].year, r["as_of"].month))
        own[0], own[1], own[2] = own[0] + 1, own[1] + (spent is not None), own[2] + (spent or 0)
    found = {(r["as_of"], r["RFM_Score"]): r for r in q.segment_backtest(spark, sf0001).collect()}
    expected = {k: v for k, v in expected.items() if k[0] < dt.datetime(2024, 1, 1)}
    assert {k: (r["customers"], r["buyers"]) for k, r in found.items()} == {k: tuple(v[:2]) for k, v in expected.items()}
    assert all(abs(found[k]["sales"] - v[2]) < 1e-6 for k, v in expected.items())
    for as_of in {k[0] for k in found}:
        rows = [r for k, r in found.items() if k[0] == as_of]
        usual = sum(r["buyers"] for r in rows) / sum(r["customers"] for r in rows)
        assert all(r["lift"] is None if not usual else abs(r["lift"] * usual - r["buying_rate"]) < 1e-9 for r in rows)


def test_cancellations_name_the_latest_earlier_sale(spark, sf0001):
    def time(r):
        return dt.datetime.strptime(r["InvoiceDate"], "%m/%d/%Y %H:%M")

    lines = q.normalize_ids(spark, sf0001).collect()
    sales = defaultdict(lambda: defaultdict(int))
    for r in lines:
        if not r["InvoiceNo"].startswith("C") and r["Quantity"] > 0 and r["UnitPrice"] > 0:
            sales[r["CustomerID"], r["StockCode"]][time(r), r["InvoiceNo"]] += r["Quantity"]
    expected = []
    for r in lines:
        if r["InvoiceNo"].startswith("C"):
            own = sales[r["CustomerID"], r["StockCode"]]
            best = max((k for k in own if k[0] <= time(r)), default=(None, None))
            expected.append((r["InvoiceNo"], r["StockCode"], r["Quantity"], best[1], best[0], own.get(best)))
    columns = ("InvoiceNo", "StockCode", "Quantity", "sale_invoice", "sold_at", "sold_quantity")
    found = [tuple(r[c] for c in columns) for r in q.match_cancellations(spark, sf0001).collect()]
    assert found and sorted(found, key=str) == sorted(expected, key=str)
