"""Edge cases of the cleaning, scoring, dashboard and segment rules on small built rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import category_of, normalize_country_text, normalize_customer_id
from tillroll.operators import cleaning, clustering, dashboard, quantiles, rfm, segments
from tillroll.schemas import RAW_SCHEMA


def _lines(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _line(inv="1", code="10", desc="MUG", qty=1, date="1/3/2022 10:00", price=1.0, cust="1", country="France"):
    return (inv, code, desc, qty, date, price, cust, country)


def test_customer_ids_become_plain_integers(spark):
    df = spark.createDataFrame([("2004711.0",), ("2004711",), ("007",), ("+5",), ("abc",), ("12.5",)], "c string")
    got = [r[0] for r in df.select(normalize_customer_id(F.col("c"))).collect()]
    assert got == ["2004711", "2004711", "7", "5", "abc", "12.5"]


def test_only_capital_c_cancels(spark):
    df = _lines(spark, [_line(inv="C100"), _line(inv="c100"), _line(inv="100"), _line(inv=" C1")])
    kept = sorted(r[0] for r in cleaning.drop_cancellations(df).collect())
    assert kept == [" C1", "100", "c100"]


def test_country_is_trimmed_and_upper_cased(spark):
    df = spark.createDataFrame([(" united kingdom\t",), ("United Kingdom ",), ("Curaçao",), ("Saudi  Arabia ",)], "c string")
    got = [r[0] for r in df.select(normalize_country_text(F.col("c"))).collect()]
    assert got == ["UNITED KINGDOM", "UNITED KINGDOM", "CURAÇAO", "SAUDI  ARABIA"]


def test_category_first_keyword_wins(spark):
    texts = ["christmas gift bag", "backpack", "cassette", "xmas bag", "xmas tree", "mug", "SUNSET", "baguette", "NOËL"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(category_of(F.col("d"))).collect()]
    assert got == ["Gifts", "Sets", "Sets", "Bags", "Seasonal", "Others", "Sets", "Bags", "Others"]


def test_calendar_weekday_and_weekend(spark):
    df = _lines(spark, [_line(date="12/6/2010 8:26"), _line(date="12/05/2010 23:59")])
    out = cleaning.calendar_features(cleaning.parse_invoice_date(df)).orderBy("Day").collect()
    assert [(r.DayOfWeek, r.Weekend) for r in out] == [(6, 1), (0, 0)]


def test_unparseable_date_fails(spark):
    df = _lines(spark, [_line(date="2010-12-06 08:26")])
    with pytest.raises(Exception):
        cleaning.parse_invoice_date(df).collect()


def _filtered_quantities(spark, values):
    rows = [_line(inv=str(i), qty=q, price=1.0) for i, q in enumerate(values)]
    prepared = cleaning.line_amount(cleaning.exact_price(_lines(spark, rows)))
    fences = cleaning.outlier_fences(prepared, ["Quantity"])
    return sorted(r.Quantity for r in cleaning.apply_fences(prepared, fences).collect())


def test_fences_are_inclusive(spark):
    assert _filtered_quantities(spark, [1, 2, 3, 4, 7]) == [1, 2, 3, 4, 7]


def test_zero_iqr_keeps_only_the_quartile(spark):
    assert _filtered_quantities(spark, [5, 5, 5, 5, 6]) == [5, 5, 5, 5]


def test_outlier_passes_run_one_after_another(spark):
    pairs = [(1, 1), (1, 2), (1, 3), (1, 4), (1, 8), (50, 9)]
    rows = [_line(inv=str(i), qty=q, price=float(p)) for i, (q, p) in enumerate(pairs)]
    prepared = cleaning.line_amount(cleaning.exact_price(_lines(spark, rows)))
    fences = cleaning.outlier_fences(prepared, ["Quantity", "UnitPrice"])
    assert cleaning.apply_fences(prepared, fences).count() == 4


@pytest.mark.parametrize("max_distinct", [100_000, 0])
def test_exact_quantiles_match_brute_force(spark, max_distinct):
    rng = random.Random(3)
    values = [rng.choice([rng.randint(0, 50), rng.randint(0, 10_000)]) for _ in range(2001)] + [7] * 300
    df = spark.createDataFrame([(v, Decimal(v) / 100) for v in values], "x bigint, d decimal(18,4)")
    got = quantiles.exact_quantiles(df, ["x", "d"], ("0.25", "0.5", "0.75"), max_distinct=max_distinct)
    s = sorted(values)
    for p, q in zip((0.25, 0.5, 0.75), got["x"].quantiles):
        pos = (len(s) - 1) * p
        i = math.floor(pos)
        f = pos - i
        want = s[i] + f * (s[min(i + 1, len(s) - 1)] - s[i])
        assert float(q) == pytest.approx(want, abs=1e-9)
    assert [float(q) * 100 for q in got["d"].quantiles] == pytest.approx([float(q) for q in got["x"].quantiles])


def _scores(spark, values):
    df = spark.createDataFrame([(i, v, v, v) for i, v in enumerate(values)], "id int, Recency long, Frequency long, Monetary long")
    return [(r.R_score, r.F_score) for r in rfm.score_metrics(df).orderBy("id").collect()]


def test_quartile_scores_with_distinct_edges(spark):
    assert _scores(spark, [1, 2, 3, 4, 5]) == [(1, 4), (1, 4), (2, 3), (3, 2), (4, 1)]


def test_equal_width_scores_when_edges_repeat(spark):
    got = [f for _, f in _scores(spark, [1, 1, 1, 1, 2, 3, 5, 9])]
    assert got == [4, 4, 4, 4, 4, 4, 3, 1]


def test_constant_column_sits_in_bin_two(spark):
    assert _scores(spark, [7, 7, 7]) == [(2, 3)] * 3


def test_whole_days_and_recency_round_down(spark):
    rows = [
        _line(inv="1", date="1/1/2011 23:00", cust="a"),
        _line(inv="2", date="1/2/2011 1:00", cust="a"),
        _line(inv="3", date="1/1/2024 2:00", cust="b"),
    ]
    clean = cleaning.calendar_features(cleaning.parse_invoice_date(_lines(spark, rows)))
    clean = cleaning.line_amount(cleaning.exact_price(clean)).withColumn("Country", F.lit("FRANCE"))
    from tillroll.operators.customers import purchase_span

    span = {r.CustomerID: r.Customer_Lifetime_Days for r in purchase_span(clean).collect()}
    assert span["a"] == 0
    rec = {r.CustomerID: r.Recency for r in rfm.recency(clean, dt.datetime(2024, 1, 1)).collect()}
    assert rec["b"] == -1


def test_order_value_keeps_its_historical_meaning(spark):
    rows = [
        _line(inv="A", qty=1, price=10.0),
        _line(inv="A", code="11", qty=1, price=30.0),
        _line(inv="B", code="12", qty=1, price=60.0),
    ]
    clean = cleaning.line_amount(cleaning.exact_price(cleaning.parse_invoice_date(_lines(spark, rows))))
    row = dashboard.sales_summary(clean).first()
    assert row.average_order_value == 40.0 and row.mean_invoice_total == 50.0


def test_monthly_visits_and_distinct_customers(spark):
    rows = [_line(inv="A", date="3/1/2022 10:00"), _line(inv="B", date="3/9/2022 10:00")]
    clean = cleaning.line_amount(cleaning.exact_price(cleaning.parse_invoice_date(_lines(spark, rows))))
    clean = cleaning.calendar_features(clean)
    row = dashboard.sales_by_month(clean).first()
    assert (row.Unique_Customers, row.Distinct_Customers) == (2, 1)


def test_imputation_uses_the_median_of_finite_values(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("b", 3.0), ("c", None), ("d", float("inf"))], "CustomerID string, Recency double"
    ).withColumns({"Frequency": F.lit(1.0), "Monetary": F.lit(1.0)})
    got = {r.CustomerID: r.Recency for r in clustering.impute_median(df).collect()}
    assert got == {"a": 1.0, "b": 3.0, "c": 2.0, "d": 2.0}


def test_robust_scaling(spark):
    df = spark.createDataFrame([(str(v), float(v), 1.0, 1.0) for v in (1, 2, 3, 10)], "CustomerID string, Recency double, Frequency double, Monetary double")
    scaled = {r.CustomerID: r.Recency_scaled for r in clustering.robust_scale(df).collect()}
    assert scaled["1"] == pytest.approx(-0.5) and scaled["2"] == pytest.approx(-1 / 6)
    assert scaled["3"] == pytest.approx(1 / 6) and scaled["10"] == pytest.approx(2.5)


def test_elbow_choice_rules(spark):
    curve = spark.createDataFrame(
        [(k, float(v)) for k, v in enumerate([1000, 400, 200, 150, 120, 100, 90, 85, 82, 80], start=1)], "k int, inertia double"
    )
    got = {r.rule: r.k for r in clustering.elbow_choice(curve).collect()}
    assert got == {"min": 9, "max": 2}
    assert clustering.choose_k(dict(enumerate([1000, 400, 200, 150, 120, 100, 90, 85, 82, 80], start=1))) == 9


CENTRES = [(0, 20, 10, 1000), (1, 200, 1, 100), (2, 30, 2, 900), (3, 180, 10, 800), (4, 40, 2, 100), (5, 130, 5, 100)]


def test_cluster_types_and_personas(spark):
    df = spark.createDataFrame(
        [(1, c, float(r), float(f), float(m)) for c, r, f, m in CENTRES],
        "model_id bigint, Cluster bigint, Recency double, Frequency double, Monetary double",
    )
    types = {r.Cluster: r.Cluster_Type for r in segments.cluster_type(df).collect()}
    assert types == {
        0: "Best Customers", 1: "Lost Customers", 2: "Big Spenders",
        3: "Loyal Customers", 4: "New Customers", 5: "Average Customers",
    }
    z = segments.centre_zscores(df)
    zs = {r.Cluster: (round(r.z_recency, 2), round(r.z_frequency, 2), round(r.z_monetary, 2)) for r in z.collect()}
    assert zs[0] == (-1.0, 1.22, 1.13) and zs[5] == (0.37, 0.0, -0.9)
    personas = {r.Cluster: r.persona for r in segments.cluster_persona(z).collect()}
    assert personas == {
        0: "Best Customers", 1: "Lost Customers", 2: "Big Spenders",
        3: "Lost Valuable Customers", 4: "New/Low-Value Customers", 5: None,
    }
    loyal = spark.createDataFrame([(1, 0, -0.2, 0.2, 0.2)], "model_id int, Cluster int, z_recency double, z_frequency double, z_monetary double")
    assert segments.cluster_persona(loyal).first().persona == "Loyal Customers"
    traits = segments.cluster_traits(z).where("Cluster = 0").first()
    assert (traits.recency_trait, traits.frequency_trait, traits.monetary_trait) == (
        "Recent customers", "High frequency shoppers", "High spenders")


def test_bracketed_quantiles_narrow_when_brackets_are_wide(spark):
    rng = random.Random(11)
    values = [rng.randint(0, 10**9) for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    first = df.agg(F.percentile_approx("x", [0.2, 0.3], 100)).first()[0]
    s = sorted(values)
    n = len(s)
    pos = quantiles._positions(n, [quantiles._frac("0.25")])
    stats = quantiles._order_statistics(
        df, "x", n, pos, [(first[0], first[1])], s[0], s[-1], max_candidates=50, accuracy=100
    )
    i, i_hi, _ = pos[0]
    assert stats[0] == (s[i], s[i_hi])


def test_pair_histogram_fences_equal_pass_by_pass(spark, odd):
    raw = spark.read.parquet(f"{odd}/invoice_lines.parquet")
    prepared = cleaning.run_cleaning(raw).prepared
    fast = cleaning.outlier_fences(prepared)
    slow = cleaning.outlier_fences(prepared, max_pairs=0)
    assert [(f.column, f.lower, f.upper, f.rows_in) for f in fast] == [
        (f.column, f.lower, f.upper, f.rows_in) for f in slow
    ]


@pytest.mark.parametrize("max_histogram", [500_000, 50, 0])
def test_grouped_quantiles_match_per_group_brute_force(spark, max_histogram):
    rng = random.Random(5)
    days = [dt.datetime(2023, m, 1) for m in (1, 2, 3)]
    rows = [(days[i % 3], rng.randint(0, 10_000 if i % 2 else 30)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g timestamp_ntz, x bigint")
    got = quantiles.grouped_exact_quantiles(df, "g", ["x"], max_histogram=max_histogram)
    for day in days:
        s = sorted(x for g, x in rows if g == day)
        for p, q in zip((0.25, 0.5, 0.75), got[day]["x"].quantiles):
            pos = (len(s) - 1) * p
            i = math.floor(pos)
            want = s[i] + (pos - i) * (s[min(i + 1, len(s) - 1)] - s[i])
            assert float(q) == pytest.approx(want)


def test_dates_are_parsed_only_after_cancellations(spark):
    good = [_line(inv=str(i), qty=i + 1) for i in range(6)]
    # A made-up cancelled line with a malformed date: dropped before parsing.
    cancelled = _line(inv="C99", date="not a date")
    run = cleaning.run_cleaning(_lines(spark, good + [cancelled]))
    assert run.clean.count() > 0
    audit = {r.step: r.rows_removed for r in cleaning.cleaning_audit(_lines(spark, good + [cancelled]), run).collect()}
    assert audit["cancellations"] == 1
    # A malformed date on a kept (even non-positive) line fails the job.
    bad = _line(inv="7", qty=-1, date="not a date")
    with pytest.raises(Exception):
        cleaning.run_cleaning(_lines(spark, good + [bad])).clean.count()


def test_tasks_that_look_for_repeated_lines_grow_in_number_not_in_size(spark, monkeypatch):
    lines = _lines(spark, [_line(inv=str(i)) for i in range(100)] * 2)
    monkeypatch.setattr(cleaning, "TASK_LINES", 10)
    assert cleaning.spread_input(lines).rdd.getNumPartitions() == 20
    assert [r["_copies"] for r in cleaning.distinct_lines(lines).collect()] == [2] * 100
