"""Snapshot rescoring, imputation and scaling against numpy versions, on the odd and sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tillroll.plans import from_tables

METRICS = ["Recency", "Frequency", "Monetary"]


def _finite(s: pd.Series) -> pd.Series:
    return s.where(np.isfinite(s.astype(float)))


def _bins(x: pd.Series) -> pd.Series:
    v = x.dropna().to_numpy(dtype=float)
    lo, hi = v.min(), v.max()
    q = np.quantile(v, [0.25, 0.5, 0.75])
    edges = [lo, *q, hi]
    if len(set(edges)) == 5:
        e = q
    elif lo == hi:
        return x.where(x.isna(), 2.0)
    else:
        w = (hi - lo) / 4
        e = [lo + w, lo + 2 * w, lo + 3 * w]
    return x.where(x.isna(), 1 + (x > e[0]).astype(int) + (x > e[1]).astype(int) + (x > e[2]).astype(int))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quartile_score_matches_numpy(spark, folder_name, request):
    folder = request.getfixturevalue("odd" if folder_name == "odd" else "sf001")
    snap = spark.read.parquet(f"{folder}/rfm_snapshot.parquet").toPandas().set_index("CustomerID")
    got = from_tables.quartile_score(spark, folder).toPandas().set_index("CustomerID").sort_index()
    r = _bins(_finite(snap["Recency"]))
    f = 5 - _bins(_finite(snap["Frequency"]))
    m = 5 - _bins(_finite(snap["Monetary"]))
    want = pd.DataFrame({"R_score": r, "F_score": f, "M_score": m}).sort_index()
    for c in ["R_score", "F_score", "M_score"]:
        a = got[c].astype("float")
        b = want[c].astype("float")
        assert ((a == b) | (a.isna() & b.isna())).all(), c
    code = got["R_score"] * 100 + got["F_score"] * 10 + got["M_score"]
    assert ((got["RFM_Score"] == code) | got["RFM_Score"].isna()).all()


def test_impute_and_scale_match_numpy(spark, odd):
    snap = spark.read.parquet(f"{odd}/rfm_snapshot.parquet").toPandas().set_index("CustomerID")
    imputed = from_tables.impute_median(spark, odd).toPandas().set_index("CustomerID").sort_index()
    scaled = from_tables.robust_scale(spark, odd).toPandas().set_index("CustomerID").sort_index()
    for m in METRICS:
        x = _finite(snap[m])
        med = np.median(x.dropna())
        want = x.fillna(med).sort_index()
        assert np.allclose(imputed[m].to_numpy(), want.to_numpy())
        q1, q2, q3 = np.quantile(want.to_numpy(), [0.25, 0.5, 0.75])
        scale = (q3 - q1) or 1.0
        assert np.allclose(scaled[f"{m}_scaled"].to_numpy(), ((want - q2) / scale).to_numpy())
