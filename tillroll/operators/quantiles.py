"""Exact and approximate quantiles of large columns, and quantile-edge binning.

Exact quantiles use linear interpolation between order statistics: over the n
ascending values x[0..n-1], Q(p) = x[i] + f * (x[i+1] - x[i]) with i + f = (n-1)p.

Spark's exact ``percentile`` aggregate merges a map of every distinct value in a
single task, which does not hold for columns with one value per customer at
scale.  ``exact_quantiles`` instead finds the order statistics it needs in two
distributed passes whose driver-side results are bounded:

0. a column with few distinct values (quantities, prices, day counts) is
   answered from its full value histogram, fetched with a bound on its size;
1. otherwise one aggregate computes count, min, max and, per quantile, a
   narrow value bracket from ``percentile_approx`` (rank error <= n / accuracy);
2. one aggregate counts the rows below each bracket and the rows of each
   distinct value inside it (map-side combined, and fetched with a bound; a
   bracket that still holds too many values is narrowed again with
   ``percentile_approx`` over its own rows).

The counts prove that the wanted order statistics lie inside the brackets; if
they ever do not, the brackets are widened and the second pass repeats.
Interpolation happens on the driver in exact decimal arithmetic for integer
and decimal columns, so values that sit exactly on a fence or bin edge are
classified exactly.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 10_000
_CTX = decimal.Context(prec=60)

QUARTILES = ("0.25", "0.5", "0.75")


@dataclass(frozen=True)
class ColumnQuantiles:
    """Count, extremes and the requested quantiles of one column (nulls ignored)."""

    n: int
    min: Any
    max: Any
    quantiles: tuple[Any, ...]


def _frac(p: str | float | Fraction) -> Fraction:
    return Fraction(str(p)) if not isinstance(p, Fraction) else p


def _to_decimal(fr: Fraction) -> Decimal:
    return _CTX.divide(Decimal(fr.numerator), Decimal(fr.denominator))


def _interpolate(a: Any, b: Any, f: Fraction) -> Any:
    if f == 0:
        return Decimal(a) if isinstance(a, int) else a
    if isinstance(a, float) or isinstance(b, float):
        return a + float(f) * (b - a)
    da, db = Decimal(a), Decimal(b)
    return _CTX.add(da, _CTX.multiply(_to_decimal(f), _CTX.subtract(db, da)))


def _positions(n: int, probs: Sequence[Fraction]) -> list[tuple[int, int, Fraction]]:
    out = []
    for p in probs:
        pos = (n - 1) * p
        i = math.floor(pos)
        f = pos - i
        out.append((i, i + 1 if f > 0 else i, f))
    return out


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[str | float] = QUARTILES,
    *,
    accuracy: int = DEFAULT_ACCURACY,
    max_distinct: int = 100_000,
) -> dict[str, ColumnQuantiles]:
    """Exact linearly interpolated quantiles of each column of ``df``.

    A column with at most ``max_distinct`` distinct values is answered from its
    full value histogram in one pass; others take the bracketed two-pass route.
    Columns must be numeric and finite (callers map NaN and infinities to null).
    Integer and decimal columns give ``Decimal`` quantiles, doubles give floats.
    """
    fracs = [_frac(p) for p in probs]
    result: dict[str, ColumnQuantiles] = {}
    pending = []
    hists = _small_histograms(df, columns, max_distinct)
    for c in columns:
        hist = hists.get(c)
        if hist is None:
            pending.append(c)
        else:
            result[c] = _from_histogram(hist, fracs)
    if not pending:
        return result
    columns = pending
    margin = Fraction(2, accuracy)
    bracket_ps: list[float] = []
    for p in fracs:
        bracket_ps += [float(max(Fraction(0), p - margin)), float(min(Fraction(1), p + margin))]

    aggs: list[Column] = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"n__{c}"),
            F.min(c).alias(f"min__{c}"),
            F.max(c).alias(f"max__{c}"),
            F.percentile_approx(c, bracket_ps, accuracy).alias(f"br__{c}"),
        ]
    first = df.agg(*aggs).first()

    for c in columns:
        n = first[f"n__{c}"]
        if n == 0:
            result[c] = ColumnQuantiles(0, None, None, tuple(None for _ in fracs))
            continue
        brackets = first[f"br__{c}"]
        pos = _positions(n, fracs)
        lo_hi = [(brackets[2 * k], brackets[2 * k + 1]) for k in range(len(fracs))]
        stats = _order_statistics(
            df, c, n, pos, lo_hi, first[f"min__{c}"], first[f"max__{c}"], accuracy=accuracy
        )
        qs = tuple(_interpolate(stats[k][0], stats[k][1], pos[k][2]) for k in range(len(fracs)))
        result[c] = ColumnQuantiles(n, first[f"min__{c}"], first[f"max__{c}"], qs)
    return result


def _small_histogram(df: DataFrame, c: str, max_distinct: int) -> list[tuple[Any, int]] | None:
    """(value, count) pairs sorted by value, or None when there are too many values.

    The fetch stops after ``max_distinct + 1`` groups, so the driver never
    receives more than that; the caller then uses the bracketed method.
    """
    rows = (
        df.where(F.col(c).isNotNull())
        .groupBy(F.col(c).alias("v"))
        .count()
        .limit(max_distinct + 1)
        .collect()
    )
    if len(rows) > max_distinct:
        return None
    return sorted(((r["v"], r["count"]) for r in rows), key=lambda vc: vc[0])


def _exact_type(t: T.DataType) -> T.DecimalType | None:
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.DecimalType(20, 0)
    if isinstance(t, T.DecimalType):
        return t
    return None


def _small_histograms(
    df: DataFrame, columns: Sequence[str], max_distinct: int
) -> dict[str, list[tuple[Any, int]] | None]:
    """Histograms of several integer/decimal columns in one pass (others one by one).

    Values are stacked as (column, exact decimal value) pairs and counted
    together; the fetch is bounded by ``max_distinct`` per column.
    """
    types = {c: _exact_type(df.schema[c].dataType) for c in columns}
    exact = [c for c in columns if types[c] is not None]
    out: dict[str, list[tuple[Any, int]] | None] = {}
    if len(exact) > 1:
        scale = max(types[c].scale for c in exact)
        digits = max(types[c].precision - types[c].scale for c in exact)
        common = T.DecimalType(min(38, digits + scale), scale)
        entries = [
            F.when(F.col(c).isNotNull(), F.struct(F.lit(i).alias("k"), F.col(c).cast(common).alias("v")))
            for i, c in enumerate(exact)
        ]
        limit = max_distinct * len(exact)
        rows = (
            df.select(F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e").isNotNull())
            .groupBy(F.col("e.k").alias("k"), F.col("e.v").alias("v"))
            .count()
            .limit(limit + 1)
            .collect()
        )
        if len(rows) <= limit:
            per: dict[int, list] = {i: [] for i in range(len(exact))}
            for r in rows:
                per[r["k"]].append((r["v"], r["count"]))
            for i, c in enumerate(exact):
                vals = sorted(per[i], key=lambda vc: vc[0])
                out[c] = vals if len(vals) <= max_distinct else None
            remaining = [c for c in columns if c not in out]
        else:
            remaining = list(columns)
    else:
        remaining = list(columns)
    for c in remaining:
        out[c] = _small_histogram(df, c, max_distinct)
    return out


def _from_histogram(hist: list[tuple[Any, int]], fracs: Sequence[Fraction]) -> ColumnQuantiles:
    n = sum(cnt for _, cnt in hist)
    if n == 0:
        return ColumnQuantiles(0, None, None, tuple(None for _ in fracs))
    qs = []
    for i, i_hi, f in _positions(n, fracs):
        found = []
        for target in (i, i_hi):
            cum = 0
            for v, cnt in hist:
                cum += cnt
                if cum > target:
                    found.append(v)
                    break
        qs.append(_interpolate(found[0], found[1], f))
    return ColumnQuantiles(n, hist[0][0], hist[-1][0], tuple(qs))


def _order_statistics(df, c, n, pos, lo_hi, vmin, vmax, attempt: int = 0, *, max_candidates: int = 100_000,
                      accuracy: int = DEFAULT_ACCURACY):
    """x[i] and x[i_hi] for every target, from a bracketed value histogram.

    The histogram fetch is bounded by ``max_candidates`` values per target.  If
    a bracket holds more distinct values than that (a near-unique column over
    very many rows), the brackets are narrowed with ``percentile_approx`` over
    the rows inside them and the pass repeats, so each round shrinks the
    candidate set by about the approximation's accuracy factor.
    """
    col = F.col(c)
    entries = []
    for t, (lo, hi) in enumerate(lo_hi):
        entries.append(
            F.when(col < F.lit(lo), F.struct(F.lit(t).alias("t"), F.lit(None).cast(df.schema[c].dataType).alias("v")))
            .when(col <= F.lit(hi), F.struct(F.lit(t).alias("t"), col.alias("v")))
        )
    limit = max_candidates * len(lo_hi) + len(lo_hi)
    hist = (
        df.select(F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e").isNotNull())
        .groupBy(F.col("e.t").alias("t"), F.col("e.v").alias("v"))
        .count()
        .limit(limit + 1)
        .collect()
    )
    if len(hist) > limit:
        return _order_statistics(
            df, c, n, pos, _narrow(df, c, pos, lo_hi, accuracy), vmin, vmax, attempt,
            max_candidates=max_candidates, accuracy=accuracy,
        )
    below = {t: 0 for t in range(len(lo_hi))}
    values: dict[int, list[tuple[Any, int]]] = {t: [] for t in range(len(lo_hi))}
    for row in hist:
        if row["v"] is None:
            below[row["t"]] += row["count"]
        else:
            values[row["t"]].append((row["v"], row["count"]))

    out = []
    retry = []
    for t, (i, i_hi, _f) in enumerate(pos):
        vals = sorted(values[t], key=lambda vc: vc[0])
        inside = sum(cnt for _, cnt in vals)
        if below[t] > i or below[t] + inside < i_hi + 1:
            retry.append(t)
            out.append(None)
            continue
        found = []
        for target in (i, i_hi):
            cum = below[t]
            for v, cnt in vals:
                cum += cnt
                if cum > target:
                    found.append(v)
                    break
        out.append((found[0], found[1]))
    if retry:
        if attempt >= 3:
            raise RuntimeError(f"could not bracket the quantiles of {c}")
        # Widen to the whole range for the targets the approximation missed.
        wide = [(vmin, vmax) if t in retry else lo_hi[t] for t in range(len(lo_hi))]
        return _order_statistics(df, c, n, pos, wide, vmin, vmax, attempt + 1,
                                 max_candidates=max_candidates, accuracy=accuracy)
    return out


def _narrow(df, c, pos, lo_hi, accuracy):
    """Tighter brackets: approximate quantiles of the rows inside each bracket."""
    col = F.col(c)
    counts = df.agg(
        *[F.count_if(col < F.lit(lo)).alias(f"b{t}") for t, (lo, _) in enumerate(lo_hi)],
        *[F.count_if((col >= F.lit(lo)) & (col <= F.lit(hi))).alias(f"m{t}") for t, (lo, hi) in enumerate(lo_hi)],
    ).first()
    aggs = []
    margin = 2.0 / accuracy
    for t, ((lo, hi), (i, i_hi, _f)) in enumerate(zip(lo_hi, pos)):
        m = max(counts[f"m{t}"], 1)
        q_lo = min(max((i - counts[f"b{t}"]) / m - margin, 0.0), 1.0)
        q_hi = min(max((i_hi + 1 - counts[f"b{t}"]) / m + margin, 0.0), 1.0)
        inside = F.when((col >= F.lit(lo)) & (col <= F.lit(hi)), col)
        aggs.append(F.percentile_approx(inside, [q_lo, q_hi], accuracy).alias(f"q{t}"))
    row = df.agg(*aggs).first()
    return [(row[f"q{t}"][0], row[f"q{t}"][1]) for t in range(len(lo_hi))]


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[str | float] = QUARTILES,
    *,
    accuracy: int = 10_000,
) -> dict[str, ColumnQuantiles]:
    """One-pass quantiles whose ranks are within n / accuracy of the exact ones.

    Each returned quantile is an actual value of the column; min and max are exact.
    """
    ps = [float(_frac(p)) for p in probs]
    aggs: list[Column] = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"n__{c}"),
            F.min(c).alias(f"min__{c}"),
            F.max(c).alias(f"max__{c}"),
            F.percentile_approx(c, ps, accuracy).alias(f"q__{c}"),
        ]
    first = df.agg(*aggs).first()
    out = {}
    for c in columns:
        qs = first[f"q__{c}"] or [None] * len(ps)
        out[c] = ColumnQuantiles(first[f"n__{c}"], first[f"min__{c}"], first[f"max__{c}"], tuple(qs))
    return out


# ---------------------------------------------------------------------------
# Quantile-edge binning (RFM scores)


def _num(v: Any) -> Any:
    if isinstance(v, float):
        return v
    return Decimal(v) if v is not None else None


def score_edges(q: ColumnQuantiles) -> tuple[Any, Any, Any] | None:
    """Inner bin edges: the quartiles, or equal widths when any two edges coincide.

    Returns None for an empty or constant column (every value scores bin 2).
    """
    if q.n == 0:
        return None
    lo, hi = _num(q.min), _num(q.max)
    edges = [lo, *(_num(v) for v in q.quantiles), hi]
    if len(set(edges)) == len(edges):
        return tuple(edges[1:4])
    if lo == hi:
        return None
    if isinstance(lo, float):
        width = (hi - lo) / 4
        return tuple(lo + k * width for k in (1, 2, 3))
    width = _CTX.divide(_CTX.subtract(hi, lo), Decimal(4))
    return tuple(_CTX.add(lo, _CTX.multiply(Decimal(k), width)) for k in (1, 2, 3))


def _lit(v: Any) -> Column:
    if isinstance(v, Decimal):
        v = v.normalize() if v == v.to_integral_value() else v
        text = format(v, "f")
        scale = len(text.split(".")[1]) if "." in text else 0
        precision = max(len(text.replace("-", "").replace(".", "")), scale + 1)
        if precision > 38:
            return F.lit(float(v))
        return F.lit(text).cast(T.DecimalType(precision, scale))
    return F.lit(v)


def bin_of(x: Column, edges: tuple[Any, Any, Any] | None) -> Column:
    """Right-closed bin 1..4 of ``x`` against three inner edges; null stays null."""
    if edges is None:
        return F.when(x.isNotNull(), F.lit(2))
    e1, e2, e3 = (_lit(e) for e in edges)
    return (
        F.lit(1) + (x > e1).cast("int") + (x > e2).cast("int") + (x > e3).cast("int")
    )


def decimal_literal(v: Decimal | int | float) -> Column:
    """An exact literal for a quantile or fence value."""
    return _lit(Decimal(v) if isinstance(v, int) else v)


def _group_lit(value: Any, dtype: T.DataType) -> Column:
    """A literal of the group column's own type (zone-less times stay zone-less)."""
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        return F.lit(str(value)).cast(dtype)
    return F.lit(value).cast(dtype)


def grouped_exact_quantiles(
    df: DataFrame,
    group: str,
    columns: Sequence[str],
    probs: Sequence[str | float] = QUARTILES,
    *,
    accuracy: int = DEFAULT_ACCURACY,
    max_groups: int = 10_000,
    max_histogram: int = 500_000,
) -> dict[Any, dict[str, ColumnQuantiles]]:
    """``exact_quantiles`` for each value of ``group`` (a key with few values).

    The per-group brackets form a table of groups x quantiles rows that is
    broadcast (its size is checked against ``max_groups``) to the second pass.
    """
    fracs = [_frac(p) for p in probs]
    # Fast path: columns whose (group, value) histogram is small are answered
    # from it directly (the fetch is bounded).
    out_fast: dict[Any, dict[str, ColumnQuantiles]] = {}
    slow = []
    for c in columns:
        rows = (
            df.where(F.col(c).isNotNull())
            .groupBy(F.col(group).alias("g"), F.col(c).alias("v"))
            .count()
            .limit(max_histogram + 1)
            .collect()
        )
        if len(rows) > max_histogram:
            slow.append(c)
            continue
        per: dict[Any, list] = {}
        for r in rows:
            per.setdefault(r["g"], []).append((r["v"], r["count"]))
        for g, vals in per.items():
            out_fast.setdefault(g, {})[c] = _from_histogram(sorted(vals, key=lambda vc: vc[0]), fracs)
    if not slow:
        groups = df.select(group).distinct().limit(max_groups + 1).collect()
        if len(groups) > max_groups:
            raise ValueError(f"more than max_groups={max_groups} groups")
        empty = ColumnQuantiles(0, None, None, tuple(None for _ in fracs))
        return {r[group]: {c: out_fast.get(r[group], {}).get(c, empty) for c in columns} for r in groups}
    columns = slow
    margin = Fraction(2, accuracy)
    bracket_ps: list[float] = []
    for p in fracs:
        bracket_ps += [float(max(Fraction(0), p - margin)), float(min(Fraction(1), p + margin))]
    aggs: list[Column] = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"n__{c}"),
            F.min(c).alias(f"min__{c}"),
            F.max(c).alias(f"max__{c}"),
            F.percentile_approx(c, bracket_ps, accuracy).alias(f"br__{c}"),
        ]
    firsts = df.groupBy(group).agg(*aggs).limit(max_groups + 1).collect()
    if len(firsts) > max_groups:
        raise ValueError(f"more than max_groups={max_groups} groups")
    spark = df.sparkSession
    out: dict[Any, dict[str, ColumnQuantiles]] = {r[group]: dict(out_fast.get(r[group], {})) for r in firsts}
    for c in columns:
        ctype = df.schema[c].dataType
        rows, plans = [], {}
        for r in firsts:
            n = r[f"n__{c}"]
            if n == 0:
                continue
            pos = _positions(n, fracs)
            plans[r[group]] = pos
            br = r[f"br__{c}"]
            for t in range(len(fracs)):
                rows.append((r[group], t, br[2 * t], br[2 * t + 1]))
        hist: dict[tuple[Any, int], tuple[int, list]] = {}
        if rows:
            gtype = df.schema[group].dataType
            schema = T.StructType(
                [T.StructField("_g", gtype), T.StructField("_t", T.IntegerType()),
                 T.StructField("_lo", ctype), T.StructField("_hi", ctype)]
            )
            brackets = spark.createDataFrame(rows, schema)
            x = F.col(c)
            counted = (
                df.select(F.col(group).alias("_g"), x.alias("_x"))
                .where(F.col("_x").isNotNull())
                .join(F.broadcast(brackets), "_g")
                .where(F.col("_x") <= F.col("_hi"))
                .groupBy("_g", "_t", F.when(F.col("_x") >= F.col("_lo"), F.col("_x")).alias("_v"))
                .count()
                .limit(max_histogram + 1)
                .collect()
            )
            if len(counted) > max_histogram:
                # Brackets too wide to fetch: answer each group on its own, which
                # narrows its brackets as needed.
                for r in firsts:
                    sub = df.where(F.col(group) == _group_lit(r[group], df.schema[group].dataType))
                    out[r[group]][c] = exact_quantiles(sub, [c], probs, accuracy=accuracy)[c]
                continue
            for row in counted:
                key = (row["_g"], row["_t"])
                below, vals = hist.get(key, (0, []))
                if row["_v"] is None:
                    below += row["count"]
                else:
                    vals.append((row["_v"], row["count"]))
                hist[key] = (below, vals)
        for r in firsts:
            g, n = r[group], r[f"n__{c}"]
            if n == 0:
                out[g][c] = ColumnQuantiles(0, None, None, tuple(None for _ in fracs))
                continue
            qs = []
            for t, (i, i_hi, f) in enumerate(plans[g]):
                below, vals = hist.get((g, t), (0, []))
                vals = sorted(vals, key=lambda vc: vc[0])
                inside = sum(cnt for _, cnt in vals)
                if below > i or below + inside < i_hi + 1:
                    # The approximation missed; fall back to this group alone.
                    sub = df.where(F.col(group) == _group_lit(g, df.schema[group].dataType))
                    qs = list(exact_quantiles(sub, [c], probs, accuracy=accuracy)[c].quantiles)
                    break
                found = []
                for target in (i, i_hi):
                    cum = below
                    for v, cnt in vals:
                        cum += cnt
                        if cum > target:
                            found.append(v)
                            break
                qs.append(_interpolate(found[0], found[1], f))
            out[g][c] = ColumnQuantiles(n, r[f"min__{c}"], r[f"max__{c}"], tuple(qs))
    return out
