"""Customer clustering on recency, frequency and monetary value.

Pipeline: ``impute_median`` (missing and infinite metrics to the column
median) -> ``robust_scale`` ((x - median) / IQR) -> k-means.

K-means is Lloyd's algorithm expressed as Spark jobs.  Each iteration is one
pass over the cached points: every task assigns its points to the nearest
centre of *every* run at once (vectorised with numpy inside ``mapInPandas``;
the centres, at most runs x k x 3 numbers, travel with the task) and emits
partial sums per (run, cluster), which a ``groupBy`` adds up.  So ten random
restarts - or the whole elbow sweep of k = 2..10 with ten restarts each - cost
one pass over the data per iteration, and the driver only ever sees
runs x k rows of sums.  Runs stop when their centres are exactly the means of
their members, which is the fixed point the labels are checked against.
Seeding is k-means++ over a bounded random sample of the points.
"""

from __future__ import annotations

import random
import sys
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quantiles import exact_quantiles
from tillroll.schemas import METRICS, require_columns

SCALED = [f"{m}_scaled" for m in METRICS]

# The Lloyd step runs in Python workers; ship this module's code with it so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _finite(c: Column) -> Column:
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def metric_medians(df: DataFrame, columns: Sequence[str] = METRICS) -> dict[str, float | None]:
    """Exact medians of the finite values of each column."""
    finite = df.select(*[_finite(F.col(c)).alias(c) for c in columns])
    qs = exact_quantiles(finite, list(columns), ("0.5",))
    return {c: (float(qs[c].quantiles[0]) if qs[c].n else None) for c in columns}


def imputed(c: str, median: float | None) -> Column:
    """The finite value of ``c``, or the median when it is missing or infinite."""
    v = _finite(F.col(c))
    return F.coalesce(v, F.lit(median)) if median is not None else v


def impute_median(
    df: DataFrame, columns: Sequence[str] = METRICS, medians: dict[str, float | None] | None = None
) -> DataFrame:
    """Id and metrics; null, NaN and infinite values become the column median."""
    require_columns(df, ["CustomerID", *columns], "clustering input")
    medians = medians or metric_medians(df, columns)
    return df.select("CustomerID", *[imputed(c, medians[c]).alias(c) for c in columns])


@dataclass(frozen=True)
class Scaling:
    """Per-feature centre (median) and scale (IQR, or 1 when the IQR is 0)."""

    center: tuple[float, ...]
    scale: tuple[float, ...]

    def apply(self, cols: Sequence[Column]) -> list[Column]:
        return [(c - F.lit(m)) / F.lit(s) for c, m, s in zip(cols, self.center, self.scale)]

    def invert(self, point: Sequence[float]) -> list[float]:
        return [p * s + m for p, m, s in zip(point, self.center, self.scale)]


def fit_scaling(df: DataFrame, columns: Sequence[str] = METRICS) -> Scaling:
    qs = exact_quantiles(df, list(columns), ("0.25", "0.5", "0.75"))
    center, scale = [], []
    for c in columns:
        q1, med, q3 = (float(v) for v in qs[c].quantiles)
        iqr = q3 - q1
        center.append(med)
        scale.append(iqr if iqr != 0 else 1.0)
    return Scaling(tuple(center), tuple(scale))


def scaled_point(medians: dict[str, float | None], scaling: "Scaling") -> list[Column]:
    """Imputed and scaled metric expressions of a row (for labelling without joins)."""
    return scaling.apply([imputed(m, medians[m]) for m in METRICS])


def robust_scale(imputed: DataFrame, scaling: Scaling | None = None) -> DataFrame:
    """``(x - median) / IQR`` for each metric (IQR 0 becomes 1)."""
    scaling = scaling or fit_scaling(imputed)
    scaled = scaling.apply([F.col(m) for m in METRICS])
    return imputed.select("CustomerID", *[c.alias(n) for c, n in zip(scaled, SCALED)])


# ---------------------------------------------------------------------------
# Lloyd's algorithm over many runs at once


def _d2(point: Sequence[Column], centre: Sequence[float]) -> Column:
    total = None
    for p, c in zip(point, centre):
        term = (p - F.lit(float(c))) * (p - F.lit(float(c)))
        total = term if total is None else total + term
    return total


def nearest(point: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    """struct(d2, cluster) of the nearest centre; ties go to the smaller index."""
    options = [F.struct(_d2(point, c).alias("d2"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)]
    return F.array_min(F.array(*options))


@dataclass
class KMeansRun:
    k: int
    seed: int
    centres: np.ndarray
    sizes: np.ndarray | None = None
    inertia: float | None = None
    converged: bool = False
    iterations: int = 0


def _sample_pool(points: DataFrame, cols: Sequence[str], n: int, size: int, seed: int) -> np.ndarray:
    """The points with the smallest hashes: a sample from all points, wherever they are stored."""
    rows = points.orderBy(F.xxhash64(F.lit(seed), *points.columns)).select(*cols).limit(size).collect()
    return np.array([[float(v) for v in r] for r in rows])


def _kmeanspp(pool: np.ndarray, k: int, rng: random.Random) -> np.ndarray:
    first = rng.randrange(len(pool))
    centres = [pool[first]]
    d2 = ((pool - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k:
        total = d2.sum()
        if total <= 0:
            idx = rng.randrange(len(pool))
        else:
            idx = int(np.searchsorted(np.cumsum(d2), rng.random() * total, side="right"))
            idx = min(idx, len(pool) - 1)
        centres.append(pool[idx])
        d2 = np.minimum(d2, ((pool - pool[idx]) ** 2).sum(axis=1))
    return np.array(centres)


_STEP_SCHEMA = "run int, cluster int, n bigint, s0 double, s1 double, s2 double, ss double"


def _lloyd_step(centres: np.ndarray, run_k: np.ndarray, cols: Sequence[str]):
    """Per-partition partial sums for one Lloyd iteration of every run.

    ``centres`` has shape (runs, max_k, dims) with unused slots set to +inf
    distance by ``run_k``; each point picks its nearest centre per run (ties to
    the lower index) and the task emits one row of sums per (run, cluster).
    """
    runs, max_k, dims = centres.shape
    mask = np.arange(max_k)[None, :] >= run_k[:, None]

    def step(batches):
        acc_n = np.zeros((runs, max_k), dtype=np.int64)
        acc_s = np.zeros((runs, max_k, dims))
        acc_ss = np.zeros((runs, max_k))
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=float)
            if len(x) == 0:
                continue
            sq = (x * x).sum(axis=1)
            for r in range(runs):
                d2 = ((x[:, None, :] - centres[r][None, :, :]) ** 2).sum(axis=2)
                d2[:, mask[r]] = np.inf
                label = d2.argmin(axis=1)
                acc_n[r] += np.bincount(label, minlength=max_k)
                for d in range(dims):
                    acc_s[r, :, d] += np.bincount(label, weights=x[:, d], minlength=max_k)
                acc_ss[r] += np.bincount(label, weights=sq, minlength=max_k)
        rr, kk = np.nonzero(acc_n)
        yield pd.DataFrame(
            {
                "run": rr.astype("int32"),
                "cluster": kk.astype("int32"),
                "n": acc_n[rr, kk],
                "s0": acc_s[rr, kk, 0],
                "s1": acc_s[rr, kk, 1],
                "s2": acc_s[rr, kk, 2],
                "ss": acc_ss[rr, kk],
            }
        )

    return step


def lloyd(
    points: DataFrame,
    cols: Sequence[str],
    runs: list[KMeansRun],
    pool: np.ndarray,
    *,
    max_iter: int = 300,
    tol: float = 1e-12,
) -> list[KMeansRun]:
    """Iterate all runs together until each run's centres are its members' means.

    Each iteration is one Spark job: every task assigns its points with numpy
    and emits partial sums per (run, cluster); a ``groupBy`` adds them up, so
    the driver receives at most runs x k rows however many points there are.
    """
    dims = len(cols)
    rng = random.Random(7)
    max_k = max(r.k for r in runs)
    run_k = np.array([r.k for r in runs])
    active = set(range(len(runs)))
    source = points.select(*cols)
    for _ in range(max_iter):
        if not active:
            break
        centres = np.zeros((len(runs), max_k, dims))
        for i, r in enumerate(runs):
            centres[i, : r.k] = r.centres
        stats = (
            source.mapInPandas(_lloyd_step(centres, run_k, cols), _STEP_SCHEMA)
            .groupBy("run", "cluster")
            .agg(*[F.sum(c).alias(c) for c in ("n", "s0", "s1", "s2", "ss")])
            .collect()
        )
        by_run: dict[int, dict[int, tuple]] = {}
        for r in stats:
            by_run.setdefault(r["run"], {})[r["cluster"]] = (
                r["n"], np.array([r[f"s{j}"] for j in range(dims)], dtype=float), r["ss"]
            )
        for i in sorted(active):
            run = runs[i]
            run.iterations += 1
            clusters = by_run.get(i, {})
            new = run.centres.copy()
            sizes = np.zeros(run.k, dtype=np.int64)
            inertia = 0.0
            empty = []
            for c in range(run.k):
                if c in clusters:
                    n, s, ss = clusters[c]
                    new[c] = s / n
                    sizes[c] = n
                    inertia += ss - float(s @ s) / n
                else:
                    empty.append(c)
            for c in empty:
                # An empty cluster restarts at a random sampled point.
                new[c] = pool[rng.randrange(len(pool))]
            moved = float(np.abs(new - run.centres).max())
            scale = max(1.0, float(np.abs(run.centres).max()))
            run.sizes, run.inertia = sizes, max(inertia, 0.0)
            if not empty and moved <= tol * scale:
                run.converged = True
                active.discard(i)
            else:
                run.centres = new
    return runs


def start_runs(
    points: DataFrame, cols: Sequence[str], ks: Sequence[int], n_init: int, seed: int, n: int
) -> tuple[list[KMeansRun], np.ndarray]:
    pool = _sample_pool(points, cols, n, 5000, seed)
    runs = []
    for k in ks:
        for s in range(n_init):
            rng = random.Random(seed * 1000 + k * 100 + s)
            kk = min(k, len(pool))
            runs.append(KMeansRun(k=kk, seed=s, centres=_kmeanspp(pool, kk, rng)))
    return runs, pool


def best_runs(runs: Sequence[KMeansRun]) -> dict[int, KMeansRun]:
    best: dict[int, KMeansRun] = {}
    for r in runs:
        ok = r.converged and r.sizes is not None and (r.sizes > 0).all()
        if not ok:
            continue
        if r.k not in best or r.inertia < best[r.k].inertia:
            best[r.k] = r
    for r in runs:  # fall back to unconverged runs only if nothing converged
        if r.k not in best or (not best[r.k].converged and r.inertia < best[r.k].inertia):
            best[r.k] = r
    for k in sorted(k for k, r in best.items() if not r.converged):
        warnings.warn(f"k-means with k = {k} did not converge; its best run is used", stacklevel=2)
    return best


def spread_points(points: DataFrame) -> DataFrame:
    """Give the iterative passes one partition per core when the input has fewer."""
    target = points.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < target:
        return points.repartition(target)
    return points


def scaled_points(snapshot: DataFrame) -> tuple[DataFrame, Scaling]:
    """Imputed, robust-scaled points (cached, since k-means passes over them many times)."""
    imputed = impute_median(snapshot)
    scaling = fit_scaling(imputed)
    points = spread_points(robust_scale(imputed, scaling)).checkpoint()
    return points, scaling


def elbow_inertias(
    points: DataFrame, max_k: int = 10, n_init: int = 10, seed: int = 42
) -> tuple[dict[int, float], dict[int, KMeansRun]]:
    """Inertia for k = 1..max_k (k = 1 exact, others the best of ``n_init`` starts)."""
    cols = SCALED
    agg = points.agg(
        F.count("*").alias("n"),
        *[F.sum(c).alias(f"s{j}") for j, c in enumerate(cols)],
        F.sum(sum(F.col(c) * F.col(c) for c in cols)).alias("ss"),
    ).first()
    n = agg["n"]
    inertias: dict[int, float] = {}
    if n == 0:
        return {k: 0.0 for k in range(1, max_k + 1)}, {}
    s = np.array([agg[f"s{j}"] for j in range(len(cols))], dtype=float)
    inertias[1] = max(float(agg["ss"]) - float(s @ s) / n, 0.0)
    ks = [k for k in range(2, max_k + 1)]
    runs, pool = start_runs(points, cols, ks, n_init, seed, n)
    lloyd(points, cols, runs, pool)
    best = best_runs(runs)
    for k in ks:
        inertias[k] = best[k].inertia if k in best else float("nan")
    return inertias, best


def elbow_curve(points: DataFrame, max_k: int = 10, n_init: int = 10, seed: int = 42) -> DataFrame:
    """(k, inertia) for k = 1..max_k on the scaled points."""
    inertias, _ = elbow_inertias(points, max_k, n_init, seed)
    rows = [(k, float(v)) for k, v in sorted(inertias.items())]
    return points.sparkSession.createDataFrame(rows, "k int, inertia double")


def elbow_choice(curve: DataFrame) -> DataFrame:
    """k by the smallest second difference (``min``) and by the largest (``max``).

    d2(k) = I(k-1) - 2 I(k) + I(k+1) for k in 2..max_k-1; ties go to the smaller k.
    """
    from pyspark.sql import Window

    w = Window.orderBy("k")
    d2 = (
        curve.select("k", "inertia")
        .withColumn("d2", F.lag("inertia").over(w) - 2 * F.col("inertia") + F.lead("inertia").over(w))
        .where(F.col("d2").isNotNull())
    )
    low = d2.agg(F.min_by("k", F.struct("d2", "k")).alias("k")).select(F.lit("min").alias("rule"), "k")
    high = d2.agg(F.min_by("k", F.struct((-F.col("d2")).alias("nd2"), "k")).alias("k")).select(
        F.lit("max").alias("rule"), "k"
    )
    return low.unionByName(high).select("rule", F.col("k").cast("int").alias("k"))


def choose_k(inertias: dict[int, float], rule: str = "min") -> int:
    ks = sorted(inertias)
    best_k, best_v = None, None
    for k in ks[1:-1]:
        d2 = inertias[k - 1] - 2 * inertias[k] + inertias[k + 1]
        v = d2 if rule == "min" else -d2
        if best_v is None or v < best_v:
            best_k, best_v = k, v
    return best_k if best_k is not None else ks[0]


def fit_kmeans(points: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42) -> KMeansRun:
    """Best of ``n_init`` k-means++ seeded Lloyd runs; clusters renumbered by centre."""
    n = points.count()
    runs, pool = start_runs(points, SCALED, [k], n_init, seed, n)
    lloyd(points, SCALED, runs, pool)
    best = best_runs(runs)[min(k, len(pool))]
    order = sorted(range(best.k), key=lambda i: tuple(best.centres[i]))
    best.centres = best.centres[order]
    best.sizes = best.sizes[order]
    return best


def kmeans_fit(points: DataFrame, scaling: Scaling, k: int = 4, n_init: int = 10, seed: int = 42) -> DataFrame:
    """Centres (scaled and original units) and sizes of the best k-means fit."""
    best = fit_kmeans(points, k, n_init, seed)
    rows = []
    for i in range(best.k):
        c = [float(v) for v in best.centres[i]]
        rows.append((i, int(best.sizes[i]), *c, *scaling.invert(c)))
    return points.sparkSession.createDataFrame(
        rows,
        "Cluster bigint, size bigint, recency_c double, frequency_c double, monetary_c double, "
        "Recency double, Frequency double, Monetary double",
    )


def label_points(
    points: DataFrame,
    centres: Sequence[Sequence[float]],
    cols: Sequence[str] = SCALED,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Nearest centre and its Euclidean distance.

    ``ids`` names the centres (default 0..k-1) and must be ascending, so that
    ties go to the smaller id.
    """
    best = nearest([F.col(c) for c in cols], centres)
    cluster = best["cluster"]
    if ids is not None:
        cluster = F.element_at(F.array(*[F.lit(int(i)) for i in ids]), cluster + 1)
    return points.withColumns({"Cluster": cluster.cast("bigint"), "distance": F.sqrt(best["d2"])})


def assign_clusters(
    points: DataFrame, scaling: Scaling, centres: Sequence[tuple[int, Sequence[float]]]
) -> DataFrame:
    """Label each point with the nearest of ``(cluster id, original-unit centre)``.

    Centres are scaled with the points' own scaling before distances are taken.
    """
    ordered = sorted(centres, key=lambda ic: ic[0])
    scaled = [
        [(v - m) / s for v, m, s in zip(c, scaling.center, scaling.scale)] for _, c in ordered
    ]
    labelled = label_points(points, scaled, ids=[i for i, _ in ordered])
    return labelled.select("CustomerID", "Cluster", "distance")
