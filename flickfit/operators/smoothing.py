"""Local quadratic smoothing (LOESS, degree 2, tricube weights).

The input is a small table of points, one per distinct x (for instance one
mean rating per release year).  The points of a group are gathered into one array row,
which is bounded by the number of distinct x values, and every point
evaluates its own weighted least-squares quadratic with higher-order array
functions: no join and no pair table.  The quadratic is centred on the
evaluation point, so the fit is its intercept, solved in closed form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Z_95 = 1.959963984540054   # two-sided 95% normal quantile


def _sum(arr: Column, fn) -> Column:
    return F.aggregate(F.transform(arr, fn), F.lit(0.0), lambda a, b: a + b)


def _moment(k: int, with_y: bool):
    """w * (x - x0)^k, times y when ``with_y``, for one zipped point."""
    def term(e):
        t = e["w"] * F.pow(e["p"]["px"] - F.col("ex"), F.lit(float(k)))
        return t * e["p"]["py"] if with_y else t
    return term


def _local_fits(points: DataFrame, x: str, y: str, span: float, by: Sequence[str], grid: int | None) -> DataFrame:
    """One row per evaluation point; ``_i`` is the place of an observed point
    among ``pts`` and NULL for a point of the grid."""
    pts = points.select(*by, F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py"),
                        F.col(x).alias("_x")).where(F.col("px").isNotNull())
    gathered = pts.groupBy(*by).agg(F.collect_list(F.struct("px", "py")).alias("pts"), F.collect_list("_x").alias("xs"))
    rows = gathered.select(*by, "pts", F.posexplode("xs").alias("_i", x))
    if grid is not None:
        lo, hi = F.array_min("xs").cast("double"), F.array_max("xs").cast("double")
        places = F.transform(F.sequence(F.lit(0), F.lit(grid - 1)), lambda i: lo + (hi - lo) * i / max(grid - 1, 1))
        between = gathered.where(F.size("xs") > 0).select(*by, "pts", F.lit(None).cast("int").alias("_i"), F.explode(places).alias(x))
        rows = rows.withColumn(x, F.col(x).cast("double")).unionByName(between)
    rows = rows.withColumn("ex", F.col(x).cast("double"))
    n = F.size("pts")
    q = F.floor(F.lit(span) * n).cast("int")
    dist = F.transform("pts", lambda p: F.abs(p["px"] - F.col("ex")))
    h = F.when(q >= 1, F.element_at(F.array_sort(dist), F.greatest(q, F.lit(1))))
    rows = rows.withColumn("h", h)

    def weight(p):
        d = F.abs(p["px"] - F.col("ex"))
        return F.when(d < F.col("h"), F.pow(1 - F.pow(d / F.col("h"), 3), 3)).otherwise(F.lit(0.0))

    rows = rows.withColumn("w", F.transform("pts", weight))
    zipped = F.arrays_zip(F.col("pts").alias("p"), F.col("w").alias("w"))
    rows = rows.withColumn("z", zipped)
    for k in range(5):
        rows = rows.withColumn(f"S{k}", _sum("z", _moment(k, False)))
    for k in range(3):
        rows = rows.withColumn(f"T{k}", _sum("z", _moment(k, True)))
    S = [F.col(f"S{k}") for k in range(5)]
    c00 = S[2] * S[4] - S[3] * S[3]
    c01 = S[2] * S[3] - S[1] * S[4]
    c02 = S[1] * S[3] - S[2] * S[2]
    det = S[0] * c00 + S[1] * c01 + S[2] * c02
    positive = F.size(F.filter("w", lambda v: v > 0))
    ok = (positive >= 3) & (det != 0)
    rows = rows.withColumn("c00", F.when(ok, c00 / det)).withColumn("c01", F.when(ok, c01 / det)) \
               .withColumn("c02", F.when(ok, c02 / det))
    fit = F.col("c00") * F.col("T0") + F.col("c01") * F.col("T1") + F.col("c02") * F.col("T2")
    return rows.withColumn("fit", fit)


def _wanted(rows: DataFrame, grid: int | None) -> DataFrame:
    return rows if grid is None else rows.where(F.col("_i").isNull())


def loess(points: DataFrame, x: str = "year", y: str = "avg_rating", span: float = 0.75,
          by: Sequence[str] = (), grid: int | None = None) -> DataFrame:
    """``(*by, x, fit)`` at every point with a non-NULL x, or at ``grid``
    equally spaced places from the least to the greatest x.

    Each group of ``by`` is fitted on its own.  For n points and
    q = floor(span * n), h is the distance to the q-th nearest point (an
    observed point counts itself) and point j weighs (1 - (d_j/h)^3)^3 when
    d_j < h.  The fit is NULL when fewer than three points carry weight.
    Points on an exact quadratic are reproduced.
    """
    return _wanted(_local_fits(points, x, y, span, by, grid), grid).select(*by, x, "fit")


def loess_band(points: DataFrame, x: str = "year", y: str = "avg_rating", span: float = 0.75,
               z: float = Z_95, by: Sequence[str] = (), grid: int | None = None) -> DataFrame:
    """``(*by, x, fit, se, lower, upper)``: the fit with a pointwise band.

    The fit at a point is a linear combination sum_j l_j y_j of the
    observations (its equivalent kernel).  The residual variance of a group is
    RSS / (n - 2 tr(L) + tr(L'L)) over its observed points, and
    se = sigma * ||l||; the band is fit -/+ z * se with the normal quantile z
    (95% by default).
    """
    rows = _local_fits(points, x, y, span, by, grid)
    kernel = F.transform("z", lambda e: e["w"] * (F.col("c00") + F.col("c01") * (e["p"]["px"] - F.col("ex"))
                                                  + F.col("c02") * F.pow(e["p"]["px"] - F.col("ex"), 2)))
    rows = rows.withColumn("l", kernel).withColumn("l2", _sum("l", lambda v: v * v))
    own_y = F.get("pts", F.col("_i"))["py"]
    observed = Window.partitionBy(*by)  # a group has one row for each distinct x and place of the grid
    rss = F.sum(F.pow(own_y - F.col("fit"), 2)).over(observed)
    dof = F.sum(F.when(F.col("_i").isNotNull(), 1 - 2 * F.get("l", F.col("_i")) + F.col("l2"))).over(observed)
    se = F.when(dof > 0, F.sqrt(rss / dof)) * F.sqrt("l2")
    out = _wanted(rows.select(*by, x, "_i", "fit", se.alias("se")), grid)
    return out.select(*by, x, "fit", "se", (F.col("fit") - F.lit(z) * F.col("se")).alias("lower"),
                      (F.col("fit") + F.lit(z) * F.col("se")).alias("upper"))
