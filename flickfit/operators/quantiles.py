"""Exact quantiles without holding a column in one place.

Spark's exact ``percentile`` keeps every distinct value of a group in one
hash map, which is fine for a ten-level rating but not for a timestamp over
billions of rows.  Here the order statistics of all columns are found
together by repeated bucket counting: each round scans the table once, counts
the values still inside an interval that holds a wanted rank in ``BUCKETS``
equal-width buckets (partial aggregation on every task, so the shuffle is at
most ``BUCKETS`` rows per task and interval), and narrows each interval to the
bucket that holds its rank.  The interval shrinks at least ``BUCKETS``-fold per
round, and a bucket whose smallest and largest value agree gives the answer.
Only bucket counts reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024


def _value(column: str) -> Column:
    """The column as a double, NULL for NaN."""
    x = F.col(column).cast("double")
    return F.when(~F.isnan(x), x)


def column_bounds(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """Per column the number of values that are neither NULL nor NaN, the
    least and the greatest."""
    if not columns:
        return {}
    row = df.agg(*[F.struct(F.count(v), F.min(v), F.max(v)) for v in map(_value, columns)]).first()
    return {c: tuple(row[i]) for i, c in enumerate(columns)}


def order_statistics(df: DataFrame, ranks: dict[str, list[int]],
                     bounds: dict[str, tuple] | None = None) -> dict[str, dict[int, float]]:
    """Exact k-th smallest values (1-based ranks) of several columns, NULL and
    NaN left out; ranks beyond a column's values are skipped."""
    bounds = bounds or column_bounds(df, list(ranks))
    found: dict[str, dict[int, float]] = {c: {} for c in ranks}
    # open ranks by column and interval (lo, hi, values below lo)
    work = {(c, lo, hi, 0): sorted({r for r in ranks[c] if 1 <= r <= n})
            for c, (n, lo, hi) in ((c, bounds[c]) for c in ranks) if n}
    while True:
        for c, lo, hi, below in [interval for interval in work if interval[1] == interval[2]]:
            found[c].update(dict.fromkeys(work.pop((c, lo, hi, below)), lo))
        intervals = [interval for interval, wanted in work.items() if wanted]
        if not intervals:
            return found
        tags = []
        for i, (c, lo, hi, _) in enumerate(intervals):
            x = _value(c)
            bucket = F.least(F.floor((x - lo) / F.lit(hi - lo) * BUCKETS), F.lit(BUCKETS - 1)).cast("int")
            tags.append(F.when((x >= lo) & (x <= hi), F.struct(F.lit(i).alias("i"), bucket.alias("b"), x.alias("x"))))
        counts = (df.select(F.inline(F.array_compact(F.array(*tags)))).groupBy("i", "b")
                  .agg(F.count("*").alias("n"), F.min("x").alias("least"), F.max("x").alias("most")).collect())
        buckets = defaultdict(list)
        for row in sorted(counts, key=lambda row: row["b"]):
            buckets[row["i"]].append(row)
        narrower = defaultdict(list)
        for i, interval in enumerate(intervals):
            c, _, _, seen = interval
            for row in buckets[i]:
                inside = [r for r in work[interval] if seen < r <= seen + row["n"]]
                if inside:
                    narrower[(c, row["least"], row["most"], seen)] += inside
                seen += row["n"]
        work = dict(narrower)


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns, with linear interpolation between
    order statistics.

    For m sorted values and probability p the position is h = (m-1)p + 1 and
    the value x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]), so
    values 1, 2, 4, 5 give 1.75, 3 and 4.25 at 0.25, 0.5 and 0.75.
    NULL when a column has no value.
    """
    bounds = column_bounds(df, columns)
    positions, ranks = {}, {}
    for c, (m, _, _) in bounds.items():
        places = [(m - 1) * Fraction(str(p)) + 1 for p in probs] if m else []
        positions[c] = [(math.floor(h), float(h - math.floor(h))) for h in places]
        ranks[c] = [k + step for k, part in positions[c] for step in ((0, 1) if part else (0,))]
    stats = order_statistics(df, ranks, bounds)
    return {c: [stats[c][k] + part * (stats[c][k + 1] - stats[c][k]) if part else stats[c][k]
                for k, part in places] or [None] * len(probs)
            for c, places in positions.items()}


def quantiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Exact quantiles of one column; see :func:`column_quantiles`."""
    return column_quantiles(df, [column], probs)[column]
