"""Completing a period-by-tag count table with zero rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def densify(counts: DataFrame, period: str = "year", tag: str = "genres",
            value: str = "n", fill_periods: bool = True) -> DataFrame:
    """Every (period, tag) combination, absent ones with ``value`` 0.

    Periods run from the smallest to the largest observed period in steps of
    one when ``fill_periods``, else only observed periods are used.  Both
    dimensions are small (release years, genre names); the grid is generated
    by exploding a period sequence on each tag row.
    """
    if fill_periods:
        lo, hi = counts.agg(F.min(period), F.max(period)).first()
        if lo is None:
            return counts.select(period, tag, value).limit(0)
        periods = F.sequence(F.lit(lo), F.lit(hi))
    else:
        observed = [r[0] for r in counts.select(period).distinct().collect()]
        if not observed:
            return counts.select(period, tag, value).limit(0)
        periods = F.array(*[F.lit(v) for v in sorted(observed)])
    ptype = dict(counts.dtypes)[period]
    grid = (counts.select(tag).distinct()
            .select(F.explode(periods).alias(period), tag)
            .select(F.col(period).cast(ptype).alias(period), tag))
    return (grid.join(counts.select(period, tag, value), [period, tag], "left")
            .select(period, tag, F.coalesce(value, F.lit(0)).cast("bigint").alias(value)))
