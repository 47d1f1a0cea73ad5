"""Rounding of predictions onto the star grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_step(c, step: float = 0.5) -> Column:
    """Round to the nearest multiple of ``step``, ties to even.

    ``bround`` rounds half to even, so 3.25 gives 3.0 and 3.75 gives 4.0.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c / F.lit(step), 0) * F.lit(step)


def clamp_stars(c, low: float = 1.0, high: float = 5.0,
                low_value: float = 0.5, high_value: float = 5.0) -> Column:
    """Clamp a rounded prediction: below ``low`` gives ``low_value``, above
    ``high`` gives ``high_value``; NULL stays NULL (unlike ``greatest``)."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c < low, F.lit(low_value))
            .when(c > high, F.lit(high_value))
            .otherwise(c))
