"""Column expressions used across the jobs; all are built-in Spark SQL."""

from flickfit.functions.parsing import (
    integer_field, decimal_field, release_year, strip_blanks, is_blank,
)
from flickfit.functions.rounding import round_to_step, clamp_stars
