"""Parsing expressions for raw text fields.

All of them stay inside Catalyst (regular expressions and ``try_cast``), so
they run in generated code and never throw on malformed input: a field that
cannot be read becomes NULL, as the raw deliveries are dirty by nature.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 64-bit integer field: optional minus sign, then digits only.
INTEGER_PATTERN = r"^-?[0-9]+$"
# A decimal number written with a point (a comma is not accepted).
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c, chars: str = r" \t\r") -> Column:
    """Remove the given characters from both ends of a string."""
    return F.regexp_replace(_col(c), rf"^[{chars}]+|[{chars}]+$", "")


def is_blank(c) -> Column:
    """True for strings made only of white space (or empty)."""
    return _col(c).rlike(r"^\s*$")


def integer_field(c) -> Column:
    """Read a text field as BIGINT; NULL unless it is an in-range integer."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def decimal_field(c) -> Column:
    """Read a text field as DOUBLE; NULL unless it is a decimal with a point."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def release_year(title) -> Column:
    """Release year from a title ending in ``(YYYY)``.

    Takes the four characters just before the last one and reads them as an
    integer when all four are ASCII digits.  Nothing is trimmed, so a title
    with a trailing blank has no year; ``X (1995-1997)`` gives 1997.
    Characters are Unicode code points.
    """
    t = _col(title)
    four = F.substring(t, -5, 4)
    return F.when((F.length(t) >= 5) & four.rlike(r"^[0-9]{4}$"),
                  four.cast("int"))
