"""Joining ratings to the catalogue and unpacking genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickfit.functions.parsing import release_year

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]


def with_release_year(catalog: DataFrame, title: str = "title") -> DataFrame:
    """Add ``year`` to the catalogue.  Parsing once per title, before the
    join, costs one expression per movie instead of one per rating."""
    return catalog.withColumn("year", release_year(title))


def enrich(ratings: DataFrame, catalog: DataFrame, key: str = "movieId",
           attributes: tuple[str, ...] = ("title", "genres")) -> DataFrame:
    """Attach catalogue attributes to every rating (left join).

    Ratings with a NULL key or without a catalogue entry are kept with NULL
    attributes.  The catalogue is a bounded reference table, so Catalyst and
    AQE broadcast it by its measured size; nothing is hinted.
    """
    dim = catalog.select(key, *attributes)
    return ratings.join(dim, key, "left").select(*ratings.columns, *attributes)


def explode_genres(df: DataFrame, column: str = "genres", separator: str = "|") -> DataFrame:
    """One row per piece of the packed ``column``, other columns repeated.

    The text is cut at every separator and pieces keep their exact text, so
    ``'Drama|'`` gives ``'Drama'`` and ``''``.  A NULL gives one row with a
    NULL piece and an empty string one row with ``''``.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
    pieces = F.explode_outer(F.split(F.col(column), pattern, -1))
    return df.select(*[pieces.alias(column) if c == column else F.col(c) for c in df.columns])
