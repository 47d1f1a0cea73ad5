"""Parsing of raw ``::`` deliveries.

Deliveries arrive as text lines.  In the store they are kept as tables of
``(source_file, line_no, line)``; :func:`read_text_delivery` turns raw text
files into that shape.  The parsers below never drop or reorder lines: each
keeps the line's identity so that a rejected line can be traced to its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flickfit.functions.parsing import (
    decimal_field, integer_field, is_blank, strip_blanks,
)
from flickfit.plans.workspace import Workspace

# Rating fields are separated by "::" or by a tab.
RATING_SEPARATOR = r"::|\t"
# Catalogue fields are separated by "::"; only the first two cuts count.
CATALOG_SEPARATOR = "::"
# The star values a rating may take: 0.5, 1.0, ..., 5.0.
STAR_VALUES = [i / 2 for i in range(1, 11)]


def read_text_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read raw delivery text files into ``(source_file, line_no, line)``.

    Only a line feed ends a line, and one at the end of a file does not begin
    another.  ``source_file`` is the file's name.  A large file is read by many
    tasks, each taking a range of its bytes: a line's number is its place in its
    range plus the lines of the ranges before.  The lines are written to the work
    folder first, as a second reading could cut the files elsewhere.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("cut"), F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"))
    stored = Workspace(spark).write(raw, "delivered_lines")
    ranges = stored.groupBy("path", "cut").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy("path").orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select("path", "cut", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return stored.join(shifts, ["path", "cut"]).select("source_file", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def _rating_fields(line: Column) -> Column:
    return F.split(line, RATING_SEPARATOR, -1)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse rating lines into typed fields, one row per non-blank line.

    Fields are trimmed of spaces, tabs and carriage returns; an unreadable or
    missing field gives NULL for that column only and fields after the fourth
    are ignored.  No range checks happen here (see :func:`validate_rating_lines`).
    """
    parsed = _with_rating_fields(lines.where(~is_blank("line")))
    return parsed.select("source_file", "line_no", "userId", "movieId", "rating", "timestamp")


def _with_rating_fields(lines: DataFrame) -> DataFrame:
    fields = _rating_fields(F.col("line"))
    raw = [strip_blanks(F.get(fields, i)) for i in range(4)]
    return lines.select(
        "*",
        F.size(fields).alias("n_fields"),
        integer_field(raw[0]).alias("userId"),
        integer_field(raw[1]).alias("movieId"),
        decimal_field(raw[2]).alias("rating"),
        integer_field(raw[3]).alias("timestamp"),
    )


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse every rating line and give the first reason it is rejected.

    ``reason`` is NULL for a valid line, else the first of ``blank`` (white
    space only), ``fields`` (not exactly four fields), ``number`` (a field
    does not parse) and ``range`` (an id or timestamp not above 0, or a
    rating off the half-star grid).
    """
    parsed = _with_rating_fields(lines)
    unreadable = (F.col("userId").isNull() | F.col("movieId").isNull()
                  | F.col("rating").isNull() | F.col("timestamp").isNull())
    out_of_range = ((F.col("userId") <= 0) | (F.col("movieId") <= 0)
                    | (F.col("timestamp") <= 0)
                    | ~F.col("rating").isin(STAR_VALUES))
    reason = (F.when(is_blank("line"), F.lit("blank"))
              .when(F.col("n_fields") != 4, F.lit("fields"))
              .when(unreadable, F.lit("number"))
              .when(out_of_range, F.lit("range")))
    return parsed.withColumn("reason", reason)


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Split catalogue lines at their first two ``::`` only.

    ``title`` is the text between the cuts and ``genres`` everything after
    the second one, further separators included; missing pieces are empty
    strings.  Text is kept exactly as delivered.  ``movieId`` is the first
    piece trimmed of white space and read as a 64-bit integer, else NULL.
    """
    return _with_catalog_fields(lines).select(
        "source_file", "line_no", "movieId", "title", "genres")


def _with_catalog_fields(lines: DataFrame) -> DataFrame:
    parts = F.split("line", CATALOG_SEPARATOR, 3)
    return lines.select(
        "*",
        (F.size(F.split("line", CATALOG_SEPARATOR, -1)) - 1).alias("n_separators"),
        integer_field(strip_blanks(F.get(parts, 0), r"\s")).alias("movieId"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )


def validate_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse catalogue lines and flag the invalid ones.

    A line is valid when it holds exactly two ``::`` separators and its id
    parses and is above 0.  ``reason`` is NULL for valid lines, else
    ``fields`` or ``id``.
    """
    parsed = _with_catalog_fields(lines)
    reason = (F.when(F.col("n_separators") != 2, F.lit("fields"))
              .when(F.col("movieId").isNull() | (F.col("movieId") <= 0), F.lit("id")))
    return parsed.withColumn("reason", reason)
