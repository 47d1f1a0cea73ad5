"""Removal of lines that many documents share.

Lines are exploded and hashed, the documents behind each hash are counted,
and the positions of the lines to drop go back to their documents, where the
rest is put together again.  Only hashes and positions are shuffled until
then, and a line that stands in any share of all documents is counted by
partial sums.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flickfit.plans.workspace import Workspace

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop lines whose key of at least ``min_chars`` characters stands in at
    least ``min_documents`` documents, except in the one with the largest id.

    Texts are split at line feeds; a null or empty text is one empty line.
    Returns n_lines (before), n_dropped, kept (the other lines, joined by line
    feeds) and ``row``, a struct of the columns of ``docs`` but the text.
    Rows that share an id count as one document, so repeated rows do not make
    a line frequent.  A row with a null id keeps all its lines and makes none
    frequent.
    """
    work = Workspace(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # rows that share an id are told apart by their text
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("print"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
    keyed = lines.select("id", "print", "place", line_key(F.col("line")).alias("key")).where(
        F.length("key") >= min_chars).select(
        "id", "print", "place", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"))
    shared = work.write(
        keyed.select("hash", "hash2", "id").distinct().groupBy("hash", "hash2")
        .agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents), "shared_lines")
    dropped = keyed.join(shared, ["hash", "hash2"]).where("id <> keeper").groupBy("id", "print").agg(
        F.collect_set("place").alias("places"))
    whole = docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("row"), text.alias("text"),
                        F.col(id_col).alias("own"), F.xxhash64(text).alias("own_print"))
    joined = whole.join(dropped, (F.col("own") == F.col("id")) & (F.col("own_print") == F.col("print")), "left")

    def rest(line: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(line) - 1), F.coalesce("places", F.array().cast("array<int>")))
        return F.struct(F.size(line).cast("bigint").alias("n_lines"), F.size(places).alias("n_kept"),
                        F.array_join(F.transform(places, lambda i: line[i]), "\n").alias("kept"))

    # a one-element array names the split text, which is used several times
    found = joined.select("row", F.explode(F.transform(F.array(F.split("text", "\n")), rest)).alias("rest"))
    return found.select("row", "rest.n_lines", (F.col("rest.n_lines") - F.col("rest.n_kept")).alias("n_dropped"), "rest.kept")
