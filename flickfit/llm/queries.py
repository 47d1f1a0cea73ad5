"""The corpus operators applied to the stored text tables.

Each job takes ``(spark, folder)``, reads whole tables of ``folder`` and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfit.llm import (boilerplate, divergence, filter_audit, language, licenses, neighbours, packing, pages,
                          pieces, private, quality, repeats, simhash)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind all pseudonyms: the setting spark.flickfit.pseudonymKey.

    Without it a fixed word serves, which hides values from readers but not
    from those who know this library."""
    return spark.conf.get("spark.flickfit.pseudonymKey", "flickfit")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, radius=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more,
    with a digest of what remains."""
    found = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), length=100)
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of up to 2048."""
    return packing.pack_documents(_table(spark, folder, "documents"), packing.tokenizer_file(), capacity=2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents").withColumn("held_out", language.held_out())
    found = language.identify(docs, language.learn(docs.where("not held_out")), keep=["doc_id", "held_out"])
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "languages")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return private.pseudonymize(docs, pseudonym_key(spark), count_col="n_replaced")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether its group's limits let it stay."""
    return quality.judge(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.find_notices(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings most similar to every hundredth one, among all."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest_vectors(vectors, vectors.where("id % 100 = 0"), k=10)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    encoded = pieces.encode(_table(spark, folder, "documents"), packing.tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"])
    return encoded.select("row.doc_id", "ids", F.size("ids").alias("n_pieces"), "round_trip")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = pages.extract(_table(spark, folder, "pages"), keep=["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", "n_chars")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes in every order of the filters."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and by which words."""
    return divergence.diverging_sources(_table(spark, folder, "documents"))


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document many documents share, with a digest of the rest."""
    found = boilerplate.drop_shared_lines(_table(spark, folder, "documents"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
