"""From raw documents to packed training sequences.

Five stages: name each document's language, keep one of each group of near
duplicates, cut passages that repeat earlier text, replace personal data by
pseudonyms, and pack the tokens into sequences.  Every stage takes and (but
for the last) returns a table with the columns of ``documents``: doc_id, text,
lang, source and n_chars, and any others, which pass through.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfit.llm import language, packing, private, repeats, simhash
from flickfit.llm.queries import pseudonym_key
from flickfit.plans.workspace import Workspace


#: Up to so many rows to drop are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Bytes of rows that go to a Python process at once.
BATCH_BYTES = 4 << 20


def in_small_batches(stage):
    """Have Spark hand rows to Python in batches of up to ``BATCH_BYTES``.

    Ten thousand texts at once, Spark's default, are held several times over by
    an executor and its Python processes.  The setting stays in the session,
    since a stage's result is worked out when it is written."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, folder)

    return run_stage


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts
    without a letter.  A missing ``lang`` is filled in with the one found."""
    profiles = language.learn(docs.where(~language.held_out()))
    found = language.identify(docs, profiles)
    if profiles.languages:
        found = found.where(F.col("lang_pred") != language.UNKNOWN)
    lang = F.coalesce("row.lang", "lang_pred")
    return found.select(*[lang.alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group.

    Rows are told apart by id and text, so different texts may share an id or
    have none; one without comes last in its group."""
    row, work = _unused(docs, "_row"), Workspace(spark)
    marked = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = work.write(simhash.near_duplicates(marked, id_col=row, shingle=4, radius=4), "near_duplicates")
    members = groups.groupBy(row).agg(F.min("component_id").alias("component"), F.count("*").alias("copies"))
    members = marked.select("doc_id", row).join(members, row)
    least = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    kept = members.groupBy("component").agg(F.min(least).alias("least")).select(F.col("least.row").alias(row), F.lit(True).alias("first"))
    # the rows to drop are far fewer than those that stay; as long as they fit, no text is shuffled
    found = members.select(row, "copies").distinct().join(kept, row, "left")
    dropped = work.write(found.where("first is null or copies > 1"), "dropped_documents")
    listed = dropped.select(row)
    left = marked.join(F.broadcast(listed) if listed.count() <= BROADCAST_ROWS else listed, row, "left_anti")
    repeated = dropped.where("first").select(row)
    if not repeated.isEmpty():
        left = left.unionByName(marked.join(repeated, row, "left_semi").dropDuplicates([row]))
    return left.select(docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame, number: str) -> DataFrame:
    """Add ``number``, which no two texts share: doc_id, or a number beyond all
    doc_ids for texts without one and for further texts of the same one."""
    row = _unused(docs, "_row")
    marked = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    first = marked.where("doc_id is not null").groupBy("doc_id").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    later = marked.select("doc_id", row).join(first.where("first <> last"), "doc_id").where(F.col(row) != F.col("first")).select(row) \
        .unionByName(marked.where("doc_id is null").select(row)).distinct()
    later = Workspace(spark).write(later.select(row, F.monotonically_increasing_id().alias("place")), "further_texts")
    if later.isEmpty():
        return docs.withColumn(number, F.col("doc_id"))
    beyond = (docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    other = later.select(F.col(row).alias("_further"), (F.col("place") + beyond).alias("_beyond"))
    joined = marked.join(other, marked[row] == other["_further"], "left")
    return joined.select(*[marked[c] for c in docs.columns], F.coalesce(other["_beyond"], marked["doc_id"]).alias(number))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every byte of a 100-byte string that starts earlier in the corpus.

    Characters of which only a part is left go too.  A document that holds
    nothing else stays with an empty text."""
    number = _unused(docs, "_id")
    found = repeats.remove_repeats(_numbered(spark, docs, number), id_col=number, length=100, whole_characters=True)
    others = [F.col("row")[c].alias(c) for c in docs.columns if c != "text"]
    return _measured(found.select(F.col("kept").cast("string").alias("text"), *others)).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms that agree across documents."""
    return _measured(private.pseudonymize(docs, pseudonym_key(spark))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all tokens in sequences of up to 2048."""
    return packing.pack_documents(docs, packing.tokenizer_file(), capacity=2048)


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", packed),
]
STAGES = [(name, in_small_batches(stage)) for name, stage in STAGES]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``.  Each
    stage's result is written and read back before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = Workspace(spark).write(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
