"""Streaming jobs.

Each job runs with ``trigger(availableNow=True)``: it processes every file
present when it starts, in micro-batches, and stops; run again (or on a
schedule, or with a processing-time trigger) it continues from its
checkpoint.  Progress lives in the checkpoint folder and results in sinks
that a restarted query can neither lose nor double:

* ingest goes through the delivery store, which skips micro-batches already loaded;
* running aggregates keep their state in the checkpoint and write an
  update log (see :mod:`flickfit.streaming.upsert_log`);
* current ratings need no state: every rating goes to the log with its place
  in the order, and readers take each pair's last;
* request scoring is stateless and uses Spark's exactly-once file sink.

The per-movie and per-day state is bounded by the catalogue and the calendar.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickfit.operators.latest import newest_first
from flickfit.operators.scoring import movie_profile, score_requests
from flickfit.plans import models
from flickfit.plans.dataset import split_for
from flickfit.plans.delivery import (
    checked_rating_lines, rating_store, stored_valid,
)
from flickfit.plans.workspace import Workspace
from flickfit.session import shared_dir
from flickfit.sources.tables import read_catalog
from flickfit.streaming.sources import stream_table
from flickfit.streaming.upsert_log import ORDER, append_updates, current_view

# Days are counted for timestamps from 0 up to the last second of year 9999.
MAX_EPOCH_SECOND = 253402300799


def stream_root(spark: SparkSession, folder: str, name: str) -> str:
    tag = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/flickfit/streams/{name}-{tag}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def valid_rating_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("rating").isNotNull() & ~F.isnan("rating"))


# ---------------------------------------------------------------- ingest

def run_ingest_stream(spark: SparkSession, lines: DataFrame, root: str, trigger=None):
    """Load arriving rating delivery files into the store at ``root``."""
    store = rating_store(spark, f"{root}/store")

    def load(batch: DataFrame, batch_id: int) -> None:
        store.load(checked_rating_lines(batch), name=f"micro-batch {batch_id}")

    writer = (lines.writeStream.foreachBatch(load)
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(), store


def stream_ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the rating deliveries as a stream; returns the stored valid lines."""
    root = stream_root(spark, folder, "ingest_ratings")
    query, store = run_ingest_stream(spark, stream_table(spark, folder, "rating_lines"), root)
    _run(query)
    return stored_valid(store)


# ----------------------------------------------------- running aggregates

MOVIE_STATS_SCHEMA = T.StructType([
    T.StructField("movieId", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("_sum", T.DoubleType())])
LATEST_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("timestamp", T.LongType())])
DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("n", T.LongType()),
    T.StructField("_sum", T.DoubleType())])


def _run_update(spark, stream: DataFrame, root: str, trigger=None):
    writer = (stream.writeStream.outputMode("update")
              .foreachBatch(append_updates(f"{root}/updates"))
              .option("checkpointLocation", f"{root}/checkpoint"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def movie_stats_stream(ratings: DataFrame) -> DataFrame:
    """Running count and rating sum per movie."""
    return (valid_rating_rows(ratings).groupBy("movieId")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("_sum")))


def latest_stream(ratings: DataFrame) -> DataFrame:
    """Updates of the current rating per (user, movie): the newest by timestamp,
    then arrival time, then rating holds, in whatever order they arrive."""
    usable = ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating")
                           & F.col("movieId").isNotNull())
    order = F.struct(*[c.alias(f"_t{i}") for i, c in enumerate(
        [*newest_first("timestamp"), F.col("received_at"), F.col("rating")])])
    return usable.select("userId", "movieId", "rating", "timestamp", order.alias(ORDER))


def daily_stream(ratings: DataFrame) -> DataFrame:
    """Running count and rating sum per UTC calendar day of the rating time."""
    ts = F.col("timestamp")
    counted = valid_rating_rows(ratings).where(ts.isNotNull() & (ts >= 0) & (ts <= MAX_EPOCH_SECOND))
    day = F.date_from_unix_date(F.floor(ts / 86400).cast("int"))
    return (counted.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("_sum")))


def stream_movie_stats(spark, folder):
    """Running rating count and mean per movie over the ratings stream."""
    root = stream_root(spark, folder, "movie_stats")
    _run(_run_update(spark, movie_stats_stream(stream_table(spark, folder, "movie_ratings")), root))
    view = current_view(spark, f"{root}/updates", ["movieId"], MOVIE_STATS_SCHEMA)
    return view.select("movieId", "n", (F.col("_sum") / F.col("n")).alias("avg_rating"))


def stream_latest_ratings(spark, folder):
    """Current rating per (user, movie) maintained over the ratings stream."""
    root = stream_root(spark, folder, "rating_updates")
    _run(_run_update(spark, latest_stream(stream_table(spark, folder, "movie_ratings")), root))
    return current_view(spark, f"{root}/updates", ["userId", "movieId"], LATEST_SCHEMA)


def windowed_daily_ratings(spark, folder):
    """Ratings and mean rating per calendar day; late rows update their day."""
    root = stream_root(spark, folder, "daily_ratings")
    _run(_run_update(spark, daily_stream(stream_table(spark, folder, "movie_ratings")), root))
    view = current_view(spark, f"{root}/updates", ["day"], DAILY_SCHEMA)
    return view.select("day", "n", (F.col("_sum") / F.col("n")).alias("avg_rating"))


# ---------------------------------------------------------------- scoring

def run_scoring_stream(spark, requests: DataFrame, catalog: DataFrame, model, root: str, trigger=None):
    """Score arriving requests with a fitted model into an exactly-once
    Parquet sink at ``root/out``.  The movies' profile is stored before the
    stream starts, so micro-batches only look it up."""
    profile = Workspace(spark).write(movie_profile(catalog, model), "movie_profile")
    scored = score_requests(requests, catalog, model, profile)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", f"{root}/out")
              .option("checkpointLocation", f"{root}/checkpoint"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_score_requests(spark, folder):
    """Answer the score requests as a stream with the final four-effect model."""
    st = split_for(spark, folder)
    model = models.fitted(spark, st, "final")
    root = stream_root(spark, folder, "score_requests")
    requests = stream_table(spark, folder, "score_requests")
    _run(run_scoring_stream(spark, requests, read_catalog(spark, folder), model, root))
    return spark.read.parquet(f"{root}/out")





# ------------------------------------------------------- reference SQL
# A stream's final result equals the batch aggregate over the whole table.

MOVIE_STATS_SQL = """
SELECT movieId, count(*) AS n, avg(rating) AS avg_rating FROM movie_ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY movieId
"""
DAILY_RATINGS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS day, count(*) AS n,
       avg(rating) AS avg_rating
FROM movie_ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND "timestamp" IS NOT NULL
  AND "timestamp" BETWEEN 0 AND 253402300799
GROUP BY 1
"""
