"""Delivery loading and streaming jobs: reruns, restarts and late rows.

All delivery lines and ratings below are made up for the tests.
"""

import datetime as dt
import pathlib
import uuid

from pyspark.sql import functions as F

from flickfit.plans.delivery import (
    checked_rating_lines, ingest_rating_lines, rating_store, stored_rejected, stored_valid,
)
from flickfit.plans.quality import current_ratings
from flickfit.sources.tables import LINES_SCHEMA, RATINGS_SCHEMA
from flickfit.streaming.jobs import (
    _run, _run_update, daily_stream, latest_stream, movie_stats_stream, run_ingest_stream,
)
from flickfit.streaming.upsert_log import current_view
from flickfit.streaming.jobs import LATEST_SCHEMA, MOVIE_STATS_SCHEMA

LINES = "source_file string, line_no bigint, line string"


def _fresh(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def _delivery(spark, name, texts):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)], LINES)


def test_rerun_adds_nothing_twice(spark, tmp_path):
    root = _fresh(tmp_path)
    a = _delivery(spark, "a.dat", ["1::2::4::100", "bad", "1::2::4::100"])
    b = _delivery(spark, "b.dat", ["3::4::3.5::200", ""])
    ingest_rating_lines(spark, a, root)
    ingest_rating_lines(spark, a.unionByName(b), root)
    store = ingest_rating_lines(spark, a.unionByName(b), root)
    valid = sorted(tuple(r) for r in stored_valid(store).collect())
    assert valid == [("a.dat", 1, 1, 2, 4.0, 100), ("a.dat", 3, 1, 2, 4.0, 100), ("b.dat", 1, 3, 4, 3.5, 200)]
    rejected = sorted((r["source_file"], r["line_no"], r["reason"]) for r in stored_rejected(store).collect())
    assert rejected == [("a.dat", 2, "fields"), ("b.dat", 2, "blank")]


def test_a_stopped_load_is_redone(spark, tmp_path):
    root = _fresh(tmp_path)
    a = _delivery(spark, "a.dat", ["1::2::4::100"])
    store = rating_store(spark, root)
    # a load that wrote its batch but stopped before committing the manifest
    checked_rating_lines(a).write.partitionBy("status").parquet(f"{root}/batches/{uuid.uuid4().hex}")
    assert stored_valid(store).count() == 0
    ingest_rating_lines(spark, a, root)
    assert stored_valid(store).count() == 1


def _write_lines(spark, folder, name, texts):
    _delivery(spark, name, texts).coalesce(1).write.mode("append").parquet(folder)


def test_stream_ingest_restarts_without_loss_or_duplicates(spark, tmp_path):
    landing, root = _fresh(tmp_path), _fresh(tmp_path)
    _write_lines(spark, landing, "d1", ["1::2::4::100", "x"])

    def run():
        stream = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        query, store = run_ingest_stream(spark, stream, root)
        _run(query)
        return store
    run()
    _write_lines(spark, landing, "d2", ["5::6::2.5::300"])
    store = run()
    store = run()
    valid = sorted((r["source_file"], r["line_no"]) for r in stored_valid(store).collect())
    assert valid == [("d1", 1), ("d2", 1)]
    assert stored_rejected(store).count() == 1


def test_a_file_spread_over_many_parts_and_loads_keeps_every_line(spark, tmp_path):
    texts = [f"{i}::2::4::{100 + i}" if i % 5 else "bad" for i in range(60)]
    lines = _delivery(spark, "d1", texts).unionByName(_delivery(spark, "d2", texts[:20]))
    landing, stream_root, batch_root = _fresh(tmp_path), _fresh(tmp_path), _fresh(tmp_path)
    for part in lines.randomSplit([1.0, 1.0, 1.0], seed=4):
        part.repartition(3).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", 2).parquet(landing)
        query, streamed = run_ingest_stream(spark, stream, stream_root)
        _run(query)
        loaded = ingest_rating_lines(spark, part, batch_root)
    loaded = ingest_rating_lines(spark, lines, batch_root)
    for store in (streamed, loaded):
        found = sorted((r.source_file, r.line_no) for r in stored_valid(store).unionByName(
            stored_rejected(store), allowMissingColumns=True).collect())
        assert found == sorted((r.source_file, r.line_no) for r in lines.collect())


def test_a_repeated_micro_batch_is_loaded_once(spark, tmp_path):
    store = rating_store(spark, _fresh(tmp_path))
    lines = checked_rating_lines(_delivery(spark, "d1", ["1::2::4::100", "x"]))
    assert [store.load(lines, name="micro-batch 0") for _ in range(2)] == [1, 0]
    assert store.lines().count() == 2


def test_new_files_are_not_compared_with_stored_lines(spark, tmp_path, monkeypatch):
    store = rating_store(spark, _fresh(tmp_path))
    first, second = (checked_rating_lines(_delivery(spark, d, ["1::2::4::100"])) for d in ("d1", "d2"))
    with monkeypatch.context() as patch:
        patch.setattr(store, "lines", None)
        assert [store.load(first), store.load(second)] == [1, 1]
    assert store.load(first.unionByName(second)) == 0
    assert store.lines().count() == 2


def _ratings(spark, rows):
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def test_running_aggregates_equal_batch_results_with_late_rows(spark, tmp_path):
    t = dt.datetime(2008, 1, 1)
    first = [(1, 10, 4.0, 1199145600, t), (2, 10, 3.0, 1199145700, t), (1, 20, float("nan"), 5, t)]
    late = [(1, 10, 2.0, 1000, t + dt.timedelta(days=300)),      # older re-rating arriving late
            (3, 10, 5.0, 1199145600, t + dt.timedelta(days=300)), (3, None, 1.0, 86400 * 3, t)]
    landing = _fresh(tmp_path)
    roots = {name: _fresh(tmp_path) for name in ("stats", "latest", "daily")}
    builders = {"stats": movie_stats_stream, "latest": latest_stream, "daily": daily_stream}
    for batch in (first, late):
        _ratings(spark, batch).coalesce(1).write.mode("append").parquet(landing)
        for name, build in builders.items():
            stream = spark.readStream.schema(RATINGS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
            _run(_run_update(spark, build(stream), roots[name]))
    everything = _ratings(spark, first + late)
    stats = current_view(spark, f"{roots['stats']}/updates", ["movieId"], MOVIE_STATS_SCHEMA)
    got = {r["movieId"]: (r["n"], r["_sum"]) for r in stats.collect()}
    assert got == {10: (4, 14.0), None: (1, 1.0)}
    latest = current_view(spark, f"{roots['latest']}/updates", ["userId", "movieId"], LATEST_SCHEMA)
    assert sorted(tuple(r) for r in latest.collect()) == sorted(tuple(r) for r in current_ratings(everything).collect())
    daily = {r["day"]: r["n"] for r in spark.read.parquet(f"{roots['daily']}/updates")
             .groupBy("day").agg(F.max("n").alias("n")).collect()}
    assert daily[dt.date(2008, 1, 1)] == 3 and daily[dt.date(1970, 1, 1)] == 1


def test_current_ratings_keep_no_state(spark, tmp_path):
    landing, root = _fresh(tmp_path), _fresh(tmp_path)
    t = dt.datetime(2008, 1, 1)
    _ratings(spark, [(1, 10, 4.0, 200, t), (1, 10, 5.0, 100, t), (1, 10, 3.0, None, t)]).write.parquet(landing)
    _run(_run_update(spark, latest_stream(spark.readStream.schema(RATINGS_SCHEMA).parquet(landing)), root))
    found = current_view(spark, f"{root}/updates", ["userId", "movieId"], LATEST_SCHEMA)
    assert [tuple(r) for r in found.collect()] == [(1, 10, 4.0, 200)]
    assert not (pathlib.Path(root) / "checkpoint" / "state").exists()


def test_scoring_stream_answers_each_request_once(spark, tmp_path):
    from flickfit.operators.effects import fit_effects
    from flickfit.operators.enrich import explode_genres
    from flickfit.operators.scoring import score_requests
    from flickfit.sources.tables import REQUESTS_SCHEMA
    from flickfit.streaming.jobs import run_scoring_stream
    # made-up catalogue, training rows and requests
    catalog = spark.createDataFrame([(10, "A (1995)", "Drama|War"), (20, "B (1998)", None)],
                                    "movieId bigint, title string, genres string")
    train = spark.createDataFrame([(1, 10, 4.0, 1995, "Drama|War"), (2, 20, 3.0, 1998, None),
                                   (2, 10, 5.0, 1995, "Drama|War")],
                                  "userId bigint, movieId bigint, rating double, year int, genres string")
    model = fit_effects(explode_genres(train), ["movieId", "userId", "year", "genres"], 14.0, 4.0)
    t = dt.datetime(2009, 1, 5)
    first = [(1, 1, 10, t), (2, 2, 20, t), (3, 9, 10, t)]
    later = [(4, 1, None, t), (5, 2, 10, t), (6, 1, 30, t)]
    landing, root = _fresh(tmp_path), _fresh(tmp_path)
    for batch in (first, later):
        spark.createDataFrame(batch, REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(REQUESTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        _run(run_scoring_stream(spark, stream, catalog, model, root))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").collect())
    expected = sorted(tuple(r) for r in score_requests(
        spark.createDataFrame(first + later, REQUESTS_SCHEMA), catalog, model).collect())
    assert got == expected and len(got) == 6
    answered = {r[0]: r[3] for r in got}
    assert answered[3] is None and answered[4] is None and answered[6] is None and answered[1] is not None
