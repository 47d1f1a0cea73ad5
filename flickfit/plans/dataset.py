"""Training and validation sets.

The split is built once per input and session: draw the stratified holdout
from the valid ratings, move cold-start rows back to training, attach title,
genres and release year, and write the split rows (``split=train`` and
``split=validation`` partitions, with ``stratum`` and ``held_out`` kept for
inspection).  Tables that follow from these are written when a job first reads
them:

* the validation rows without the rating (the scoring input), and
* genre-exploded copies of training, validation and the scoring input, which
  are several times as large as the split.

Every later job reads the written tables instead of re-running the split.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfit.operators.enrich import enrich, explode_genres, with_release_year
from flickfit.operators.split import (
    cold_start_repair, quartile_breaks, stratified_holdout, valid_ratings,
)
from flickfit.plans.workspace import Workspace
from flickfit.sources.tables import read_catalog, read_ratings, table_path

SPLIT_COLUMNS = ["userId", "movieId", "rating", "timestamp", "title", "genres", "year"]
UNLABELLED_COLUMNS = ["userId", "movieId", "timestamp", "title", "genres", "year"]


@dataclass
class SplitTables:
    spark: SparkSession
    rows_path: str
    paths: dict
    breaks: list
    ws: Workspace
    _mu: float | None = field(default=None, repr=False)
    memo: dict = field(default_factory=dict, repr=False)

    def _read(self, name: str) -> DataFrame:
        if self.paths[name] is None:
            df = DERIVED[name](self)
            self.paths[name] = (self.ws.save(df, name), df.schema)
        path, schema = self.paths[name]
        return self.spark.read.schema(schema).parquet(path)

    @property
    def rows(self) -> DataFrame:
        """All valid ratings with ``stratum``, ``held_out`` and ``split``."""
        return self.spark.read.schema(self.paths["schema"]).parquet(self.rows_path)

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train").select(*SPLIT_COLUMNS)

    @property
    def validation(self) -> DataFrame:
        return self.rows.where(F.col("split") == "validation").select(*SPLIT_COLUMNS)

    @property
    def unlabelled(self) -> DataFrame:
        return self._read("unlabelled")

    @property
    def train_exploded(self) -> DataFrame:
        return self._read("train_exploded")

    @property
    def validation_exploded(self) -> DataFrame:
        return self._read("validation_exploded")

    @property
    def unlabelled_exploded(self) -> DataFrame:
        return self._read("unlabelled_exploded")

    @property
    def mu(self) -> float:
        """The global mean training rating (unexploded)."""
        if self._mu is None:
            self._mu = self.train.agg(F.avg("rating")).first()[0]
        return self._mu


#: Tables that follow from the split rows.
DERIVED = {
    "unlabelled": lambda st: st.validation.select(*UNLABELLED_COLUMNS),
    "train_exploded": lambda st: explode_genres(st.train),
    "validation_exploded": lambda st: explode_genres(st.validation),
    "unlabelled_exploded": lambda st: explode_genres(st.validation.select(*UNLABELLED_COLUMNS)),
}


def build_split(spark: SparkSession, ratings: DataFrame, catalog: DataFrame,
                ws: Workspace, p="0.1", seed=1) -> SplitTables:
    """Build and write the training and validation tables."""
    valid = valid_ratings(ratings).select("userId", "movieId", "rating", "timestamp")
    breaks = quartile_breaks(valid)
    # written once: the repair reads the flags several times
    flagged = ws.write(stratified_holdout(valid, p=p, seed=seed, breaks=breaks), "holdout_rows")
    enriched = enrich(cold_start_repair(flagged), with_release_year(catalog), attributes=("title", "genres", "year"))
    rows = enriched.withColumn(
        "split", F.when(F.col("warm"), F.lit("validation")).otherwise(F.lit("train"))
    ).select(*SPLIT_COLUMNS, "stratum", "held_out", "split")
    rows_path = ws.save(rows, "split_rows", partition_by=["split"])
    return SplitTables(spark, rows_path, {"schema": rows.schema, **dict.fromkeys(DERIVED)}, breaks, ws)


_SPLITS: dict = {}


def _fingerprint(spark: SparkSession, folder: str) -> tuple:
    """Size, number of files and time of the input tables, as the file system
    that holds them tells."""
    parts = []
    for name in ("movie_ratings", "movie_catalog"):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        held = fs.getContentSummary(path)
        parts.append((path.toString(), held.getLength(), held.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(parts)


def split_for(spark: SparkSession, folder: str, p="0.1", seed=1) -> SplitTables:
    """The split of ``folder``'s tables, built on first use in this session.

    Later calls with the same inputs reuse the written tables.
    """
    ws = Workspace(spark)
    key = (id(spark), ws.root, os.path.abspath(folder), _fingerprint(spark, folder), str(p), str(seed))
    if key not in _SPLITS:
        _SPLITS[key] = build_split(spark, read_ratings(spark, folder),
                                   read_catalog(spark, folder), ws, p=p, seed=seed)
    return _SPLITS[key]



# Reference SQL (DuckDB) for the split: the plain per-stratum window that
# the distributed cut reproduces, then the cold-start repair, the catalogue
# attributes and the exploded copies.  It is a WITH prefix; a query appends
# further CTEs or a SELECT over ranked, split_rows, train, validation,
# train_x, validation_x and unlabelled_x.
TRAINING_SPLIT_SQL = """
WITH valid AS (
  SELECT userId, movieId, rating, "timestamp" FROM movie_ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating)
), q AS (
  SELECT quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]) AS b FROM valid
), brk AS (
  SELECT DISTINCT unnest(b) AS v FROM q
), inner_breaks AS (
  SELECT v FROM brk WHERE v > (SELECT min(v) FROM brk) AND v < (SELECT max(v) FROM brk)
), strat AS (
  SELECT valid.*, (SELECT count(*) FROM inner_breaks WHERE inner_breaks.v < valid.rating) AS stratum
  FROM valid
), ranked AS (
  SELECT userId, movieId, rating, "timestamp", CAST(stratum AS BIGINT) AS stratum,
    row_number() OVER (PARTITION BY stratum ORDER BY
      md5(concat_ws(':', '1', userId, movieId)), userId NULLS FIRST, movieId NULLS FIRST,
      "timestamp" NULLS FIRST, rating NULLS FIRST) <= (count(*) OVER (PARTITION BY stratum) + 9) // 10
      AS held_out
  FROM strat
), cat AS (
  SELECT movieId, title, genres,
    CASE WHEN length(title) >= 5
          AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}')
         THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END AS year
  FROM movie_catalog
), kept AS (
  SELECT * FROM ranked WHERE NOT held_out
), split_rows AS (
  SELECT r.userId, r.movieId, r.rating, r."timestamp", c.title, c.genres, c.year, r.stratum, r.held_out,
    CASE WHEN r.held_out
          AND EXISTS (SELECT 1 FROM kept k WHERE k.movieId IS NOT DISTINCT FROM r.movieId)
          AND EXISTS (SELECT 1 FROM kept k WHERE k.userId = r.userId)
         THEN 'validation' ELSE 'train' END AS split
  FROM ranked r LEFT JOIN cat c ON r.movieId = c.movieId
), train AS (
  SELECT userId, movieId, rating, "timestamp", title, genres, year FROM split_rows WHERE split = 'train'
), validation AS (
  SELECT userId, movieId, rating, "timestamp", title, genres, year FROM split_rows WHERE split = 'validation'
), train_x AS (
  SELECT userId, movieId, rating, "timestamp", title,
    unnest(CASE WHEN genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(genres, '|') END) AS genres, year
  FROM train
), validation_x AS (
  SELECT userId, movieId, rating, "timestamp", title,
    unnest(CASE WHEN genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(genres, '|') END) AS genres, year
  FROM validation
), unlabelled_x AS (
  SELECT userId, movieId, "timestamp", title, genres, year FROM validation_x
), mu AS (
  SELECT avg(rating) AS mu FROM train
)
"""

STRATIFIED_HOLDOUT_SQL = TRAINING_SPLIT_SQL + """
SELECT userId, movieId, rating, "timestamp", stratum, held_out FROM ranked
"""
HOLDOUT_STRATA_SQL = TRAINING_SPLIT_SQL + """
SELECT stratum, (SELECT max(v) FROM inner_breaks WHERE v < least) AS lower,
       (SELECT min(v) FROM inner_breaks WHERE v >= most) AS upper, n, (n + 9) // 10 AS quota, n_held_out
FROM (SELECT stratum, min(rating) AS least, max(rating) AS most, count(*) AS n,
             count(*) FILTER (WHERE held_out) AS n_held_out FROM ranked GROUP BY stratum)
"""
WARM_VALIDATION_SQL = TRAINING_SPLIT_SQL + """
SELECT userId, movieId, rating, "timestamp" FROM split_rows WHERE held_out AND split = 'validation'
"""
COLD_START_ROWS_SQL = TRAINING_SPLIT_SQL + """
SELECT userId, movieId, rating, "timestamp" FROM split_rows WHERE held_out AND split = 'train'
"""
TRAIN_VALIDATION_SPLIT_SQL = TRAINING_SPLIT_SQL + """
SELECT userId, movieId, rating, "timestamp", title, genres, year, split FROM split_rows
"""
UNLABELLED_VALIDATION_SQL = TRAINING_SPLIT_SQL + """
SELECT userId, movieId, "timestamp", title, genres, year FROM validation
"""
OBSERVATION_COUNTS_SQL = TRAINING_SPLIT_SQL + """
SELECT count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'validation') AS n_validation,
       count(*) AS n_total
FROM split_rows
"""
RATING_QUARTILE_BREAKS_SQL = """
WITH valid AS (SELECT rating FROM movie_ratings WHERE rating IS NOT NULL AND NOT isnan(rating))
SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS prob,
       unnest(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0])) AS value
FROM valid
"""
