"""An append-only store of loaded deliveries.

Each load writes the new checked lines to a fresh batch folder (partitioned
into ``status=valid`` and ``status=rejected``) and only then appends its
manifest rows.  Readers see a batch only once its manifest rows exist, so

* a load that stops half-way leaves an unlisted folder that nobody reads,
  and the rerun loads those lines again (nothing lost);
* lines already stored, known by file and line number, are skipped (nothing
  loaded twice), however a file's lines are spread over loads;
* a stream names each load after its micro-batch, which a restart repeats
  with the same lines, so a listed load is skipped as a whole.

Nothing is ever overwritten or deleted.  A store has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("load", T.StringType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class DeliveryStore:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        """``schema`` is that of the checked lines, without ``status``."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> DataFrame:
        if not path_exists(self.spark, self.manifest_path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)

    def _batches(self) -> list[str]:
        return sorted({r["batch"] for r in self.manifest().select("batch").distinct().collect()})

    def lines(self) -> DataFrame:
        """All committed lines with their ``status``."""
        full = T.StructType(list(self.schema.fields) + [T.StructField("status", T.StringType())])
        batches = self._batches()
        if not batches:
            return self.spark.createDataFrame([], full)
        paths = [f"{self.root}/batches/batch={b}" for b in batches]
        stored = T.StructType([*full.fields, T.StructField("batch", T.StringType())])
        return (self.spark.read.schema(stored).option("basePath", f"{self.root}/batches")
                .parquet(*paths).select(*full.fieldNames()))

    def load(self, checked: DataFrame, name: str | None = None) -> int:
        """Commit the lines not stored yet; returns the number of files that
        they come from.

        ``checked`` carries the store's columns plus ``status``.  With a
        ``name``, all lines are committed unless a load of that name was.
        """
        if name is None:
            # lines of files that no load has listed are all new and need no comparison
            listed = checked.select("source_file").join(self.manifest().select("source_file").distinct(), "source_file", "left_semi")
            new = checked if listed.isEmpty() else checked.join(
                self.lines().select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
        elif self.manifest().where(F.col("load") == name).limit(1).count():
            return 0
        else:
            new = checked
        batch = uuid.uuid4().hex
        path = f"{self.root}/batches/batch={batch}"
        new.select(*self.schema.fieldNames(), "status").write.mode("errorifexists") \
            .partitionBy("status").parquet(path)
        full = T.StructType([*self.schema.fields, T.StructField("status", T.StringType())])
        files = (self.spark.read.schema(full).parquet(path).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
                 .select(F.lit(batch).alias("batch"), "source_file", "n_lines", F.lit(name).cast("string").alias("load")))
        n_files = files.count()
        if n_files:
            files.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return n_files
