"""State of a stream, kept as changes on top of a base.

Each micro-batch stores only its own changes, under its number. Once many have
gathered, a later batch stores their combination as a new base. Bases cover
finished batches only and count once they are complete, so a batch that runs
again finds the same state, and a stop in the middle of a merge loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# Changes that gather before they are merged into a base.
MERGE_AFTER = 16


class ChangeState:
    """``combine`` reduces rows of any number of batches to the current ones; it may be applied in steps."""

    def __init__(self, path: str, combine: Callable[[DataFrame], DataFrame], merge_after: int = MERGE_AFTER):
        self.path, self.combine, self.merge_after = path, combine, merge_after

    def _numbers(self, spark: SparkSession, kind: str) -> list[int]:
        """The batches with complete changes or bases; folder names tell, so no file is opened."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folder = path(self.path)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n.split("-")[1]) for n in names
                      if n.startswith(f"{kind}-") and fs.exists(path(f"{self.path}/{n}/_SUCCESS")))

    def _parts(self, spark: SparkSession, before: int | None) -> list[str]:
        old = lambda numbers: [n for n in numbers if before is None or n < before]
        bases, changes = old(self._numbers(spark, "base")), old(self._numbers(spark, "changes"))
        base = bases[-1] if bases else -1
        return [f"base-{base}"] * bool(bases) + [f"changes-{n}" for n in changes if n > base]

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The state after all batches, or after those ``before`` a batch; None before the first."""
        parts = [spark.read.parquet(f"{self.path}/{p}") for p in self._parts(spark, before)]
        return self.combine(reduce(DataFrame.unionByName, parts)) if parts else None

    def add(self, changes: DataFrame, batch: int) -> DataFrame:
        """Store the changes of a batch and return them as stored."""
        spark = changes.sparkSession
        if len(self._parts(spark, batch)) > self.merge_after:
            self.read(spark, batch).write.mode("overwrite").parquet(f"{self.path}/base-{batch - 1}")
        changes.write.mode("overwrite").parquet(f"{self.path}/changes-{batch}")
        return spark.read.parquet(f"{self.path}/changes-{batch}")
