"""Tables whose changes cost what they touch.

A part table is cut by ranges of its key. A change stores new copies of the
parts it touches as one version and leaves all other files alone; readers take
the newest copy of each part. A listing with the row count and checksum of every
part completes a version, so a write that stopped midway changes nothing, and
two copies of a table can be compared without reading their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotlens.sources.tables import write_table

# Keys in one part; a part of a rental table is then about 50 MB.
KEYS_PER_PART = 1_000_000
# Parts that a query names one by one.
NAMED_PARTS = 5_000


class PartTable:
    """A table at ``path`` with a whole-number ``key``, which may repeat or be null.

    ``by`` names text columns, never null, that cut it further, such as the
    site of each row; the files of each value lie in a folder of their own.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, by: tuple[str, ...] = (),
                 keys_per_part: int = KEYS_PER_PART):
        self.spark, self.path, self.schema, self.by = spark, path.rstrip("/"), schema, by
        self.on = [*by, "_part"]
        self.part = F.coalesce(F.expr(f"`{key}` div {keys_per_part}L"), F.lit(-1)).cast("long")

    def _numbers(self, prefix: str, complete: bool = False) -> list[int]:
        """The versions that have a folder with this prefix."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folder = path(self.path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix)
                      and (not complete or fs.exists(path(f"{self.path}/{n}/_SUCCESS"))))

    def exists(self) -> bool:
        return bool(self._numbers("listing-", complete=True))

    def listing(self) -> DataFrame:
        """A row for each part with its newest version, number of rows and checksum."""
        return self.spark.read.parquet(f"{self.path}/listing-{self._numbers('listing-', complete=True)[-1]}")

    def row_hash(self) -> Column:
        """A hash of all columns of a row."""
        # Nulls don't change a hash, so where they are is hashed too.
        columns = self.schema.names
        nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("0")).otherwise(F.lit("1")) for c in columns])
        return F.xxhash64(*columns, nulls)

    def summary(self, rows: DataFrame) -> DataFrame:
        """Number of rows and checksum of each part that ``rows`` would make."""
        return (rows.select(*self.by, self.part.alias("_part"), self.row_hash().cast("decimal(20,0)").alias("_hash"))
                .groupBy(*self.on).agg(F.count("*").alias("rows"), F.sum("_hash").alias("checksum")))

    def read(self, parts: DataFrame | None = None) -> DataFrame:
        """The current rows, of the given parts only if there are any; the files of others are passed over."""
        wanted = self.listing().select(*self.on, "version")
        if parts is not None:
            wanted = wanted.join(parts.select(*self.on).distinct(), self.on, "left_semi")
        # One row for each version that is still in use.
        folders = [f"{self.path}/version={r[0]}" for r in wanted.select("version").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([f for f in self.schema if f.name not in self.by]
                              + [T.StructField("version", T.LongType())] + [self.schema[c] for c in self.by]
                              + [T.StructField("_part", T.LongType())])
        stored = self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
        if parts is not None:
            # Named in the query, so that other folders are never opened. Where a change touches more, nearly all are read anyway.
            named = [r[0] for r in wanted.select("_part").distinct().limit(NAMED_PARTS + 1).collect()]
            if len(named) <= NAMED_PARTS:
                stored = stored.where(F.col("_part").isin(named))
        return stored.join(wanted, [*self.on, "version"], "left_semi").select(*self.schema.names)

    def differing(self, rows: DataFrame) -> DataFrame:
        """Parts in which this table differs from what it would hold with ``rows``; only its listing is read."""
        new = self.summary(rows).withColumnsRenamed({"rows": "_rows", "checksum": "_checksum"})
        same = F.col("rows").eqNullSafe(F.col("_rows")) & F.col("checksum").eqNullSafe(F.col("_checksum"))
        return self.listing().where("rows > 0").join(new, self.on, "full_outer").where(~same).select(*self.on)

    def within(self, rows: DataFrame, parts: DataFrame) -> DataFrame:
        """Those of ``rows`` that belong to the given parts."""
        return rows.withColumn("_part", self.part).join(parts, self.on, "left_semi").select(*self.schema.names)

    def replace(self, rows: DataFrame, parts: DataFrame | None = None) -> None:
        """Let the given parts hold ``rows`` and nothing else; without ``parts``, the whole table.

        ``parts`` should be a stored table, as it is read again after the rows are written.
        """
        number = max([-1, *self._numbers("version="), *self._numbers("listing-")]) + 1
        folder = f"{self.path}/version={number}"
        # Parts are cut into several files where they are large, and small ones share a task.
        placed = rows.select(*self.schema.names, self.part.alias("_part")).hint("rebalance", *self.on)
        write_table(placed, folder, partition_by=self.on)
        schema = T.StructType([f for f in self.schema if f.name not in self.by] + [self.schema[c] for c in self.by]
                              + [T.StructField("_part", T.LongType())])
        made = self.summary(self.spark.read.schema(schema).parquet(folder)).withColumn("version", F.lit(number).cast("long"))
        if parts is not None:
            gone = parts.select(*self.on).distinct()
            made = made.unionByName(self.listing().join(gone, self.on, "left_anti"))
        write_table(made.select(*self.on, "version", "rows", "checksum").coalesce(1), f"{self.path}/listing-{number}")

    def update(self, hit: Column, values: dict[str, Column], work_dir: str) -> int:
        """Set columns of the rows where ``hit`` holds, from their old values; returns how many rows changed.

        Keys and the columns in ``by`` can't be changed. Only parts with such rows are written.
        """
        found = self.read().where(hit).groupBy(*self.by, self.part.alias("_part")).count()
        write_table(found, f"{work_dir}/touched")
        touched = self.spark.read.schema(found.schema).parquet(f"{work_dir}/touched")
        changed = touched.agg(F.sum("count")).first()[0] or 0
        if changed:
            new = {c: F.when(hit, v).otherwise(F.col(c)).cast(self.schema[c].dataType).alias(c) for c, v in values.items()}
            self.replace(self.read(touched).select(*[new.get(c, F.col(c)) for c in self.schema.names]), touched)
        return changed
