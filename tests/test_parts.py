"""Tables stored in parts: a change writes only what it touches, and sites are
compared by checksums. All rows are made up for the tests."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from depotlens.plans import sites
from depotlens.sources.parts import PartTable
from depotlens.sources.schemas import KEYS

SCHEMA = "id long, kind string, amount long"


def _table(spark, rows, by=()):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(rows, SCHEMA)
    table = PartTable(spark, f"{folder}/t", df.schema, "id", by, keys_per_part=100)
    table.replace(df)
    return table, folder


def _parts(table, version):
    return glob.glob(f"{table.path}/version={version}/_part=*")


def test_one_changed_row_writes_one_part(spark):
    rows = [(i, "a", i) for i in range(1_000)] + [(5, "a", 5), (None, "n", None), (-1, None, 7)]
    table, folder = _table(spark, rows)
    assert sorted(table.read().collect(), key=str) == sorted(spark.createDataFrame(rows, SCHEMA).collect(), key=str)
    assert len(_parts(table, 0)) == 11  # the missing id lies in one of its own
    assert table.update(F.col("id") == 250, {"amount": F.col("amount") + 1}, f"{folder}/w1") == 1
    assert len(_parts(table, 1)) == 1
    assert table.update(F.col("id") == 5_000, {"amount": F.lit(0)}, f"{folder}/w2") == 0
    assert not _parts(table, 2)
    expected = [(i, k, 251 if i == 250 else a) for i, k, a in rows]
    assert sorted(map(str, map(tuple, table.read().collect()))) == sorted(map(str, expected))


def test_only_differing_parts_are_found_and_read(spark):
    rows = [(i, "a" if i % 2 else "b", i) for i in range(1_000)]
    (table, _), saved = _table(spark, rows, by=("kind",)), {}
    other = [(i, k, None if i == 123 else a) for i, k, a in rows if i != 777] + [(5_000, "b", 1)]
    other = spark.createDataFrame(other, SCHEMA)
    parts = table.differing(other)
    assert sorted(map(tuple, parts.collect())) == [("a", 1), ("a", 7), ("b", 50)]
    # Other parts aren't opened: damaged on purpose, they would fail.
    for path in glob.glob(f"{table.path}/version=0/kind=*/_part=[234]/*.parquet"):
        saved[path] = open(path, "rb").read()
        open(path, "wb").write(b"damaged")
    assert len(saved) == 6 and table.read(parts).count() == 100
    for path, content in saved.items():
        open(path, "wb").write(content)
    table.replace(table.within(other, parts), parts)
    assert table.differing(other).isEmpty() and table.read().exceptAll(other).isEmpty() and table.read().count() == 1_000


def test_a_part_can_become_empty_and_a_stopped_write_counts_for_nothing(spark):
    table, _ = _table(spark, [(1, "a", 1), (150, "a", 2)])
    rest = spark.createDataFrame([(150, "a", 2)], SCHEMA)
    # Files without a listing, as a stopped write leaves them.
    rest.withColumn("_part", F.lit(0)).write.partitionBy("_part").parquet(f"{table.path}/version=1")
    assert table.read().count() == 2
    parts = table.differing(rest)
    table.replace(table.within(rest, parts), parts)
    assert [r.id for r in table.read().collect()] == [150] and table.differing(rest).isEmpty()


def test_sites_follow_the_next_tables(spark, small_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    told = sites.sync_regional_sites(spark, small_root, out_dir=out)
    assert {r[0] for r in told.select("change").distinct().collect()} >= {"insert", "delete", "update"}
    assert sites.sync_regional_sites(spark, small_root, out_dir=out).isEmpty()
    for name, key in KEYS.items():
        if name in ("renter", "rental_contract", "rental_payment"):
            rows = spark.read.parquet(f"{out}/sites/{name}/version=0")
            table = PartTable(spark, f"{out}/sites/{name}", rows.drop("_part").schema, key, ("home",)).read()
            # No row is left at a site that it has moved away from.
            assert table.count() == table.select(key).distinct().count()
            gone = told.where((F.col("table_name") == name) & (F.col("change") == "delete"))
            assert table.join(gone, table[key] == gone["row_key"], "left_semi").isEmpty()
