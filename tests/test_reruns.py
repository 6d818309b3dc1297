"""Jobs that run again into one folder, streams fed in parts, and statements that touch one invoice."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from depotlens.operators.ordered import _B, _with_bucket
from depotlens.plans import changes, sites
from depotlens.sources.tables import read_table
from depotlens.streaming import jobs


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_payments_in_parts_equal_the_whole(spark, small_root, out):
    whole = {tuple(r) for r in jobs.stream_daily_payments(spark, small_root).collect()}
    pay = read_table(spark, small_root, "rental_payment")
    folder = f"{out}/in"
    for part in (3, 0, 2, 1):
        pay.where(F.col("payment_id") % 4 == part).coalesce(1).write.mode("append").parquet(folder)
        got = jobs.stream_daily_payments(spark, small_root, out_dir=f"{out}/state", source_dir=folder, max_files=1)
    assert {tuple(r) for r in got.collect()} == whole


def test_appending_again_adds_nothing(spark, small_root, out):
    changes.append_logged_rentals(spark, small_root, out_dir=out)
    before = spark.read.parquet(f"{out}/rental_contract").count()
    # Real reruns come later.
    changes.append_logged_rentals(spark, small_root, as_of=dt.datetime(2026, 2, 3), out_dir=out)
    assert spark.read.parquet(f"{out}/rental_contract").count() == before
    low = read_table(spark, small_root, "rental_contract").agg(F.min("rental_id")).first()[0] - 1
    with pytest.raises(ValueError, match="taken"):
        changes.append_logged_rentals(spark, small_root, last_id=low, out_dir=out)


def test_rental_versions_go_on(spark, small_root, out):
    first = changes.rental_table_after_changes(spark, small_root, out_dir=out)
    # A version that a stopped run left behind.
    first.limit(1).write.parquet(f"{out}/versions/rentals_2")
    again = changes.rental_table_after_changes(spark, small_root, out_dir=out)
    assert again.exceptAll(first).isEmpty() and again.count() == first.count()


def test_fragments_store_whole_rows(spark, small_root, out):
    shown = sites.fragment_renters(spark, small_root, out_dir=out)
    stored = spark.read.parquet(f"{out}/renter_fragments")
    assert shown.columns == ["renter_id", "full_name", "region", "fragment"]
    renter = read_table(spark, small_root, "renter")
    assert stored.select(*renter.columns).exceptAll(renter).isEmpty() and stored.count() == renter.count()


def test_an_outlier_leaves_ranges_balanced(spark):
    rows = spark.range(20_000).union(spark.createDataFrame([(10**15,)], "id long"))
    sizes = [r["count"] for r in _with_bucket(rows, "id", 8).groupBy(_B).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 5_000


def test_keys_part_rows_with_the_same_place(spark):
    rows = spark.range(20_000).selectExpr("id", "0 as place", "1 as n")
    sizes = [r["count"] for r in _with_bucket(rows, "place", 8, ["id"]).groupBy("_ord_bucket").count().collect()]
    assert max(sizes) < 5_000
