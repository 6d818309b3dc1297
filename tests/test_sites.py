"""Tables at several sites, validated loads counted by hand, and estimates against exact values."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from depotlens.plans import changes, clinics, estimates, sites
from depotlens.plans.sql_common import ACCEPTED_JOBS_SQL, ACCEPTED_RENTALS_SQL
from depotlens.sources.schemas import SCHEMAS
from depotlens.sources.sites import remote_append, remote_scan
from depotlens.sources.tables import read_table
from tests.reference import duckdb_rows
from tests.seed import BOOKED, RENTALS, RENTERS, write_seed


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_rentals_of_another_site(spark, small_root, table_root, out):
    table_root("renter", RENTERS)
    there = {"root": out}
    rows = spark.createDataFrame([(*r, BOOKED) for r in RENTALS], read_table(spark, small_root, "rental_contract").schema)
    remote_append(rows.where("rental_id <= 5"), there, "rental_contract")
    remote_append(rows.where("rental_id > 5"), there, "rental_contract")
    assert remote_scan(spark, there, "rental_contract").count() == 10
    got = {r.rental_id for r in sites.cross_site_rentals(spark, table_root.root, rental_site=there).collect()}
    assert got == {r[0] for r in RENTALS if r[1] % 2}


def test_sites_hold_each_row_once(spark, small_root, out):
    first = sites.distribute_to_sites(spark, small_root, out_dir=out).collect()
    again = sites.distribute_to_sites(spark, small_root, out_dir=out).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    roots = [f"{out}/sites/North", f"{out}/sites/South", f"{out}/remainder"]
    for name in ("renter", "rental_contract", "rental_payment"):
        source = read_table(spark, small_root, name).distinct()
        held = [read_table(spark, r, name) for r in roots]
        both = held[0].union(held[1]).union(held[2])
        assert both.exceptAll(source).isEmpty() and source.exceptAll(both).isEmpty()


def test_a_renter_who_moved_stays_at_one_site(spark, table_root, out):
    write_seed(table_root)
    sites.distribute_to_sites(spark, table_root.root, out_dir=out)
    moved = [(*r[:5], "South" if r[0] == 1 else r[5]) for r in RENTERS]
    new = (99, 1, 1, 3, dt.date(2025, 12, 1), dt.date(2025, 12, 2), D("60.00"), BOOKED)
    later = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in (("renter", moved), ("rental_contract", [*[(*r, BOOKED) for r in RENTALS], new])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{later}/{name}.parquet")
    spark.read.parquet(f"{table_root.root}/rental_payment.parquet").write.parquet(f"{later}/rental_payment.parquet")
    placed = sites.distribute_to_sites(spark, later, out_dir=out).collect()
    assert len({(r.table_name, r.row_key) for r in placed}) == len(placed) == len(RENTERS) + 2 * len(RENTALS) + 1
    # Renter 1 with old and new rentals is still in the North.
    assert {r.site for r in placed if (r.table_name, r.row_key) in {("renter", 1), ("rental_contract", 1), ("rental_contract", 99)}} == {"North"}


def test_recovery_keeps_or_drops_whole_transactions(spark, small_root, out):
    pay = read_table(spark, small_root, "rental_payment").dropDuplicates(["payment_id"])
    rental = read_table(spark, small_root, "rental_contract").dropDuplicates(["rental_id"])
    lost = pay.where("site = 'site_north'")
    kept = pay.where("site <> 'site_north'")
    sites.recover_site_tables(spark, rental, kept, lost, lost.select("rental_id"), f"{out}/all")
    assert spark.read.parquet(f"{out}/all/rental_payment").exceptAll(pay).isEmpty()
    assert spark.read.parquet(f"{out}/all/rental_payment").count() == pay.count()
    left = sites.recover_site_tables(spark, rental, kept, lost, out_dir=f"{out}/none")
    assert left.join(lost, "rental_id").isEmpty()


def test_pending_writes_are_stored_resolved(spark, small_root, out):
    at = dt.datetime(2025, 1, 1)
    rental = spark.createDataFrame([(*r, BOOKED) for r in RENTALS[:2]], read_table(spark, small_root, "rental_contract").schema)
    pay = spark.createDataFrame([(1, 99, D("5"), at, "Card", "site_hq")], read_table(spark, small_root, "rental_payment").schema)
    decisions = spark.createDataFrame([(1, "commit"), (2, "rollback"), (99, "rollback")], "rental_id long, decision string")
    actions = {r.rental_id: r.action for r in sites.apply_decisions(spark, rental, pay, decisions, out).collect()}
    assert actions == {1: "payment_added", 2: "rental_removed", 99: "payments_removed"}
    assert [r.rental_id for r in spark.read.parquet(f"{out}/rental_contract").collect()] == [1]
    assert [(r.rental_id, r.amount) for r in spark.read.parquet(f"{out}/rental_payment").collect()] == [(1, D("150.00"))]


def test_estimates_near_exact_values(spark, small_root):
    typed = (f"WITH {ACCEPTED_RENTALS_SQL} SELECT vehicle_type, vehicle_id, renter_id, end_date - start_date + 1 "
             "FROM accepted JOIN fleet_vehicle USING (vehicle_id)")
    rows = duckdb_rows(small_root, typed)[1]
    types = {r[0] for r in rows}
    distinct = {r.vehicle_type: r for r in estimates.approx_renters_by_type(spark, small_root).collect()}
    lengths = {r.vehicle_type: r for r in estimates.rental_length_quantiles(spark, small_root).collect()}
    assert set(distinct) == set(lengths) == types
    for kind in types:
        mine = [r for r in rows if r[0] == kind]
        exact = len({r[2] for r in mine})
        assert distinct[kind].rentals == lengths[kind].rentals == len(mine)
        assert abs(distinct[kind].distinct_renters - exact) <= 0.05 * exact
        for q, v in ((0.5, lengths[kind].p50_days), (0.9, lengths[kind].p90_days)):
            assert v in {r[3] for r in mine}
            assert sum(r[3] < v for r in mine) <= (q + 0.01) * len(mine)
            assert sum(r[3] <= v for r in mine) >= (q - 0.01) * len(mine)
    counts = {v: sum(r[1] == v for r in rows) for v in {r[1] for r in rows}}
    frequent = {r.vehicle_id: r.rentals_estimate for r in estimates.frequent_vehicles(spark, small_root).collect()}
    assert frequent == {v: n for v, n in counts.items() if n >= 0.01 * len(rows)}


def test_origins_anywhere(spark, table_root):
    table_root("clinic", [(1, "a", (179.9995, 10.0)), (2, "b", (0.0, 89.9999)), (3, "c", None)])
    origins = spark.createDataFrame([(1, -179.9995, 10.0), (2, 180.0, 89.9999), (3, 5.0, 5.0), (4, None, 1.0),
                                     (5, float("nan"), 1.0)], "origin_id long, lon double, lat double")
    got = {(r.origin_id, r.clinic_id) for r in clinics.clinics_near_origins(spark, table_root.root, origins=origins).collect()}
    assert got == {(1, 1), (2, 2), (3, None), (4, None), (5, None)}


def test_closed_day_agrees_with_its_parts(spark, small_root, out):
    for _ in range(2):
        closed = {r.vehicle_id: r for r in changes.close_rental_day(spark, small_root, out_dir=out).collect()}
    status = {r.vehicle_id: r.status for r in changes.apply_rental_changes(spark, small_root).collect()}
    assert {v: r.status for v, r in closed.items()} == status
    for name, whole in (("rental_contract", changes.rental_table_after_changes(spark, small_root)),
                        ("rental_payment", changes.payments_after_changes(spark, small_root))):
        for stored in (name, f"{name}_2"):
            table = spark.read.parquet(f"{out}/{stored}")
            assert table.exceptAll(whole).isEmpty() and table.count() == whole.count()


def test_vehicles_serviced_in_any_period(spark, data_dir, out):
    root = f"{data_dir}/sf0.01"
    got = {(r.from_month, r.to_month): r for r in estimates.maintenance_by_period(spark, root, out_dir=out).collect()}
    _, months = duckdb_rows(root, f"""WITH {ACCEPTED_JOBS_SQL}, m AS (SELECT DISTINCT CAST(date_trunc('month', job_date) AS DATE) AS m FROM jobs)
        SELECT a.m, b.m, count(*), sum(cost), count(DISTINCT vehicle_id) FROM m a JOIN m b ON a.m <= b.m
        JOIN jobs ON date_trunc('month', job_date) BETWEEN a.m AND b.m GROUP BY 1, 2""")
    assert len(got) == len(months) > 100
    for first, last, jobs, cost, vehicles in months:
        r = got[first, last]
        assert (r.job_count, r.total_cost) == (jobs, cost) and abs(r.vehicles - vehicles) <= 0.05 * vehicles
