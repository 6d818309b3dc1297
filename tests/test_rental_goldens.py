"""Reports, maintenance edits and availability rules on the seed rentals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from depotlens.plans import changes, reports
from depotlens.sources.schemas import IMAGE_FIELDS
from tests.seed import RENTALS, write_seed


@pytest.fixture()
def seed_root(table_root):
    write_seed(table_root)
    table_root("rental_change", [])
    return table_root.root


def test_vehicle_utilization(spark, seed_root):
    rows = reports.vehicle_utilization(spark, seed_root).collect()
    assert [r.vehicle_id for r in rows] == [1, 2, 3, 4, 5]
    assert [r.rented_days for r in rows] == [12, 6, 9, 4, 11]
    assert [r.utilization_pct for r in rows] == [D("22.22"), D("11.11"), D("16.67"), D("7.41"), D("20.37")]
    assert rows[0].label == "Toyota Corolla"


def test_utilization_edges(spark, table_root):
    write_seed(table_root)
    # An idle vehicle, a vehicle with no make, and two overlapping rentals.
    spark.createDataFrame([(6, "Hiace", None, "Van", D("40.00"), "Available")],
                          spark.read.parquet(f"{table_root.root}/fleet_vehicle.parquet").schema) \
        .write.mode("append").parquet(f"{table_root.root}/fleet_vehicle.parquet")
    rows = {r.vehicle_id: r for r in reports.vehicle_utilization(spark, table_root.root).collect()}
    assert rows[6].rented_days == 0 and rows[6].utilization_pct == D("0.00") and rows[6].label is None


def test_revenue_and_financials(spark, seed_root):
    by_type = [(r.vehicle_type, r.rentals_count, r.total_revenue)
               for r in reports.revenue_by_type(spark, seed_root).collect()]
    assert by_type == [("SUV", 4, D("905.00")), ("Van", 2, D("540.00")), ("Sedan", 4, D("500.00"))]
    fin = {r.vehicle_id: (r.total_revenue, r.net) for r in reports.vehicle_financials(spark, seed_root).collect()}
    assert fin == {1: (D("360.00"), D("240.00")), 2: (D("300.00"), D("0.00")), 3: (D("540.00"), D("340.00")),
                   4: (D("140.00"), D("-10.00")), 5: (D("605.00"), D("355.00"))}
    assert spark.table("vehicle_financials").count() == 5


def test_top_maintenance_staff(spark, seed_root):
    top = reports.top_maintenance_staff(spark, seed_root).collect()
    assert [(r.staff_id, r.total_maintenance_cost) for r in top] == [(2, D("1020.00"))]


def test_reschedule_then_flag(spark, seed_root, tmp_path):
    today = dt.date(2025, 10, 20)
    out = str(tmp_path / "resched")
    moved = changes.reschedule_service_jobs(spark, seed_root, job_ids=[3], as_of=today, out_dir=out).collect()
    assert [(r.job_id, r.job_date, r.cost, r.description) for r in moved] == [
        (3, today, D("220.00"), "Service 3 (updated)")]
    nxt = {r.job_id: r for r in spark.read.parquet(f"{out}/service_job").collect()}
    assert nxt[3].cost == D("220.00") and nxt[1].cost == D("120.00") and len(nxt) == 5
    flagged = {r.vehicle_id: r.status for r in
               changes.flag_vehicles_in_service(spark, seed_root, as_of=dt.date(2025, 9, 5), job_ids=[3]).collect()}
    assert flagged == {1: "Available", 2: "Available", 3: "Maintenance", 4: "Available", 5: "Available"}


def _image(rental_id, **changes_):
    r = next(x for x in RENTALS if x[0] == rental_id)
    img = dict(zip(IMAGE_FIELDS, r[1:7]))
    img.update(changes_)
    return img


def _change(op, rental_id, before=None, after=None, seq=1):
    return (seq, op, rental_id, dt.datetime(2025, 10, 5, 12), "site_hq", before, after)


STATUS_CASES = [
    ("insert december rental", _change("I", 11, None, dict(zip(IMAGE_FIELDS, (3, 2, 1, dt.date(2025, 12, 1),
                                                                              dt.date(2025, 12, 3), D("150.00")))),),
     {2: "Unavailable"}),
    ("move rental 7 to vehicle 4", _change("U", 7, _image(7), _image(7, vehicle_id=4)),
     {1: "Available", 4: "Unavailable"}),
    ("move rental 1 to vehicle 4", _change("U", 1, _image(1), _image(1, vehicle_id=4)), {4: "Unavailable"}),
    ("extend rental 5", _change("U", 5, _image(5), _image(5, end_date=dt.date(2025, 10, 5))), {2: "Unavailable"}),
    ("end rental 8 early", _change("U", 8, _image(8), _image(8, end_date=dt.date(2025, 10, 4))), {3: "Available"}),
    ("end rental 3 later", _change("U", 3, _image(3), _image(3, end_date=dt.date(2025, 8, 26))), {}),
    ("delete rental 10", _change("D", 10, _image(10), None), {5: "Available"}),
    ("delete rental 6", _change("D", 6, _image(6), None), {}),
]


@pytest.mark.parametrize("case,change,expected", STATUS_CASES, ids=[c[0] for c in STATUS_CASES])
def test_status_cases(spark, table_root, case, change, expected):
    write_seed(table_root, status="Maintenance")
    table_root("rental_change", [change])
    got = {r.vehicle_id: r.status for r in
           changes.apply_rental_changes(spark, table_root.root, as_of=dt.date(2025, 10, 5)).collect()}
    want = {v: expected.get(v, "Maintenance") for v in range(1, 6)}
    assert got == want


@pytest.mark.parametrize("rental_id", [10, 6])
def test_delete_takes_payment_with_it(spark, table_root, rental_id):
    write_seed(table_root)
    table_root("rental_change", [_change("D", rental_id, _image(rental_id), None)])
    left = {r.payment_id for r in changes.payments_after_changes(spark, table_root.root).collect()}
    assert left == set(range(1, 11)) - {rental_id}
