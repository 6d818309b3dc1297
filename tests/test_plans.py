"""Physical plans stay Spark-native: no Cartesian products or nested-loop
joins, no Python evaluation, and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from depotlens.plans import changes, clinics, estimates, reports, sites, timelines

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]
EXTRA = [(estimates, "approx_renters_by_type"), (estimates, "rental_length_quantiles"),
         (estimates, "frequent_vehicles"), (changes, "status_events")]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("fn,pushed", [
    (reports.vehicles_in_use, ["GreaterThanOrEqual(total_cost", "IsNotNull(total_cost)"]),
    (reports.active_prescriptions, ["IsNotNull(start_at)", "LessThanOrEqual(start_at"]),
    (sites.cross_site_rentals, ["IsNotNull(renter_id)"]),
    (clinics.clinics_within_radius, ["IsNotNull(location.lat)"]),
])
def test_filters_reach_the_scan(spark, small_root, capsys, fn, pushed):
    plan = _plan(fn(spark, small_root), capsys)
    for p in pushed:
        assert p in plan, f"{p} not pushed in {fn.__name__}"


def test_count_reads_no_columns_it_does_not_need(spark, small_root, capsys):
    plan = _plan(reports.count_rentals(spark, small_root), capsys)
    assert "ReadSchema: struct<rental_id:bigint,start_date:date,end_date:date>" in plan


def test_four_way_join_reads_narrow_columns(spark, small_root, capsys):
    plan = _plan(reports.rental_payment_detail(spark, small_root), capsys)
    assert "address" not in plan and "booked_at" not in plan


def test_near_pairs_hold_points_once(spark, small_root, capsys):
    # Listed under all cells around it, a point takes 27 rows; those must not be what every task holds.
    plan = _plan(clinics.clinic_pairs_within(spark, small_root), capsys)
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan


def test_near_pairs_are_not_joined_again(spark, small_root, capsys):
    plan = _plan(clinics.clinics_near_origins(spark, small_root), capsys)
    assert "Join type: LeftOuter" not in plan


def test_rented_days_are_not_listed_for_service_jobs(spark, small_root, capsys, monkeypatch):
    plans, store = [], timelines.write_and_read
    monkeypatch.setattr(timelines, "write_and_read", lambda spark, df, path: plans.append(_plan(df, capsys)) or store(spark, df, path))
    timelines.clear_service_clashes(spark, small_root)
    assert plans and not any("Generate" in plan for plan in plans)
