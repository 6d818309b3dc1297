"""Clinic distances, medication rules, invoice totals and cross-site checks
on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from depotlens.plans import  clinics, sites
from depotlens.sources.schemas import SCHEMAS
from depotlens.sources.sites import truncate_reload
from depotlens.streaming import jobs

CLINICS = [(1, "One", (30.060, -1.957)), (2, "Two", (30.065, -1.957)), (3, "Three", (30.060, -1.949)),
           (4, "Four", (30.060, -1.967)), (5, "Five", (30.100, -1.950)), (6, "Six", None),
           (7, None, (30.061, None))]


def test_clinic_distances(spark, table_root):
    table_root("clinic", CLINICS)
    dist = {r.clinic_id: r.distance_km for r in clinics.clinic_distance(spark, table_root.root).collect()}
    assert set(dist) == {1, 2, 3, 4, 5}
    for cid, km in {1: 0.0, 2: 0.556, 3: 0.890, 4: 1.112, 5: 4.513}.items():
        assert abs(dist[cid] - km) < 0.001
    assert {r.clinic_id for r in clinics.clinics_within_radius(spark, table_root.root).collect()} == {1, 2, 3}
    near = [(r.rank, r.clinic_id) for r in clinics.nearest_clinics(spark, table_root.root).collect()]
    assert near == [(1, 1), (2, 2), (3, 3)]


def test_clinic_without_the_origin_one(spark, table_root):
    table_root("clinic", CLINICS[1:])
    assert {r.clinic_id for r in clinics.clinics_within_radius(spark, table_root.root).collect()} == {2, 3}
    assert [r.clinic_id for r in clinics.nearest_clinics(spark, table_root.root).orderBy("rank").collect()] == [2, 3, 4]


def test_pairs_across_meridian_and_pole(spark, table_root):
    table_root("clinic", [(1, "a", (179.9995, 10.0)), (2, "b", (-179.9995, 10.0)), (3, "c", (0.0, 89.9999)),
                          (4, "d", (180.0, 89.9999)), (5, "e", (12.0, 12.0)), (6, "f", (12.0, 12.0))])
    pairs = {(r.clinic_a, r.clinic_b) for r in clinics.clinic_pairs_within(spark, table_root.root).collect()}
    assert pairs == {(1, 2), (3, 4), (5, 6)}


PRESCRIPTIONS = [
    (1, 101, "Ibuprofen", D("-50"), dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 10)),
    (2, 101, "Amoxicillin", D("200"), dt.datetime(2023, 2, 1), dt.datetime(2023, 1, 1)),
    (3, 101, "Ibuprofen", D("100"), dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 10)),
    (4, 101, "Amoxicillin", D("200"), dt.datetime(2023, 2, 1), None),
    (5, 101, "Vitamin D", None, None, None),
    (6, 101, "Saline", D("10000"), None, None),
    (7, 101, "", D("1"), None, None),
    (8, 101, "x" * 81, D("1"), None, None),
]


def _lines_file(spark, folder, name, rows):
    """Append one part file of new lines to the watched folder (``name`` labels the batch)."""
    spark.createDataFrame(rows, SCHEMAS["invoice_line"]).coalesce(1).write.mode("append").parquet(folder)


def test_bill_stream_batches_and_restart(spark, table_root):
    table_root("invoice", [(1, D("0")), (2, D("0")), (3, D("7.00"))])
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2025, 1, 1)
    _lines_file(spark, src, "b1", [(1, D("100"), t)])
    _lines_file(spark, src, "b2", [(1, D("200"), t + dt.timedelta(hours=1))])
    totals = jobs.stream_bill_totals(spark, table_root.root, out_dir=out, source_dir=src, max_files=1)
    assert {r.invoice_id: r.total for r in totals.collect()} == {1: D("300"), 2: D("0"), 3: D("0")}
    # Restart: only the new file is read; nothing is counted twice.
    _lines_file(spark, src, "b3", [(2, D("150"), t + dt.timedelta(hours=2)), (None, D("5"), t), (9, D("1"), t),
                                   (2, None, t)])
    totals = jobs.stream_bill_totals(spark, table_root.root, out_dir=out, source_dir=src, max_files=1)
    assert {r.invoice_id: r.total for r in totals.collect()} == {1: D("300"), 2: D("150"), 3: D("0")}
    audit = sorted((r.invoice_id, r.old_total, r.new_total) for r in spark.read.parquet(f"{out}/invoice_audit").collect())
    assert audit == [(1, D("0"), D("100")), (1, D("100"), D("300")), (2, D("0"), D("150"))]


def test_sites_pairs_and_pending(spark, table_root):
    booked = dt.datetime(2025, 1, 1)
    table_root("renter", [(1, "Renter 1", "L1", None, None, "North")])
    table_root("fleet_vehicle", [(1, "M", "K", "Sedan", D("10"), "Available")])
    table_root("depot_staff", [(1, "S", None, None, None)])
    table_root("rental_contract", [(1001, 1, 1, 1, dt.date(2025, 1, 1), dt.date(2025, 1, 5), D("100"), booked),
                                   (2001, 1, 1, 1, dt.date(2025, 2, 1), dt.date(2025, 2, 2), D("80"), booked)])
    table_root("rental_payment", [(5001, 1001, D("100"), booked, "Card", "site_north"),
                                  (7001, 3001, D("10"), booked, "Card", "site_south")])
    states = {r.rental_id: r.state for r in sites.reconcile_sites(spark, table_root.root).collect()}
    assert states == {1001: "matched", 2001: "local_only", 3001: "remote_only"}
    verdicts = {r.rental_id: (r.accepted, r.reason) for r in sites.paired_load(spark, table_root.root).collect()}
    assert verdicts == {1001: (True, None), 2001: (False, "no_payment"), 3001: (False, "no_rental")}
    from depotlens.sources.tables import read_table
    r, p = read_table(spark, table_root.root, "rental_contract"), read_table(spark, table_root.root, "rental_payment")
    decisions = spark.createDataFrame([(2001, "rollback"), (3001, "rollback")], "rental_id long, decision string")
    res = sites.resolve_pending(r, p, decisions)
    assert {x.rental_id for x in res["rental_contract"].collect()} == {1001}
    assert {x.payment_id for x in res["rental_payment"].collect()} == {5001}
    commit = spark.createDataFrame([(2001, "commit")], "rental_id long, decision string")
    added = sites.resolve_pending(r, p, commit)["rental_payment"].where("rental_id = 2001").collect()
    assert [(x.payment_id, x.amount) for x in added] == [(7002, D("80"))]


def test_fragments_cover_the_input(spark, table_root):
    table_root("renter", [(1, "a", "L1", None, None, " north "), (2, "b", "L2", None, None, "SOUTH"),
                          (3, "c", "L3", None, None, "East"), (4, "d", "L4", None, None, None)])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.renter_id: r.fragment for r in sites.fragment_renters(spark, table_root.root, out_dir=out).collect()}
    assert got == {1: "North", 2: "South", 3: None, 4: None}
    folders = {f for f in os.listdir(f"{out}/renter_fragments") if f.startswith("fragment=")}
    assert folders == {"fragment=North", "fragment=South", "fragment=__HIVE_DEFAULT_PARTITION__"}


@pytest.mark.parametrize("parallelism", [1, 3])
def test_staging_reload_keeps_every_row_whatever_the_degree(spark, table_root, tmp_path, parallelism):
    pay = SCHEMAS["rental_payment"]
    rows = [(i, i % 4, D(f"{i}.50"), dt.datetime(2025, 1, 1 + i % 28), "Card", "site_hq") for i in range(1, 41)]
    # Two identical copies stay two rows: staging does no validation.
    rows.append(rows[0])
    src = spark.createDataFrame(rows, pay).repartition(5)
    target = str(tmp_path / "staging")
    names = ["payment_id", "rental_id", "amount", "paid_at"]
    types = ["long", "long", "decimal(12,2)", "timestamp_ntz"]
    # A stale earlier load the reload must replace.
    spark.createDataFrame([(999, 9, D("1.00"), dt.datetime(2020, 1, 1))],
                          "payment_id long, rental_id long, amount decimal(12,2), paid_at timestamp_ntz") \
        .write.parquet(target)
    for _ in range(2):
        truncate_reload(src, target, names, types, parallelism)
        got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
        assert got == sorted(r[:4] for r in rows)


def test_fragment_sizes_fold_regions_and_count_accepted_rentals(spark, table_root):
    # Names and licences are made up for the test.
    renters = [(1, "A", "L1", None, None, " north"), (2, "B", "L2", None, None, "NORTH"),
               (3, "C", "L3", None, None, "South"), (4, "D", "L4", None, None, None),
               (5, "E", "L5", None, None, "East"), (6, "F", "L6", None, None, "south ")]
    booked = dt.datetime(2025, 1, 1, 9, 0)
    day = dt.date(2025, 3, 1)
    rentals = [(100 + i, 1, 1, 1, day, day, D("10.00"), booked) for i in range(30)]
    rentals += [(200, 3, 1, 1, day, day, D("10.00"), booked),
                (201, 4, 1, 1, day, day, D("10.00"), booked),
                # Rejected: a negative cost, an unknown renter.
                (202, 6, 1, 1, day, day, D("-1.00"), booked),
                (203, 99, 1, 1, day, day, D("10.00"), booked)]
    # A re-sent copy counts once.
    rentals.append(rentals[0])
    table_root("renter", renters)
    table_root("fleet_vehicle", [(1, "Corolla", "Toyota", "Sedan", D("30.00"), "Available")])
    table_root("depot_staff", [(1, "Staff One", "Clerk", None, None)])
    table_root("rental_contract", rentals)
    got = [tuple(r) for r in sites.renter_fragment_sizes(spark, table_root.root).collect()]
    assert got == [("North", 2, 1, 30), ("South", 2, 1, 1), (None, 2, 1, 1)]
