"""Streaming jobs fed in several micro-batches, with late and re-sent rows,
equal their batch forms."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from depotlens.plans import changes
from depotlens.sources.schemas import IMAGE_FIELDS, SCHEMAS
from depotlens.streaming import jobs, state
from tests.seed import RENTALS, write_seed


def _append(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def _img(rid, **kw):
    r = next(x for x in RENTALS if x[0] == rid)
    img = dict(zip(IMAGE_FIELDS, r[1:7]))
    img.update(kw)
    return img


def _ch(seq, op, rid, before, after):
    return (seq, op, rid, dt.datetime(2025, 10, 5) + dt.timedelta(minutes=seq), "site_hq", before, after)


LOG = [
    _ch(1, "U", 7, _img(7), _img(7, vehicle_id=4)),
    _ch(2, "D", 10, _img(10), None),
    _ch(3, "I", 11, None, _img(1, vehicle_id=2, start_date=dt.date(2025, 10, 4), end_date=dt.date(2025, 10, 9))),
    _ch(4, "U", 8, _img(8), _img(8, end_date=dt.date(2025, 10, 4))),
    _ch(5, "U", 11, _img(1, vehicle_id=2), _img(1, vehicle_id=5, start_date=dt.date(2025, 10, 5),
                                                 end_date=dt.date(2025, 10, 5))),
    _ch(6, "D", 3, _img(3), None),
]


def test_change_streams_with_late_and_repeated_changes(spark, table_root):
    write_seed(table_root, status="Maintenance")
    table_root("rental_change", LOG)
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Batch order 4..6, then 1..3 (late), then a repeat of 2 and 5.
    _append(spark, src, "rental_change", LOG[3:])
    _append(spark, src, "rental_change", LOG[:3])
    _append(spark, src, "rental_change", [LOG[1], LOG[4]])
    as_of = dt.date(2025, 10, 5)
    batch = {r.vehicle_id: r.status for r in changes.apply_rental_changes(spark, table_root.root, as_of=as_of).collect()}
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = {r.vehicle_id: r.status for r in jobs.stream_vehicle_status(
        spark, table_root.root, as_of=as_of, out_dir=out, source_dir=src, max_files=1).collect()}
    assert streamed == batch
    table_batch = sorted(tuple(r) for r in changes.rental_table_after_changes(spark, table_root.root).collect())
    table_stream = sorted(tuple(r) for r in jobs.stream_rental_upserts(
        spark, table_root.root, source_dir=src, max_files=1).collect())
    assert table_stream == table_batch


def test_daily_payments_stream_counts_each_payment_once(spark, table_root):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2025, 3, 1, 10)
    p = [(1, 1, D("10"), t, "Card", "site_hq"), (2, 2, D("5"), t, "Cash", "site_hq"),
         (3, 3, D("-2"), t + dt.timedelta(days=1), "Card", "site_north")]
    late = (4, 4, D("7"), t - dt.timedelta(days=300), "Card", "site_hq")
    _append(spark, src, "rental_payment", p)
    _append(spark, src, "rental_payment", [p[0], late])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {(r.site, r.pay_date): (r.payment_count, r.total_amount) for r in
           jobs.stream_daily_payments(spark, table_root.root, out_dir=out, source_dir=src, max_files=1).collect()}
    assert got == {("site_hq", dt.date(2025, 3, 1)): (2, D("15")), ("site_north", dt.date(2025, 3, 2)): (1, D("-2")),
                   ("site_hq", late[3].date()): (1, D("7"))}


def test_invoice_totals_are_stored_as_changes(spark, table_root, monkeypatch):
    """Many small batches give the plain sums, write only what they touch, and survive a merge that was cut off."""
    monkeypatch.setattr(state.ChangeState.__init__, "__defaults__", (2,))
    table_root("invoice", [(i, None) for i in range(50)])
    src, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    t, sums = dt.datetime(2025, 3, 1), {i: D(0) for i in range(50)}
    for k in range(7):
        if k == 5:
            # A merge that stopped before it was complete.
            spark.range(3).write.parquet(f"{out}/state/totals/base-4")
            os.remove(f"{out}/state/totals/base-4/_SUCCESS")
        rows = [(k % 3, D(k + 1), t), (k % 3, D(k + 1), t), (40 + k, D(-1), t), (99, D(5), t), (None, D(5), t), (1, None, t)]
        _append(spark, src, "invoice_line", rows)
        for i, amount, _ in rows:
            if i in sums and amount is not None:
                sums[i] += amount
        got = jobs.stream_bill_totals(spark, table_root.root, out_dir=out, source_dir=src, max_files=1)
        assert {r.invoice_id: r.total for r in got.collect()} == sums
    written = [spark.read.parquet(f"{out}/state/totals/changes-{k}").count() for k in range(7)]
    assert max(written) <= 3 and os.path.exists(f"{out}/state/totals/base-4/_SUCCESS")
    audit = spark.read.parquet(f"{out}/invoice_audit").where("invoice_id = 0").orderBy("epoch").collect()
    assert [(a.old_total, a.new_total) for a in audit] == [(0, 2), (2, 10), (10, 24)]


def test_vehicles_come_back_without_a_change(spark, table_root):
    """Late and repeated changes correct earlier days, and time alone frees a vehicle."""
    write_seed(table_root)
    src, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    run = lambda day: {(r.vehicle_id, r.changed_on.isoformat(), r.status[0]) for r in jobs.stream_vehicle_returns(
        spark, table_root.root, as_of=day, out_dir=out, source_dir=src, max_files=1).collect()}
    _append(spark, src, "rental_change", LOG[3:])
    assert (3, "2025-08-20", "U") not in run(dt.date(2025, 10, 4))  # its rental was deleted
    _append(spark, src, "rental_change", LOG[:3])
    _append(spark, src, "rental_change", [LOG[1], LOG[4]])
    early, late = run(dt.date(2025, 10, 7)), run(dt.date(2025, 10, 8))
    # Rental 7 moved from vehicle 1 to vehicle 4 and ends on 7 October.
    assert late - early == {(4, "2025-10-08", "A")}
    assert {x for x in late if x[0] in (1, 5)} == {
        (1, "2025-09-01", "U"), (1, "2025-09-06", "A"), (5, "2025-09-01", "U"), (5, "2025-09-04", "A"), (5, "2025-10-05", "U"), (5, "2025-10-06", "A")}
