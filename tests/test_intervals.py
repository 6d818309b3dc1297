"""Overlapping day ranges and double bookings against row-by-row models. All rentals are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from depotlens.operators.intervals import _level, _nodes, keep_first, merge_ranges, overlaps
from depotlens.plans import timelines
from tests.seed import BOOKED, RENTALS, RENTERS, STAFF, VEHICLES

DAY = dt.date(2025, 1, 1)
FOREVER = dt.date(9999, 12, 31)


def ranges(rng: random.Random, n: int) -> list[tuple]:
    """A third of all ranges have the key 1, some last forever."""
    out = []
    for i in range(n):
        start = DAY + dt.timedelta(rng.randrange(400))
        end = FOREVER if rng.random() < 0.01 else start + dt.timedelta(int(rng.expovariate(0.2)) - (rng.random() < 0.05))
        out.append((i, 1 if i % 3 == 0 else rng.randrange(2, 12), start, end))
    return out


def share(a: tuple, b: tuple) -> bool:
    return a[1] == b[1] and a[2] <= a[3] and b[2] <= b[3] and a[2] <= b[3] and b[2] <= a[3]


def test_overlaps(spark):
    rows = ranges(random.Random(1), 400)
    rows += [(1000, 1, dt.date(1, 1, 1), FOREVER), (1001, None, DAY, DAY), (1002, 1, None, DAY)]
    a = spark.createDataFrame(rows, "i long, k long, s date, e date")
    b = a.where("i % 2 = 0")
    got = sorted(tuple(r) for r in overlaps(a, b, "k", "s", "e").select("a.i", "b.i").collect())
    known = [r for r in rows if None not in r]
    assert got == sorted((x[0], y[0]) for x in known for y in known if y[0] % 2 == 0 and share(x, y))
    assert overlaps(a.limit(0), b, "k", "s", "e").count() == 0


def test_long_ranges_cost_few_rows(spark):
    row = spark.createDataFrame([(DAY, FOREVER)], "s date, e date")
    levels = F.array(*map(F.lit, range(3, 23)))
    sizes = row.select(F.size(_nodes("s", "e", F.array(_level("s", "e")))), F.size(_nodes("s", "e", F.filter(
        levels, lambda level: level >= _level("s", "e"))))).first()
    assert max(sizes) <= 4


def greedy(rows: list[tuple]) -> dict[int, int | None]:
    """``rows`` are (id, key, start, end) in the order of booking; who blocks each."""
    kept, out = [], {}
    for r in rows:
        rivals = [k for k in kept if share(k, r)]
        out[r[0]] = rivals[0][0] if rivals else None
        if not rivals:
            kept.append(r)
    return out


def test_keep_first(spark):
    for seed in range(3):
        rng = random.Random(seed)
        rows = [r for r in ranges(rng, 500) if r[2] <= r[3]]
        df = spark.createDataFrame([(*r, place) for place, r in enumerate(rows)], "i long, k long, s date, e date, place long")
        got = {r.order.i for r in keep_first(df, "k", "s", "e", F.struct("place", "i")).collect()}
        assert got == {i for i, by in greedy(rows).items() if by is None}


def test_merged_ranges(spark):
    rows = ranges(random.Random(9), 300)
    got = {(r.key, r.start, r.end) for r in merge_ranges(spark.createDataFrame(rows, "i long, k long, s date, e date"), "k", "s", "e").collect()}
    expected = set()
    for key in {r[1] for r in rows}:
        at = None
        for _, _, start, end in sorted((r for r in rows if r[1] == key and r[2] <= r[3]), key=lambda r: r[2:]):
            if at and (start - at[1]).days <= 1:
                at = (at[0], max(at[1], end))
            else:
                expected |= {(key, *at)} if at else set()
                at = (start, end)
        expected.add((key, *at))
    assert got == expected


def test_jobs_move_to_free_days(spark, table_root):
    table_root("depot_staff", STAFF)
    table_root("renter", RENTERS)
    table_root("fleet_vehicle", [(*v, "Available") for v in VEHICLES])
    table_root("rental_contract", [(*r, BOOKED) for r in RENTALS])
    job = lambda i, vehicle, day: (i, vehicle, 2, day, Decimal(5), None)
    table_root("service_job", [job(1, 1, dt.date(2025, 9, 1)), job(2, 1, dt.date(2025, 9, 5)), job(3, 1, dt.date(2025, 9, 6)),
                               job(4, 2, dt.date(2025, 9, 15)), job(5, 99, dt.date(2025, 9, 1))])
    out = f"{table_root.root}/out"
    got = timelines.clear_service_clashes(spark, table_root.root, as_of=dt.date(2025, 9, 2), out_dir=out).collect()
    assert {(r.job_id, r.new_date) for r in got} == {(2, dt.date(2025, 9, 6)), (4, dt.date(2025, 9, 19))}
    dates = {r.job_id: r.job_date for r in spark.read.parquet(f"{out}/service_job").collect()}
    assert dates == {1: dt.date(2025, 9, 1), 2: dt.date(2025, 9, 6), 3: dt.date(2025, 9, 6), 4: dt.date(2025, 9, 19), 5: dt.date(2025, 9, 1)}
