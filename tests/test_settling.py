"""Nearest neighbours and settled balances against plain models over small
hand-built rows, with crowds, poles and one renter who holds most rentals.
All names, places and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal as D

from depotlens.operators import spatial
from depotlens.plans import timelines


def _km(a, b) -> float:
    (lon1, lat1), (lon2, lat2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h))), 6)


def test_nearest_others_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spatial, "MOST_IN_CELL", 8)
    rng = random.Random(1)
    places = [(30.06 + rng.gauss(0, 0.01), -1.95 + rng.gauss(0, 0.01)) for _ in range(60)]
    places += [(30.06, -1.95)] * 25  # many at one place
    places += [(0.0, 90.0), (120.0, 90.0), (-90.0, 89.9), (0.0, -90.0), (180.0, 10.0), (-180.0, 10.0), (179.9, 10.1), (-60.0, -40.0)]
    places += [(10.0, 1.0), (10.0, -1.0), (11.0, 0.0), (9.0, 0.0), (10.0, 0.0)]  # ties
    ids = rng.sample(range(1_000), len(places))
    points = dict(zip(ids, places))
    table = spark.createDataFrame([(i, *p) for i, p in points.items()] + [(-1, None, 1.0), (-2, float("nan"), 1.0)],
                                  "id long, lon double, lat double")
    got = {}
    for r in spatial.nearest_others(table, "id", 3).collect():
        got.setdefault(r.id, {})[r.rank] = (r.distance_km, r.other_id)
    assert set(got) == set(points)
    for i, p in points.items():
        want = sorted((_km(p, q), j) for j, q in points.items() if j != i)[:3]
        assert [got[i][n] for n in (1, 2, 3)] == [(w[0], w[1]) for w in want]


def test_few_points_have_all_others_as_neighbours(spark):
    table = spark.createDataFrame([(1, 0.0, 0.0), (2, 180.0, 0.0)], "id long, lon double, lat double")
    assert {(r.id, r.rank, r.other_id) for r in spatial.nearest_others(table, "id", 3).collect()} == {(1, 1, 2), (2, 1, 1)}
    assert spatial.nearest_others(table.limit(0), "id", 3).count() == 0


def test_overpayments_pay_debts_in_order(spark, table_root):
    rng, day = random.Random(2), dt.date(2025, 1, 1)
    rentals, payments, balance = [], [], {}
    for i in range(300):
        cost, paid = rng.choice([None, D(rng.randrange(0, 90))]), [D(rng.randrange(1, 60)) for _ in range(rng.randrange(3))]
        renter = 1 if rng.random() < 0.6 else rng.randrange(2, 30)
        booked = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(50))
        rentals.append((i, renter, 1, 1, day, day, cost, booked))
        payments += [(1_000 * i + n, i, p, booked, "Card", "site_hq") for n, p in enumerate(paid)]
        balance[i] = (cost or 0) - sum(paid)
    table_root("rental_contract", rentals + rentals[:20])
    table_root("rental_payment", payments + payments[:20] + [(-1, 9_999, D(5), dt.datetime(2025, 1, 1), "Card", "site_hq")])
    want, left = set(), dict(balance)
    for renter in {r[1] for r in rentals}:
        order = [r[0] for r in sorted((r for r in rentals if r[1] == renter), key=lambda r: (r[7], r[0]))]
        for debt in (i for i in order if balance[i] > 0):
            for credit in (i for i in order if balance[i] < 0):
                if passed := min(left[debt], -left[credit]):
                    want.add((renter, credit, debt, passed))
                    left[debt] -= passed
                    left[credit] += passed
    out = f"{table_root.root}/out"
    assert {tuple(r) for r in timelines.offset_overpayments(spark, table_root.root, out_dir=out).collect()} == want
    stored = spark.read.parquet(f"{out}/rental_balance")
    assert {r.rental_id: r.balance for r in stored.collect()} == left and stored.count() == len(left)
