"""Set-based operators against straightforward row-by-row models."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from depotlens.functions.geo import EARTH_RADIUS_KM
from depotlens.operators.ordered import number_rows, previous_value, running_aggregate
from depotlens.operators.spatial import pairs_within
from depotlens.operators.status import final_status, status_writes
from depotlens.sources.schemas import IMAGE_FIELDS, RENTAL_CHANGE, RENTAL_CONTRACT

BASE = dt.date(2025, 1, 1)
AS_OF = BASE + dt.timedelta(days=3)


def _img(vehicle, start, length):
    s = BASE + dt.timedelta(days=start)
    return dict(zip(IMAGE_FIELDS, (1, vehicle, 1, s, s + dt.timedelta(days=length), None)))


images = st.builds(_img, st.integers(1, 3), st.integers(0, 6), st.integers(0, 3))
changes_st = st.lists(st.tuples(st.sampled_from(["I", "U", "D", "X"]), st.integers(1, 6),
                                st.none() | images, st.none() | images), min_size=1, max_size=8)
stored_st = st.dictionaries(st.integers(1, 4), images, max_size=4)


def trigger_model(stored, changes, as_of):
    """Apply changes one at a time, as the per-row trigger does."""
    table = dict(stored)
    writes = []

    def idle(v):
        return not any(r["vehicle_id"] == v and r["start_date"] <= as_of <= r["end_date"] for r in table.values())

    def write(seq, v, status):
        if v is not None:
            writes.append((seq, v, status))

    for seq, (op, rid, before, after) in enumerate(changes, start=1):
        if op not in ("I", "U", "D") or (op in ("I", "U") and after is None) or (op == "D" and before is None):
            continue
        if op == "D":
            table.pop(rid, None)
        else:
            table[rid] = after
        if op == "I":
            write(seq, after["vehicle_id"], "Unavailable")
        elif op == "U":
            bv = before["vehicle_id"] if before else None
            if after["vehicle_id"] != bv:
                write(seq, after["vehicle_id"], "Unavailable")
                if bv is not None and idle(bv):
                    write(seq, bv, "Available")
            elif after["start_date"] <= as_of <= after["end_date"]:
                write(seq, after["vehicle_id"], "Unavailable")
            elif idle(after["vehicle_id"]):
                write(seq, after["vehicle_id"], "Available")
        elif idle(before["vehicle_id"]):
            write(seq, before["vehicle_id"], "Available")
    return writes


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=stored_st, changes=changes_st)
def test_trigger_matches_row_by_row_model(spark, stored, changes):
    booked = dt.datetime(2024, 12, 1)
    rentals = spark.createDataFrame(
        [(rid, *[img[f] for f in IMAGE_FIELDS], booked) for rid, img in stored.items()], RENTAL_CONTRACT)
    log = spark.createDataFrame(
        [(seq, op, rid, dt.datetime(2025, 1, 1), "site_hq", before, after)
         for seq, (op, rid, before, after) in enumerate(changes, start=1)], RENTAL_CHANGE)
    got = sorted(tuple(r) for r in status_writes(rentals, log, AS_OF, n_buckets=3).collect())
    want = trigger_model(stored, changes, AS_OF)
    assert got == sorted(want)
    vehicles = spark.createDataFrame([(v, "Maintenance") for v in (1, 2, 3)], "vehicle_id long, status string")
    final = {r.vehicle_id: r.status for r in final_status(vehicles, spark.createDataFrame(
        want, "seq long, vehicle_id long, status string") if want else
        spark.createDataFrame([], "seq long, vehicle_id long, status string")).collect()}
    last = {v: "Maintenance" for v in (1, 2, 3)}
    for _, v, s in want:
        if v in last:
            last[v] = s
    assert final == last


def test_ordered_scans_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = [(("hot" if rng.random() < 0.4 else f"k{rng.randint(1, 20)}"), seq, rng.randint(-5, 9))
            for seq in rng.sample(range(1, 100_000), 2000)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    pdf = pd.DataFrame(rows, columns=["k", "seq", "v"]).sort_values(["k", "seq"])
    pdf["run"] = pdf.groupby("k")["v"].cumsum()
    pdf["prev_max"] = pdf.groupby("k")["v"].transform(lambda s: s.shift().cummax())
    pdf["prev"] = pdf.groupby("k")["v"].shift()
    got = running_aggregate(df, ["k"], "seq", "v", "run", "sum", True, n_buckets=7)
    got = running_aggregate(got, ["k"], "seq", "v", "prev_max", "max", False, n_buckets=5)
    got = previous_value(got, ["k"], "seq", __import__("pyspark.sql.functions", fromlist=["col"]).col("v"),
                         "prev", n_buckets=4).toPandas().sort_values(["k", "seq"])
    assert list(got["run"]) == list(pdf["run"])
    assert [None if pd.isna(x) else int(x) for x in got["prev_max"]] == \
           [None if pd.isna(x) else int(x) for x in pdf["prev_max"]]
    assert [None if pd.isna(x) else int(x) for x in got["prev"]] == \
           [None if pd.isna(x) else int(x) for x in pdf["prev"]]
    numbered = number_rows(df, "seq", "n", start=101, n_buckets=6).toPandas().sort_values("seq")
    assert list(numbered["n"]) == list(range(101, 101 + len(rows)))


def _haversine(a, b):
    (lon1, lat1), (lon2, lat2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_grid_pairs_equal_brute_force(spark):
    rng = random.Random(11)
    centres = [(30.06, -1.95), (179.995, 5.0), (-179.995, 5.0), (0.0, 89.995), (120.0, -89.995)]
    pts = []
    for i in range(400):
        lon, lat = centres[i % len(centres)]
        lon = ((lon + rng.uniform(-0.02, 0.02) + 180) % 360) - 180
        lat = max(-90.0, min(90.0, lat + rng.uniform(-0.02, 0.02)))
        pts.append((i, lon, lat))
    pts.append((400, pts[0][1], pts[0][2]))
    for km in (0.5, 2.0):
        df = spark.createDataFrame(pts, "id long, lon double, lat double")
        got = {(r.a_id, r.b_id) for r in pairs_within(df, km, "id").collect()}
        want = {(a[0], b[0]) for a in pts for b in pts
                if a[0] < b[0] and _haversine(a[1:], b[1:]) <= km}
        assert got == want and (0, 400) in got
