"""Monthly revenue and service gaps against plain-Python models over small
hand-built tables with awkward rows. Names and numbers are made up for the
tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from depotlens.plans import reports

STAFF = [(1, "Staff One", "Clerk", None, None), (2, "Staff Two", "Mechanic", None, None)]
RENTERS = [(1, "Renter One", "LIC-1", None, None, "North"), (2, "Renter Two", "LIC-2", None, None, "South")]
VEHICLES = [(1, "Corolla", "Toyota", "Sedan", D("30.00"), "Available"),
            (2, "RAV4", "Toyota", "SUV", D("50.00"), "Available"),
            (3, "CR-V", "Honda", "suv ", D("55.00"), "Available")]
BOOKED = dt.datetime(2023, 12, 1, 9, 0)


def _day(y, m, d):
    return dt.date(y, m, d)


def test_rental_revenue_by_month_against_day_walk(spark, table_root):
    rentals = [
        # Spans the end of January, all of a leap February and two days of March.
        (1, 1, 1, 1, _day(2024, 1, 30), _day(2024, 3, 2), D("990.00"), BOOKED),
        # Crosses a year end.
        (2, 2, 2, 1, _day(2023, 12, 30), _day(2024, 1, 2), D("200.00"), BOOKED),
        # Same type as vehicle 2 once trimmed and upper-cased.
        (3, 1, 3, 2, _day(2024, 2, 10), _day(2024, 2, 10), D("55.00"), BOOKED),
        # Unpaid one-month rental.
        (4, 2, 1, 2, _day(2024, 4, 1), _day(2024, 4, 30), D("900.00"), BOOKED),
        # Rejected: unknown vehicle, ends before it starts, negative cost.
        (5, 1, 99, 1, _day(2024, 1, 5), _day(2024, 1, 6), D("10.00"), BOOKED),
        (6, 1, 1, 1, _day(2024, 1, 9), _day(2024, 1, 8), D("10.00"), BOOKED),
        (7, 1, 2, 1, _day(2024, 1, 9), _day(2024, 1, 9), D("-1.00"), BOOKED),
    ]
    # Rental 2 delivered twice.
    rentals.append(rentals[1])
    payments = [
        (10, 1, D("500.00"), dt.datetime(2024, 1, 31, 23, 59), "Card", "site_hq"),
        (11, 1, D("490.00"), dt.datetime(2024, 3, 1, 0, 0), "Cash", "site_north"),
        (12, 2, D("200.00"), dt.datetime(2024, 1, 2, 8, 0), "Card", "site_south"),
        (13, 3, D("55.00"), dt.datetime(2024, 2, 10, 12, 0), "Card", "site_hq"),
        # A negative amount, a payment of a rejected rental and one of no rental.
        (14, 3, D("-5.00"), dt.datetime(2024, 2, 11, 12, 0), "Card", "site_hq"),
        (15, 5, D("10.00"), dt.datetime(2024, 1, 6, 12, 0), "Card", "site_hq"),
        (16, 77, D("10.00"), dt.datetime(2024, 1, 6, 12, 0), "Card", "site_hq"),
    ]
    # Payment 12 delivered twice.
    payments.append(payments[2])
    table_root("depot_staff", STAFF)
    table_root("renter", RENTERS)
    table_root("fleet_vehicle", VEHICLES)
    table_root("rental_contract", rentals)
    table_root("rental_payment", payments)
    table_root("service_job", [])

    type_of = {v[0]: v[3].strip().upper() for v in VEHICLES}
    accepted = {r[0]: r for r in rentals if r[2] in type_of and r[5] >= r[4] and r[6] >= 0}
    want = defaultdict(lambda: [0, 0, 0, D("0")])
    for _, _, vehicle, _, start, end, *_ in accepted.values():
        day = start
        while day <= end:
            want[(day.replace(day=1), type_of[vehicle])][0] += 1
            day += dt.timedelta(days=1)
        want[(start.replace(day=1), type_of[vehicle])][1] += 1
    for pid, rid, amount, paid_at, *_ in {p[0]: p for p in payments}.values():
        if rid in accepted and amount >= 0:
            cell = want[(paid_at.date().replace(day=1), type_of[accepted[rid][2]])]
            cell[2] += 1
            cell[3] += amount

    got = reports.rental_revenue_by_month(spark, table_root.root).collect()
    assert [(r.month, r.vehicle_type) for r in got] == sorted(want)
    assert {(r.month, r.vehicle_type): [r.rental_days, r.rentals_started, r.payments, r.revenue]
            for r in got} == dict(want)
    feb = {r.vehicle_type: r for r in got if r.month == _day(2024, 2, 1)}
    assert feb["SEDAN"].rental_days == 29 and feb["SEDAN"].rentals_started == 0
    assert feb["SUV"].rental_days == 1 and feb["SUV"].revenue == D("55.00")


def test_job_gap_days_against_sorted_walk(spark, table_root):
    rng = random.Random(7)
    jobs, job_id = [], 0
    # Vehicle 1 holds most jobs, spread over four years so the ordered scan
    # splits its days across many buckets; vehicle 2 has a handful.
    for vehicle, n in [(1, 400), (2, 6)]:
        for _ in range(n):
            job_id += 1
            day = _day(2021, 1, 1) + dt.timedelta(days=rng.randrange(4 * 365))
            jobs.append((job_id, vehicle, 2, day, D(rng.randrange(0, 500)), None))
    # Two jobs on one day, and rows the job filter rejects: a negative and a
    # null cost, an unknown vehicle and an unknown staff member.
    jobs += [(9001, 2, 1, _day(2022, 6, 1), D("10.00"), "oil"),
             (9002, 2, 2, _day(2022, 6, 1), D("15.00"), "tyres"),
             (9003, 2, 2, _day(2020, 1, 1), D("-1.00"), None),
             (9004, 2, 2, _day(2019, 1, 1), None, None),
             (9005, 42, 2, _day(2022, 1, 1), D("5.00"), None),
             (9006, 1, 7, _day(2018, 1, 1), D("5.00"), None)]
    table_root("depot_staff", STAFF)
    table_root("fleet_vehicle", VEHICLES)
    table_root("service_job", jobs)

    per_day = defaultdict(lambda: [0, D("0")])
    for _, vehicle, staff, day, cost, _ in jobs:
        if vehicle in {1, 2, 3} and staff in {1, 2} and cost is not None and cost >= 0:
            per_day[(vehicle, day)][0] += 1
            per_day[(vehicle, day)][1] += cost
    want, last = {}, {}
    for vehicle, day in sorted(per_day):
        prev = last.get(vehicle)
        want[(vehicle, day)] = (*per_day[(vehicle, day)], prev, (day - prev).days if prev else None)
        last[vehicle] = day

    got = {(r.vehicle_id, r.job_date): (r.jobs, r.cost, r.previous_job_date, r.gap_days)
           for r in reports.job_gap_days(spark, table_root.root).collect()}
    assert got == want
    assert got[(2, _day(2022, 6, 1))][:2] == (2, D("25.00"))
