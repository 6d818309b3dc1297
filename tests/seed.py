"""The small rental dataset used in the goldens: five vehicles, ten rentals
in 2025, one payment per rental and five maintenance jobs. Names, licence
numbers and contact details are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D


def d(month: int, day: int) -> dt.date:
    return dt.date(2025, month, day)


STAFF = [(1, "Ana Rivers", "Clerk", "555-0101", None),
         (2, "Ben Stone", "Mechanic", "555-0102", None),
         (3, "Cleo Park", "Manager", "555-0103", None)]

RENTERS = [(i, f"Renter {i}", f"LIC-{i:04d}", None, None, "North" if i % 2 else "South") for i in range(1, 9)]

# (vehicle_id, model, make, type, daily rate)
VEHICLES = [(1, "Corolla", "Toyota", "Sedan", D("30.00")),
            (2, "RAV4", "Toyota", "SUV", D("50.00")),
            (3, "Transit", "Ford", "Van", D("60.00")),
            (4, "Civic", "Honda", "Sedan", D("35.00")),
            (5, "CR-V", "Honda", "SUV", D("55.00"))]

# (rental_id, renter, vehicle, staff, start, end, cost)
RENTALS = [(1, 1, 1, 3, d(9, 1), d(9, 5), D("150.00")),
           (2, 2, 2, 1, d(9, 3), d(9, 4), D("100.00")),
           (3, 3, 3, 2, d(8, 20), d(8, 25), D("360.00")),
           (4, 4, 4, 3, d(9, 10), d(9, 12), D("105.00")),
           (5, 5, 2, 1, d(9, 15), d(9, 18), D("200.00")),
           (6, 6, 5, 2, d(9, 1), d(9, 3), D("165.00")),
           (7, 7, 1, 3, d(10, 1), d(10, 7), D("210.00")),
           (8, 8, 3, 1, d(10, 4), d(10, 6), D("180.00")),
           (9, 1, 4, 3, d(10, 10), d(10, 10), D("35.00")),
           (10, 2, 5, 2, d(10, 5), d(10, 12), D("440.00"))]

# (job_id = vehicle_id, date, cost); all done by staff 2.
JOBS = [(1, d(8, 15), D("120.00")), (2, d(9, 20), D("300.00")), (3, d(9, 5), D("200.00")),
        (4, d(10, 1), D("150.00")), (5, d(9, 25), D("250.00"))]

BOOKED = dt.datetime(2025, 8, 1, 9, 0)


def write_seed(write, status: str = "Available") -> None:
    write("depot_staff", STAFF)
    write("renter", RENTERS)
    write("fleet_vehicle", [(*v, status) for v in VEHICLES])
    write("rental_contract", [(*r, BOOKED) for r in RENTALS])
    write("rental_payment", [(r[0], r[0], r[6], dt.datetime(2025, 10, 20), "Card", "site_hq") for r in RENTALS])
    write("service_job", [(j, j, 2, day, cost, f"Service {j}") for j, day, cost in JOBS])
