"""Reference SQL fragments shared by the plans' own reference queries.

The reference queries are plain SQL over views named after the stored tables;
the test suite runs them in DuckDB and compares their rows with the Spark
plans.
"""

# Accepted rentals: distinct rows with a non-negative cost, ordered dates and
# existing renter, vehicle and staff member.
ACCEPTED_RENTALS_SQL = """
accepted AS (
  SELECT DISTINCT * FROM rental_contract
  WHERE total_cost IS NOT NULL AND total_cost >= 0 AND end_date >= start_date
    AND renter_id IN (SELECT renter_id FROM renter)
    AND vehicle_id IN (SELECT vehicle_id FROM fleet_vehicle)
    AND staff_id IN (SELECT staff_id FROM depot_staff)
)"""

# Payments of accepted rentals: distinct rows with a non-negative amount.
ACCEPTED_PAYMENTS_SQL = """
paid AS (
  SELECT DISTINCT * FROM rental_payment
  WHERE amount >= 0 AND rental_id IN (SELECT rental_id FROM accepted)
)"""

# Accepted maintenance jobs.
ACCEPTED_JOBS_SQL = """
jobs AS (
  SELECT * FROM service_job
  WHERE cost IS NOT NULL AND cost >= 0
    AND vehicle_id IN (SELECT vehicle_id FROM fleet_vehicle)
    AND staff_id IN (SELECT staff_id FROM depot_staff)
)"""
