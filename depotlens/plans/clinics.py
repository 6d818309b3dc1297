"""Clinic distance, radius and nearest-neighbour questions.

Distances are haversine kilometres on a sphere of radius 6371.0088 km.
Clinics without a complete location are left out of every distance question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.operators.spatial import near_pairs, nearest, nearest_others, pairs_within, with_distance, within_radius, without_near
from depotlens.plans.hierarchy import ontology_rollup
from depotlens.sources.tables import read_table

ORIGIN_LON, ORIGIN_LAT = 30.06, -1.957


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "clinic").select(
        "clinic_id", "name", F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"))


def clinic_distance(spark: SparkSession, root: str, origin_lon: float = ORIGIN_LON,
                    origin_lat: float = ORIGIN_LAT) -> DataFrame:
    """Distance from the origin to every located clinic, unrounded."""
    return with_distance(_points(spark, root), origin_lon, origin_lat).select("clinic_id", "name", "distance_km")


# Haversine in SQL, for the reference queries: (lon, lat) against the default origin.
_HAVERSINE_SQL = ("2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(location.lat - (-1.957)) / 2), 2) "
                  "+ cos(radians(-1.957)) * cos(radians(location.lat)) * pow(sin(radians(location.lon - 30.06) / 2), 2))))")

CLINIC_DISTANCE_SQL = f"""
SELECT clinic_id, name, {_HAVERSINE_SQL} AS distance_km FROM clinic
WHERE location IS NOT NULL AND location.lon IS NOT NULL AND location.lat IS NOT NULL
"""


def clinics_within_radius(spark: SparkSession, root: str, origin_lon: float = ORIGIN_LON,
                          origin_lat: float = ORIGIN_LAT, radius_km: float = 1.0) -> DataFrame:
    """Clinics at most ``radius_km`` from the origin, compared unrounded."""
    return within_radius(_points(spark, root), origin_lon, origin_lat, radius_km).select(
        "clinic_id", "name", "distance_km")


CLINICS_WITHIN_RADIUS_SQL = f"SELECT * FROM ({CLINIC_DISTANCE_SQL}) WHERE distance_km <= 1.0"


def nearest_clinics(spark: SparkSession, root: str, origin_lon: float = ORIGIN_LON,
                    origin_lat: float = ORIGIN_LAT, k: int = 3) -> DataFrame:
    """The ``k`` nearest located clinics, ties to the lower id, ranked 1..k."""
    return nearest(_points(spark, root), origin_lon, origin_lat, k, "clinic_id").select(
        "rank", "clinic_id", "name", "distance_km")


NEAREST_CLINICS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY distance_km, clinic_id) AS INTEGER) AS rank, clinic_id, name, distance_km
FROM ({CLINIC_DISTANCE_SQL}) ORDER BY distance_km, clinic_id LIMIT 3
"""


def clinic_pairs_within(spark: SparkSession, root: str, radius_km: float = 1.0) -> DataFrame:
    """All pairs of located clinics at most ``radius_km`` apart (clinic_a < clinic_b)."""
    pairs = pairs_within(_points(spark, root), radius_km, "clinic_id")
    return pairs.select(F.col("a_id").alias("clinic_a"), F.col("b_id").alias("clinic_b"), "distance_km")


CLINIC_PAIRS_WITHIN_SQL = """
WITH p AS (SELECT clinic_id, location.lon AS lon, location.lat AS lat FROM clinic
           WHERE location IS NOT NULL AND location.lon IS NOT NULL AND location.lat IS NOT NULL),
d AS (
  SELECT a.clinic_id AS clinic_a, b.clinic_id AS clinic_b,
         2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM p a JOIN p b ON a.clinic_id < b.clinic_id
)
SELECT * FROM d WHERE distance_km <= 1.0
"""


def clinics_near_origins(spark: SparkSession, root: str, radius_km: float = 1.0,
                         origins: DataFrame | None = None) -> DataFrame:
    """Clinics at most ``radius_km`` from each origin, and origins that no clinic covers.

    ``origins`` has columns origin_id (unique), lon and lat, and may be of any
    size; by default every clinic is an origin. An origin out of reach or
    without a place has one row with NULL clinic and distance.
    """
    clinics = _points(spark, root)
    if origins is None:
        origins = clinics.select(F.col("clinic_id").alias("origin_id"), "lon", "lat")
    found = near_pairs(origins, "origin_id", clinics, "clinic_id", radius_km).select(
        F.col("a_id").alias("origin_id"), F.col("b_id").alias("clinic_id"), "distance_km").where("origin_id is not null")
    # There can be far more pairs than points, so they are returned where they are found.
    alone = without_near(origins, "origin_id", clinics, "clinic_id", radius_km)
    return found.unionByName(alone.select("origin_id"), allowMissingColumns=True)


CLINICS_NEAR_ORIGINS_SQL = """
WITH p AS (SELECT clinic_id, location.lon AS lon, location.lat AS lat FROM clinic
           WHERE location.lon IS NOT NULL AND location.lat IS NOT NULL
             AND NOT isnan(location.lon) AND NOT isnan(location.lat)),
d AS (
  SELECT a.clinic_id AS origin_id, b.clinic_id,
         2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM p a CROSS JOIN p b
)
SELECT c.clinic_id AS origin_id, d.clinic_id, d.distance_km
FROM clinic c LEFT JOIN d ON d.origin_id = c.clinic_id AND d.distance_km <= 1.0
"""


def clinic_fallbacks(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """For each clinic the ``k`` nearest others, however far, to take its patients if it closes.

    Only clinics with a valid location count. Distances are rounded to the
    millimetre, and equally near clinics go by the smaller id.
    """
    # NaN is above every bound.
    valid = F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)
    clinics = _points(spark, root).where(valid).select("clinic_id", "lon", "lat").distinct()
    return nearest_others(clinics, "clinic_id", k).select(
        F.col("id").alias("clinic_id"), "rank", F.col("other_id").alias("fallback_id"), "distance_km")


CLINIC_FALLBACKS_SQL = """
WITH p AS (SELECT DISTINCT clinic_id, location.lon AS lon, location.lat AS lat FROM clinic
           WHERE location.lon BETWEEN -180 AND 180 AND location.lat BETWEEN -90 AND 90),
d AS (
  SELECT a.clinic_id, b.clinic_id AS fallback_id,
         round(2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))), 6) AS distance_km
  FROM p a JOIN p b ON a.clinic_id <> b.clinic_id
)
SELECT clinic_id, CAST(row_number() OVER w AS INTEGER) AS rank, fallback_id, distance_km FROM d
WINDOW w AS (PARTITION BY clinic_id ORDER BY distance_km, fallback_id) QUALIFY rank <= 3
"""


def patients_near_clinic(spark: SparkSession, root: str, target_class: str = "cond:InfectiousCondition",
                         origin_lon: float = ORIGIN_LON, origin_lat: float = ORIGIN_LAT,
                         radius_km: float = 50.0, out_dir: str | None = None) -> DataFrame:
    """Patients diagnosed under ``target_class`` who are treated at a clinic
    within ``radius_km`` of the origin: (subject, clinic_id, distance_km)."""
    patients = ontology_rollup(spark, root, target_class, "hasDiagnosis", out_dir=out_dir)
    near = within_radius(_points(spark, root), origin_lon, origin_lat, radius_km).select("clinic_id", "distance_km")
    t = read_table(spark, root, "knowledge_triple")
    treated = t.where(F.col("predicate") == "treatedAt").select("subject", "object").distinct()
    return (treated.join(patients, "subject", "left_semi")
            .join(near, F.col("object") == F.concat(F.lit("clinic:"), F.col("clinic_id")))
            .select("subject", "clinic_id", "distance_km"))


PATIENTS_NEAR_CLINIC_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT subject AS s, object AS d FROM knowledge_triple WHERE predicate = 'isA'),
c(child, ancestor) AS (SELECT s, d FROM e UNION SELECT c.child, e.d FROM c JOIN e ON e.s = c.ancestor),
pts AS (SELECT DISTINCT subject FROM knowledge_triple
        WHERE predicate = 'hasDiagnosis' AND object IN (SELECT child FROM c WHERE ancestor = 'cond:InfectiousCondition')),
tr AS (SELECT DISTINCT subject, TRY_CAST(substr(object, 8) AS BIGINT) AS clinic_id FROM knowledge_triple
       WHERE predicate = 'treatedAt' AND regexp_full_match(object, 'clinic:[0-9]+')),
dist AS ({CLINIC_DISTANCE_SQL})
SELECT tr.subject, tr.clinic_id, dist.distance_km FROM tr JOIN dist ON dist.clinic_id = tr.clinic_id
WHERE tr.subject IN (SELECT subject FROM pts) AND dist.distance_km <= 50.0
"""
