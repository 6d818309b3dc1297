"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""
from depotlens.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector

__all__ = [
    "EARTH_RADIUS_KM",
    "haversine_km",
    "unit_vector",
]
