"""Geospatial distance and coordinate functions."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class Point(NamedTuple):
    """A position in WGS-84 degrees."""

    lat: float
    lon: float


CITY_CENTER = Point(55.7539, 37.6208)

# WGS-84 ellipsoid parameters, and the mean radius for spherical approximations.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
SECOND_ECCENTRICITY_SQUARED = (EQUATORIAL_RADIUS_KM / POLAR_RADIUS_KM) ** 2 - 1
MEAN_RADIUS_M = 6_371_008.8

# The geodesic iteration stops once the longitude changes by less than a micrometre.
CONVERGENCE_TOLERANCE_RADIANS = 1e-14
MAX_ITERATIONS = 50


def geodesic_km(lat: str, lon: str, origin: Point = CITY_CENTER) -> Column:
    """Compute the ellipsoidal distance from `origin` in kilometres.

    Returns null for null coordinates and near the antipode, where the method does not converge.
    """

    def compute_distance_km(lats: pa.Array, lons: pa.Array) -> pa.Array:
        degrees = (values.to_numpy(zero_copy_only=False) for values in (lats, lons))
        return pa.array(_vincenty_km(origin, *degrees), from_pandas=True)

    # Marked nondeterministic only to keep filter pushdown from computing each distance twice.
    return F.arrow_udf(compute_distance_km, "double").asNondeterministic()(lat, lon)


def cartesian_m(lat: str, lon: str) -> Column:
    """Convert a position on the sphere to a struct of Earth-centred `x`, `y` and `z` in metres.

    A cubic grid over these coordinates has no discontinuities at the poles or the antimeridian.
    """
    axis_distance = f"{MEAN_RADIUS_M}D * cos(radians({lat}))"
    return F.expr(f"""struct(
        {axis_distance} * cos(radians({lon})) AS x,
        {axis_distance} * sin(radians({lon})) AS y,
        {MEAN_RADIUS_M}D * sin(radians({lat})) AS z
    )""")


def chord_m(a: Column, b: Column) -> Column:
    """Compute the Euclidean distance in metres between two `cartesian_m` positions."""
    dx, dy, dz = (a[axis] - b[axis] for axis in "xyz")
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def great_circle_mm(chord: str) -> Column:
    """Convert a chord length in metres to a great-circle distance in whole millimetres."""
    diameter = f"{2 * MEAN_RADIUS_M}D"
    return F.expr(
        f"floor(1000 * {diameter} * asin(least({chord} / {diameter}, 1)) + 0.5D)"
    )


def z_order(lat: str, lon: str) -> Column:
    """Compute a position's Z-order (Morton) code. Nearby points usually sort close together."""

    def spread_bits(fraction: str) -> str:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return f"bigint(conv(bin(floor({fraction} * {2**31 - 1})), 4, 10))"

    return F.expr(
        f"2 * {spread_bits(f'({lat} + 90) / 180')} + {spread_bits(f'({lon} + 180) / 360')}"
    )


def _vincenty_km(origin: Point, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Compute distances with Vincenty's inverse method (1975), using the paper's notation."""
    f = FLATTENING
    u1, u2 = (
        np.arctan((1 - f) * np.tan(np.radians(degrees)))
        for degrees in (origin.lat, lat)
    )
    sin_u1 = np.sin(u1)
    cos_u1 = np.cos(u1)
    sin_u2 = np.sin(u2)
    cos_u2 = np.cos(u2)
    lam = delta_lon = np.radians(lon - origin.lon)
    for _ in range(MAX_ITERATIONS):
        sin_sigma = np.hypot(
            cos_u2 * np.sin(lam), cos_u1 * sin_u2 - sin_u1 * cos_u2 * np.cos(lam)
        )
        cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * np.cos(lam)
        sigma = np.arctan2(sin_sigma, cos_sigma)
        sin_alpha = cos_u1 * cos_u2 * np.sin(lam) / np.maximum(sin_sigma, 1e-300)
        cos2_alpha = np.maximum(1 - sin_alpha**2, 1e-16)
        cos_2sm = cos_sigma - 2 * sin_u1 * sin_u2 / cos2_alpha
        cos_4sm = 2 * cos_2sm**2 - 1
        c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        arc = sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * cos_4sm)
        next_lam = delta_lon + (1 - c) * f * sin_alpha * arc
        # Stop updating converged rows so their results do not depend on the rest of the batch.
        unconverged = np.abs(next_lam - lam) > CONVERGENCE_TOLERANCE_RADIANS
        lam = np.where(unconverged, next_lam, lam)
        if not unconverged.any():
            break

    usq = cos2_alpha * SECOND_ECCENTRICITY_SQUARED
    a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    third_order = b / 6 * cos_2sm * (4 * sin_sigma**2 - 3) * (4 * cos_2sm**2 - 3)
    delta_sigma = (
        b * sin_sigma * (cos_2sm + b / 4 * (cos_sigma * cos_4sm - third_order))
    )
    return np.where(unconverged, np.nan, POLAR_RADIUS_KM * a * (sigma - delta_sigma))
