"""Geodesic distances on the WGS-84 ellipsoid as Spark column expressions.

Two formulations are provided:

* ``chord_distance`` converts both points to Earth-centred coordinates and turns the
  straight-line chord into an arc on a sphere of the mean radius. Below 20 km it agrees
  with the ellipsoidal geodesic to well under a millimetre, compiles into whole-stage
  code and is what the radius joins use.
* ``geodesic_distance`` runs Vincenty's inverse formula (1975), vectorised with NumPy
  over Arrow batches; nearly antipodal points, for which the iteration doesn't settle, are
  solved by bisection.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The vectorised function below is sent to the workers together with this module's code,
# so workers need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WGS-84 ellipsoid: semi-major axis (m), flattening, derived semi-minor axis and
# first eccentricity squared; mean Earth radius (m) for the arc from a chord.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)
MEAN_RADIUS = 6371008.8

# Longest distance (m) for which the chord formulation is accurate to 0.1 mm.
CHORD_MAX_M = 20000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def valid_point(lat, lon) -> Column:
    """Both coordinates present and finite, latitude within [-90, 90]."""
    lat, lon = _col(lat), _col(lon)
    return is_finite(lat) & is_finite(lon) & lat.between(-90.0, 90.0)


def in_box(lat, lon, north: float = 90.0, south: float = -90.0,
           east: float = 180.0, west: float = -180.0) -> Column:
    """Inclusive box test with no wrap at 180 degrees; NULL or NaN fails."""
    lat, lon = _col(lat), _col(lon)
    ok = lat.between(south, north) & lon.between(west, east)
    return F.coalesce(ok & ~F.isnan(lat) & ~F.isnan(lon), F.lit(False))


def ecef(lat, lon) -> tuple[Column, Column, Column]:
    """Earth-centred, Earth-fixed (x, y, z) in metres of a point on the ellipsoid."""
    phi = F.radians(_col(lat))
    lam = F.radians(_col(lon))
    n = F.lit(WGS84_A) / F.sqrt(1 - WGS84_E2 * F.pow(F.sin(phi), 2))
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * (1 - WGS84_E2) * F.sin(phi)
    return x, y, z


def chord_to_arc(chord) -> Column:
    """Arc length on the mean sphere subtended by a straight chord."""
    half = F.least(_col(chord) / (2 * MEAN_RADIUS), F.lit(1.0))
    return 2 * MEAN_RADIUS * F.asin(half)


def chord_distance(x1, y1, z1, x2, y2, z2) -> Column:
    """Distance in metres between two Earth-centred points (accurate below 20 km)."""
    dx, dy, dz = _col(x1) - _col(x2), _col(y1) - _col(y2), _col(z1) - _col(z2)
    return chord_to_arc(F.sqrt(dx * dx + dy * dy + dz * dz))


def _longitude_terms(sin_alpha, sigma, cos_2sm):
    """Vincenty's difference between the longitudes on the auxiliary sphere and the ellipsoid."""
    f = WGS84_F
    cos2_alpha = 1 - sin_alpha * sin_alpha
    c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
    return (1 - c) * f * sin_alpha * (
        sigma + c * np.sin(sigma) * (cos_2sm + c * np.cos(sigma) * (-1 + 2 * cos_2sm * cos_2sm)))


def _arc_metres(sin_alpha, sigma, cos_2sm):
    """Length of an arc of the auxiliary sphere on the ellipsoid."""
    a, b = WGS84_A, WGS84_B
    u_sq = (1 - sin_alpha * sin_alpha) * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    sin_sigma, cos_sigma = np.sin(sigma), np.cos(sigma)
    d_sigma = big_b * sin_sigma * (cos_2sm + big_b / 4 * (
        cos_sigma * (-1 + 2 * cos_2sm * cos_2sm)
        - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma * sin_sigma) * (-3 + 4 * cos_2sm * cos_2sm)))
    return b * big_a * (sigma - d_sigma)


def _nearly_antipodal(u1: np.ndarray, u2: np.ndarray, big_l: np.ndarray) -> np.ndarray:
    """Metres between points for which the iteration on the longitude does not settle.

    With the point farther from the equator first, and in the south, the longitude reached
    at the other latitude grows with the azimuth at the first point. Bisection on the azimuth
    therefore always finds the line that reaches the other point.
    """
    swap = np.abs(u1) < np.abs(u2)
    u1, u2 = np.where(swap, u2, u1), np.where(swap, u1, u2)
    u1, u2 = np.where(u1 > 0, -u1, u1), np.where(u1 > 0, -u2, u2)
    u1 = np.minimum(u1, -1e-15)  # keeps the azimuth meaningful on the equator
    target = np.abs((big_l + np.pi) % (2 * np.pi) - np.pi)
    low, high = np.zeros_like(u1), np.full_like(u1, np.pi)
    for _ in range(60):
        azimuth = (low + high) / 2
        sin_alpha = np.sin(azimuth) * np.cos(u1)
        there = np.sqrt(np.maximum((np.cos(azimuth) * np.cos(u1)) ** 2 + np.cos(u2) ** 2 - np.cos(u1) ** 2, 0))
        sigma1 = np.arctan2(np.sin(u1), np.cos(azimuth) * np.cos(u1))
        sigma2 = np.arctan2(np.sin(u2), there)
        lam = (np.arctan2(sin_alpha * np.sin(u2), there)
               - np.arctan2(sin_alpha * np.sin(u1), np.cos(azimuth) * np.cos(u1)))
        sigma, cos_2sm = sigma2 - sigma1, np.cos(sigma1 + sigma2)
        far = lam - _longitude_terms(sin_alpha, sigma, cos_2sm) > target
        high, low = np.where(far, azimuth, high), np.where(far, low, azimuth)
    return _arc_metres(sin_alpha, sigma, cos_2sm)


def vincenty_inverse(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray,
                     tolerance: float = 1e-12, max_iterations: int = 50) -> np.ndarray:
    """Metres between points on the WGS-84 ellipsoid by Vincenty's inverse formula (1975).

    Vectorised over arrays of degrees; NaN only where a coordinate is not finite. Only pairs
    that have not settled are iterated on, and those that never do (nearly antipodal points)
    are solved by bisection on the azimuth.
    """
    big_l = np.radians(lon2 - lon1)
    u1 = np.arctan((1 - WGS84_F) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - WGS84_F) * np.tan(np.radians(lat2)))
    out = np.full(big_l.shape, np.nan)
    open_ = np.flatnonzero(np.isfinite(big_l) & np.isfinite(u1) & np.isfinite(u2))
    lam = big_l[open_]
    for _ in range(max_iterations):
        if not len(open_):
            break
        su1, cu1, su2, cu2 = np.sin(u1[open_]), np.cos(u1[open_]), np.sin(u2[open_]), np.cos(u2[open_])
        sin_lam, cos_lam = np.sin(lam), np.cos(lam)
        sin_sigma = np.hypot(cu2 * sin_lam, cu1 * su2 - su1 * cu2 * cos_lam)
        cos_sigma = su1 * su2 + cu1 * cu2 * cos_lam
        sigma = np.arctan2(sin_sigma, cos_sigma)
        with np.errstate(invalid="ignore", divide="ignore"):
            sin_alpha = np.where(sin_sigma == 0, 0.0, cu1 * cu2 * sin_lam / sin_sigma)
            cos2_alpha = 1 - sin_alpha * sin_alpha
            cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * su1 * su2 / cos2_alpha)
        new = big_l[open_] + _longitude_terms(sin_alpha, sigma, cos_2sm)
        # Beyond half a turn the iteration has left the shortest line.
        done = (np.abs(new - lam) <= tolerance) & (np.abs(new) <= np.pi + np.abs(big_l[open_]) * (
            np.abs(big_l[open_]) > np.pi))
        out[open_[done]] = np.where(sin_sigma == 0, 0.0, _arc_metres(sin_alpha, sigma, cos_2sm))[done]
        open_, lam = open_[~done], new[~done]
    if len(open_):
        out[open_] = _nearly_antipodal(u1[open_], u2[open_], big_l[open_])
    return out


@F.pandas_udf(T.DoubleType())
def _vincenty_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    out = vincenty_inverse(lat1.to_numpy(dtype=float), lon1.to_numpy(dtype=float),
                           lat2.to_numpy(dtype=float), lon2.to_numpy(dtype=float))
    return pd.Series(out).where(~np.isnan(out), None)


def geodesic_distance(lat1, lon1, lat2, lon2) -> Column:
    """Metres between two points on the WGS-84 ellipsoid (Vincenty's inverse formula).

    NULL when either point is invalid (see ``valid_point``). Coincident points give 0. Runs as an
    Arrow-batched vectorised function; radius joins up to 20 km use ``chord_distance``.
    """
    lat1, lon1, lat2, lon2 = _col(lat1), _col(lon1), _col(lat2), _col(lon2)
    ok = valid_point(lat1, lon1) & valid_point(lat2, lon2)
    return F.when(ok, _vincenty_udf(lat1.cast("double"), lon1.cast("double"),
                                    lat2.cast("double"), lon2.cast("double")))


def distance_m(lat1, lon1, lat2, lon2) -> Column:
    """Geodesic metres rounded to two decimals, NULL for invalid points."""
    return F.round(geodesic_distance(lat1, lon1, lat2, lon2), 2)


__all__ = ["valid_point", "in_box", "ecef", "chord_distance", "chord_to_arc",
           "geodesic_distance", "vincenty_inverse", "distance_m", "CHORD_MAX_M", "MEAN_RADIUS"]
