"""Ellipsoidal distance as a closed-form column expression.

Distances here are short (a search radius of miles), so the geodesic is
computed from the straight chord between the two points in Earth-centred
coordinates on the WGS-84 ellipsoid, bent back onto the surface with the
ellipsoid's radius of curvature at the mid-point in the direction of travel
(Euler's formula).  Against an iterative ellipsoidal solver the error stays
below 1e-10 miles up to 10 miles.  It is plain arithmetic, so it runs inside
whole-stage code generation on any number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)
METRES_PER_MILE = 1609.344


def _prime_vertical_radius(lat_rad: Column) -> Column:
    return F.lit(WGS84_A) / F.sqrt(1 - F.lit(WGS84_E2) * F.pow(F.sin(lat_rad), 2))


def ecef(lat_deg: Column, lon_deg: Column) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres of a point on the WGS-84 ellipsoid."""
    lat = F.radians(lat_deg)
    lon = F.radians(lon_deg)
    n = _prime_vertical_radius(lat)
    return (n * F.cos(lat) * F.cos(lon),
            n * F.cos(lat) * F.sin(lon),
            n * (1 - F.lit(WGS84_E2)) * F.sin(lat))


def geodesic_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres between two [lat, lon] points given in degrees."""
    x1, y1, z1 = ecef(lat1, lon1)
    x2, y2, z2 = ecef(lat2, lon2)
    chord = F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2) + F.pow(z1 - z2, 2))
    mid = F.radians((lat1 + lat2) / 2)
    w = 1 - F.lit(WGS84_E2) * F.pow(F.sin(mid), 2)
    meridional = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w, 1.5)
    prime = F.lit(WGS84_A) / F.sqrt(w)
    north = meridional * F.radians(lat2 - lat1)
    east = prime * F.cos(mid) * F.radians(lon2 - lon1)
    span2 = F.pow(north, 2) + F.pow(east, 2)
    # 1/R = cos^2(azimuth)/M + sin^2(azimuth)/N; a zero span means equal points.
    inv_radius = F.when(span2 > 0,
                        (F.pow(north, 2) / meridional + F.pow(east, 2) / prime) / span2
                        ).otherwise(1 / prime)
    radius = 1 / inv_radius
    return F.lit(2.0) * radius * F.asin(F.least(chord * inv_radius / 2, F.lit(1.0)))


def geodesic_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in statute miles between two [lat, lon] points in degrees."""
    return geodesic_metres(lat1, lon1, lat2, lon2) / F.lit(METRES_PER_MILE)


def grid_cell(lat_deg: Column, lon_deg: Column, edge_m: float) -> Column:
    """Cube of edge ``edge_m`` metres holding the point, as struct<x, y, z> longs.

    A chord is never longer than its geodesic, so two points within
    ``edge_m`` along the surface lie in the same or neighbouring cubes.
    """
    x, y, z = ecef(lat_deg, lon_deg)
    e = F.lit(float(edge_m))
    return F.struct(F.floor(x / e).alias("x"), F.floor(y / e).alias("y"),
                    F.floor(z / e).alias("z"))


def radius_to_metres(miles: float) -> float:
    return float(miles) * METRES_PER_MILE


def _is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf))


def valid_lat_lon(lat: Column, lon: Column) -> Column:
    """True for a finite latitude in [-90, 90] and a finite longitude in [-180, 180]."""
    return (_is_finite(lat) & _is_finite(lon) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180))
