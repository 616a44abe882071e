"""Geographic coordinates and distances. Angles are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexmeter.functions.numeric import as_column

EARTH_RADIUS_KM = 6371.0

# The WGS-84 ellipsoid.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563


def is_valid_position(lat: Column | str, lon: Column | str) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]. Never true for null or NaN."""
    return as_column(lat).between(-90.0, 90.0) & as_column(lon).between(-180.0, 180.0)


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Convert a position to a Cartesian unit vector, which avoids edge cases at the antimeridian and the poles."""
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def reduced_latitude(lat: Column | str) -> Column:
    """Return the reduced (parametric) latitude on the WGS-84 ellipsoid, in radians."""
    return F.atan((1 - FLATTENING) * F.tan(F.radians(lat)))


def _haversine(phi1: Column, phi2: Column, dlat: Column, dlon: Column) -> Column:
    """Return the haversine of the central angle, given two latitudes and the coordinate differences in radians."""
    return F.pow(F.sin(dlat / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(
        F.sin(dlon / 2), 2
    )


def _angle(haversine: Column) -> Column:
    # For antipodal points, rounding error can push the haversine above 1, where ``asin`` would return NaN.
    return 2 * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the great-circle distance between two valid positions."""
    dlat = F.radians(as_column(lat2) - as_column(lat1))
    dlon = F.radians(as_column(lon2) - as_column(lon1))
    return EARTH_RADIUS_KM * _angle(
        _haversine(F.radians(lat1), F.radians(lat2), dlat, dlon)
    )


def geodesic_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the distance between two valid positions on the WGS-84 ellipsoid, using Lambert's formula.

    The closed form is accurate to about ten metres over thousands of kilometres, and to 0.2% for antipodal points.
    Set the inputs to null instead of wrapping the result in ``when``, where Spark would recompute its common
    subexpressions.
    """
    beta1 = reduced_latitude(lat1)
    beta2 = reduced_latitude(lat2)
    haversine = _haversine(
        beta1, beta2, beta2 - beta1, F.radians(as_column(lon2) - as_column(lon1))
    )
    angle = _angle(haversine)
    z1 = F.sin(beta1)
    z2 = F.sin(beta2)
    sum_term = F.least(
        F.pow(z1 + z2, 2) / F.greatest(4 * (1 - haversine), F.lit(1e-300)), F.lit(1.0)
    )
    diff_term = F.pow(z1 - z2, 2) / F.greatest(4 * haversine, F.lit(1e-300))
    correction = (angle - F.sin(angle)) * sum_term + (angle + F.sin(angle)) * diff_term
    return EQUATORIAL_RADIUS_KM * (angle - FLATTENING / 2 * correction)
