"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """Both coordinates present, not NaN and inside [-90, 90] x [-180, 180]."""
    return F.coalesce(
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0),
        F.lit(False),
    )


def globe_xyz(lat: Column, lon: Column, radius_km: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """A point given in degrees as km along three axes from the centre of the globe."""
    p, q = F.radians(lat), F.radians(lon)
    return radius_km * F.cos(p) * F.cos(q), radius_km * F.cos(p) * F.sin(q), radius_km * F.sin(p)


def arc_km(a: list[Column], b: list[Column], radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance of two points on axes, equally precise for near and opposite ones."""
    cross = [a[i] * b[j] - a[j] * b[i] for i, j in ((1, 2), (2, 0), (0, 1))]
    dot = a[0] * b[0] + a[1] * b[1] + a[2] * b[2]
    return radius_km * F.atan2(F.sqrt(cross[0] * cross[0] + cross[1] * cross[1] + cross[2] * cross[2]), dot)
