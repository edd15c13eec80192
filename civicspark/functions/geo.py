"""Distances on the globe and the grid cells that find near points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two points in degrees, on a sphere."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    chord = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _position(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The point in metres from the centre of the globe, so that cells have one size at every latitude."""
    lat, lon = F.radians(lat), F.radians(lon)
    return tuple(EARTH_RADIUS_M * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))


def grid_cell(lat: Column, lon: Column, size_m: float) -> Column:
    """The cube of ``size_m`` metres that holds a point."""
    x, y, z = (F.floor(c / size_m) for c in _position(lat, lon))
    return F.struct(x.alias("x"), y.alias("y"), z.alias("z"))


def cells_within(lat: Column, lon: Column, size_m: float, reach_m: float) -> Column:
    """All cubes of ``size_m`` metres that hold points up to ``reach_m`` metres away."""
    x, y, z = (F.sequence(F.floor((c - reach_m) / size_m), F.floor((c + reach_m) / size_m)) for c in _position(lat, lon))

    def cell(i: Column, j: Column, k: Column) -> Column:
        return F.struct(i.alias("x"), j.alias("y"), k.alias("z"))

    return F.flatten(F.transform(x, lambda i: F.flatten(F.transform(y, lambda j: F.transform(z, lambda k: cell(i, j, k))))))
