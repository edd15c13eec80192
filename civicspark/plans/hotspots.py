"""Places with unusually many service requests.

Two kinds of place are scored, each against the other places of its borough:

* ``cell``: requests with usable coordinates binned into a square grid of
  ``cell_degrees`` (about 500 m at the default);
* ``street``: the street of ``incident_address`` (house number removed,
  upper case, single spaces).

A place is a hotspot when its request count lies at least ``min_z`` deviations
above the mean count of its borough's non-empty places of that kind. The
squared deviation is the variance of the counts plus their mean, which is what
chance alone adds to counts, so a few requests never make a hotspot. Each
hotspot also reports its most frequent request type.

All steps are aggregations with map-side partial aggregation, so a street or
cell holding a large share of all requests is reduced before any shuffle.
The per-borough statistics (one row per borough and kind) are joined back to
the place counts, a table with one row per place.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import REQUESTS_SPEC
from civicspark.plans.cleaning import clean
from civicspark.tables import read_table

CELL_DEGREES = 0.005
MIN_Z = 3.0
# Coordinates outside this box (latitude, longitude) are not usable.
CITY_BOX = ((40.45, 40.95), (-74.30, -73.65))

# The request cleaner, also keeping the incident address.
REQUESTS_WITH_ADDRESS_SPEC = replace(REQUESTS_SPEC, keep=REQUESTS_SPEC.keep + ("incident_address",))

HOTSPOT_COLUMNS = (
    "place_kind", "borough", "place", "latitude", "longitude", "requests", "borough_mean",
    "z_score", "top_request_type",
)


def street_of(address: Column) -> Column:
    """Street of an address: upper case, single spaces, leading house number removed."""
    text = F.regexp_replace(F.upper(F.trim(address)), r"\s+", " ")
    street = F.regexp_replace(text, r"^[0-9]+[A-Z]?(-[0-9]+)?\s", "")
    return F.when(street != "", street)


def _scored(places: DataFrame, min_z: float) -> DataFrame:
    """Hotspots among ``(borough, place, ..., complaint_type)`` rows."""
    keys = [c for c in places.columns if c != "complaint_type"]
    by_type = places.groupBy(*keys, "complaint_type").agg(F.count(F.lit(1)).alias("n"))
    counted = by_type.groupBy(*keys).agg(
        F.sum("n").alias("requests"),
        F.max_by("complaint_type", F.struct(F.col("n"), F.col("complaint_type"))).alias("top_request_type"),
    )
    spread = counted.groupBy("borough").agg(
        F.avg("requests").alias("borough_mean"), F.sqrt(F.var_pop("requests") + F.avg("requests")).alias("_sd")
    )
    scored = counted.join(spread, "borough").withColumn(
        "z_score", (F.col("requests") - F.col("borough_mean")) / F.col("_sd")
    )
    return scored.where(F.col("z_score") >= min_z)


def cell_hotspots(
    clean_requests: DataFrame,
    cell_degrees: float = CELL_DEGREES,
    min_z: float = MIN_Z,
    box: tuple[tuple[float, float], tuple[float, float]] = CITY_BOX,
) -> DataFrame:
    """Grid cells with unusually many requests for their borough."""
    (lat_lo, lat_hi), (lon_lo, lon_hi) = box
    located = clean_requests.where(
        F.col("latitude").between(lat_lo, lat_hi) & F.col("longitude").between(lon_lo, lon_hi)
    ).select(
        "borough",
        F.floor(F.col("latitude") / cell_degrees).cast("long").alias("cell_y"),
        F.floor(F.col("longitude") / cell_degrees).cast("long").alias("cell_x"),
        "complaint_type",
    )
    hot = _scored(located, min_z)
    lat = (F.col("cell_y") + 0.5) * cell_degrees
    lon = (F.col("cell_x") + 0.5) * cell_degrees
    return hot.select(
        F.lit("cell").alias("place_kind"),
        "borough",
        F.format_string("%.4f,%.4f", lat, lon).alias("place"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        "requests",
        "borough_mean",
        "z_score",
        "top_request_type",
    )


def street_hotspots(
    clean_requests: DataFrame, min_z: float = MIN_Z
) -> DataFrame:
    """Streets with unusually many requests for their borough."""
    streets = clean_requests.select(
        "borough", street_of(F.col("incident_address")).alias("street"), "complaint_type"
    ).where(F.col("street").isNotNull())
    hot = _scored(streets, min_z)
    return hot.select(
        F.lit("street").alias("place_kind"),
        "borough",
        F.col("street").alias("place"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        "requests",
        "borough_mean",
        "z_score",
        "top_request_type",
    )


def request_hotspots(
    clean_requests: DataFrame,
    cell_degrees: float = CELL_DEGREES,
    min_z: float = MIN_Z,
) -> DataFrame:
    """Cell and street hotspots, strongest first. Streets are scored only when
    the table carries ``incident_address``."""
    parts = [cell_hotspots(clean_requests, cell_degrees, min_z)]
    if "incident_address" in clean_requests.columns:
        parts.append(street_hotspots(clean_requests, min_z))
    hot = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return hot.select(
        *[F.round(c, 2).alias(c) if c in ("borough_mean", "z_score") else F.col(c) for c in HOTSPOT_COLUMNS]
    ).orderBy(F.col("z_score").desc(), "place_kind", "borough", "place")


def run_request_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "service_requests")
    return request_hotspots(clean(raw, REQUESTS_WITH_ADDRESS_SPEC))
