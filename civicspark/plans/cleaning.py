"""Spec-driven cleaning of raw city tables.

One cleaner interprets every ``CleaningSpec``. The plan is a single scan,
one projection that parses text, one filter, one projection that derives
columns, and one shuffle for deduplication. Invalid rows are dropped before
deduplication, so an invalid copy can never displace a valid one.

Rules chosen on purpose:

* Every borough goes through the same rule (trim, alias, title case).
  Traffic and collisions therefore map ``STATEN IS`` to ``Staten Island``
  and space-padded names are recognised.
* Requests keep one row per ``unique_key``: latest ``closed_date`` (open
  last), then earliest ``created_date``, then the other columns, so the
  result never depends on input order.
* Durations are wall-clock time on zone-less timestamps, the same in every
  session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import (
    COLLISIONS_SPEC,
    RAW_TABLES,
    REQUESTS_SPEC,
    TRAFFIC_SPEC,
    Check,
    CleaningSpec,
)
from civicspark.functions.calendar import calendar_columns, elapsed_hours
from civicspark.functions.names import canonical_borough, is_known_borough
from civicspark.functions.parsing import parse_date, parse_double, parse_int, parse_timestamp
from civicspark.operators.conform import conform, normalize_headers, require_columns
from civicspark.operators.dedup import distinct_rows, keep_one_per_key
from civicspark.sources.sinks import write_table
from civicspark.storage import fresh_dir
from civicspark.tables import read_table


def raw_source(spec: CleaningSpec, column: str) -> str:
    """The raw column a typed column is parsed from."""
    return dict(spec.integers).get(column, column)


def typed_rows(raw: DataFrame, spec: CleaningSpec, only_valid_text: bool = False) -> DataFrame:
    """Conformed raw rows with text parsed: the input to the validity checks.

    Fails before any work starts when a required column is missing. With
    ``only_valid_text``, rows whose checked raw columns are NULL are dropped
    first: every check fails on NULL text, and this plain predicate on raw
    columns reaches the Parquet scan as a pushed filter.
    """
    df = normalize_headers(raw)
    require_columns(df, spec.required, spec.dataset)
    df = conform(df, spec.keep)
    if only_valid_text:
        sources = dict.fromkeys(raw_source(spec, c.column) for c in spec.checks)
        present = [c for c in sources if c in df.columns]
        if present:
            df = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in present]))
    parsers = {
        **{c: parse_timestamp(c) for c in spec.timestamps},
        **{c: parse_date(c) for c in spec.dates},
        **{c: parse_double(c) for c in spec.doubles},
    }
    cols: list[Column] = [
        parsers[c].alias(c) if c in parsers else F.col(c) for c in df.columns
    ]
    cols += [parse_int(src).alias(name) for name, src in spec.integers if src in df.columns]
    return df.select(*cols)


def check_passes(check: Check) -> Column:
    """True when a typed row passes one check (never NULL)."""
    c = F.col(check.column)
    if check.rule == "not_null":
        return c.isNotNull()
    if check.rule == "min":
        return F.coalesce(c >= F.lit(check.bound), F.lit(False))
    if check.rule == "known_borough":
        return is_known_borough(c)
    raise ValueError(f"unknown check rule {check.rule!r}")


def passes_all(spec: CleaningSpec) -> Column:
    return reduce(lambda a, b: a & b, [check_passes(c) for c in spec.checks])


def first_failure(spec: CleaningSpec) -> Column:
    """Reason of the first failing check, NULL for a valid row."""
    expr = None
    for check in spec.checks:
        failed = ~check_passes(check)
        expr = F.when(failed, F.lit(check.reason)) if expr is None else expr.when(
            failed, F.lit(check.reason)
        )
    return expr


def canonical_rows(valid: DataFrame, spec: CleaningSpec) -> DataFrame:
    """The borough column in canonical spelling, where the table has one.

    Duplicates are judged on these rows; what ``derive`` adds follows from
    them and can't tell two rows apart.
    """
    if spec.borough_from != "borough" or "borough" not in valid.columns:
        return valid
    return valid.withColumn("borough", canonical_borough("borough"))


def derive(valid: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Borough (from a column of another name), calendar parts and elapsed hours, in one projection."""
    cols: list[Column] = [F.col(c) for c in valid.columns]
    if spec.borough_from != "borough" and spec.borough_from in valid.columns:
        cols.append(canonical_borough(spec.borough_from).alias("borough"))
    if spec.calendar_from:
        parts = calendar_columns(spec.calendar_from, spec.weekday_hour)
        cols += [expr.alias(name) for name, expr in parts.items()]
    if spec.elapsed:
        name, start, end = spec.elapsed
        cols.append(elapsed_hours(start, end).alias(name))
    return valid.select(*cols)


def deduplicate(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    if spec.key and spec.key in df.columns:
        return keep_one_per_key(df, spec.key, spec.survivor)
    return distinct_rows(df)


def valid_rows(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Typed rows that pass every check, with derived columns, before dedup."""
    return derive(canonical_rows(typed_rows(raw, spec, only_valid_text=True).where(passes_all(spec)), spec), spec)


def clean(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Apply a cleaning spec to a raw table."""
    valid = typed_rows(raw, spec, only_valid_text=True).where(passes_all(spec))
    return derive(deduplicate(canonical_rows(valid, spec), spec), spec)


def clean_requests(raw: DataFrame) -> DataFrame:
    """Typed service requests, canonical boroughs, calendar parts, resolution
    hours and one row per ``unique_key``."""
    return clean(raw, REQUESTS_SPEC)


def clean_traffic(raw: DataFrame) -> DataFrame:
    """Typed traffic volumes with calendar and borough columns; invalid and
    exactly repeated rows removed."""
    return clean(raw, TRAFFIC_SPEC)


def clean_collisions(raw: DataFrame) -> DataFrame:
    """Collisions in the five boroughs with parsed dates and casualty counts,
    one row per ``collision_id``."""
    return clean(raw, COLLISIONS_SPEC)


@dataclass(frozen=True)
class CleanedTable:
    """A cleaned table written once, with the row counts seen while writing."""

    dataset: str
    path: str
    raw_rows: int
    cleaned_rows: int


def write_cleaned(
    raw: DataFrame, spec: CleaningSpec, table_path: str, overwrite: bool = False
) -> CleanedTable:
    """Clean ``raw`` and write the result once, counting rows on the way.

    Both counts are observed metrics of the writing job itself: no extra pass
    over the data. The raw count is observed at the scan, the cleaned count
    just before the files are written.
    """
    raw_obs, clean_obs = Observation(), Observation()
    counted = raw.observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    cleaned = clean(counted, spec).observe(clean_obs, F.count(F.lit(1)).alias("rows"))
    path = write_table(cleaned, table_path, overwrite=overwrite)
    return CleanedTable(spec.dataset, path, raw_obs.get["rows"], clean_obs.get["rows"])


# Reference SQL (DuckDB) of the three cleaned tables, as common table
# expressions over the raw tables ``service_requests``, ``traffic_counts`` and
# ``collisions``. Reports append their own SELECT; tests compare both engines.

def _trimmed(c: str) -> str:
    # Only U+0020 spaces, as Spark's trim.
    return f"trim({c}, ' ')"


def timestamp_sql(c: str) -> str:
    from civicspark.functions.parsing import ISO_DATETIME_PATTERN

    t = _trimmed(c)
    return f"CASE WHEN regexp_full_match({t}, '{ISO_DATETIME_PATTERN}') THEN TRY_CAST({t} AS TIMESTAMP) END"


def double_sql(c: str) -> str:
    from civicspark.functions.parsing import DECIMAL_PATTERN

    t = _trimmed(c)
    return f"CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END"


def integer_sql(c: str) -> str:
    from civicspark.functions.parsing import DECIMAL_PATTERN, INTEGER_PART_PATTERN

    t = _trimmed(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') THEN "
        f"TRY_CAST(regexp_extract({t}, '{INTEGER_PART_PATTERN}', 1) AS INTEGER) END"
    )


def canonical_borough_sql(c: str) -> str:
    """DuckDB expression of the canonical borough rule."""
    from civicspark.catalog import BOROUGH_ALIASES

    t = _trimmed(c)
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in BOROUGH_ALIASES.items())
    title = f"array_to_string(list_transform(string_split(lower({t}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"
    return f"CASE upper({t}) {cases} ELSE {title} END"


def known_borough_sql(c: str) -> str:
    from civicspark.catalog import BOROUGH_ALIASES

    names = ", ".join(f"'{k}'" for k in BOROUGH_ALIASES)
    return f"coalesce(upper({_trimmed(c)}) IN ({names}), false)"


REQUEST_OUTPUT_COLUMNS = (
    "unique_key", "created_date", "closed_date", "agency", "complaint_type", "descriptor",
    "status", "borough", "latitude", "longitude", "city", "zip_code", "year", "month",
    "day_of_week", "hour", "resolution_hours",
)

COLLISION_INPUT_COLUMNS = (
    "collision_id", "crash_date", "crash_time", "borough", "zip_code", "latitude", "longitude",
    "location", "on_street_name", "cross_street_name", "off_street_name",
    "number_of_persons_injured", "number_of_persons_killed", "number_of_pedestrians_injured",
    "number_of_cyclist_injured", "number_of_motorist_injured", "contributing_factor_vehicle_1",
    "contributing_factor_vehicle_2", "vehicle_type_code_1", "vehicle_type_code_2",
)


def _asc(cols) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


def clean_requests_ctes(source: str = "service_requests") -> str:
    """Common table expressions ending in ``clean_requests`` over ``source``."""
    return f"""{_REQUEST_TYPED_SQL.replace("{source}", source)},{REQUEST_VALID_SQL},
clean_requests AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY closed_date DESC NULLS LAST,
           created_date ASC NULLS LAST, {_asc(_REQUEST_TIEBREAK)}) AS rn
    FROM req_valid) WHERE rn = 1
)"""


_REQUEST_TYPED_SQL = f"""
req_typed AS (
  SELECT unique_key, {timestamp_sql('created_date')} AS created_date, {timestamp_sql('closed_date')} AS closed_date,
         agency, complaint_type, descriptor, status, borough,
         {double_sql('latitude')} AS latitude, {double_sql('longitude')} AS longitude, city, zip_code
  FROM {{source}}
)"""

REQUEST_VALID_SQL = f"""
req_valid AS (
  SELECT unique_key, created_date, closed_date, agency, complaint_type, descriptor, status,
         {canonical_borough_sql('borough')} AS borough, latitude, longitude, city, zip_code,
         CAST(year(created_date) AS INTEGER) AS year, CAST(month(created_date) AS INTEGER) AS month,
         CAST(dayofweek(created_date) + 1 AS INTEGER) AS day_of_week,
         CAST(hour(created_date) AS INTEGER) AS hour,
         date_diff('second', created_date, closed_date) / 3600.0 AS resolution_hours
  FROM req_typed WHERE created_date IS NOT NULL AND borough IS NOT NULL
)"""

_REQUEST_TIEBREAK = [c for c in REQUEST_OUTPUT_COLUMNS if c not in ("unique_key", "created_date", "closed_date")]

# Cleaned service requests: one row per unique_key, survivor by latest
# closing, earliest opening, then the other columns.
CLEAN_REQUESTS_CTES = clean_requests_ctes("service_requests")

CLEAN_REQUESTS_SQL = f"WITH {CLEAN_REQUESTS_CTES} SELECT * FROM clean_requests"

# Cleaned traffic counts: typed, valid, distinct rows.
CLEAN_TRAFFIC_CTES = f"""
trf_typed AS (
  SELECT ID AS id, Yr AS yr, M AS m, D AS d, HH AS hh, MM AS mm, Vol AS vol, Boro AS boro,
         Direction AS direction, fromSt AS fromst, toSt AS tost,
         {integer_sql('Vol')} AS volume, {integer_sql('Yr')} AS year, {integer_sql('M')} AS month,
         {integer_sql('D')} AS day, {integer_sql('HH')} AS hour
  FROM traffic_counts
),
clean_traffic AS (
  SELECT DISTINCT *, {canonical_borough_sql('boro')} AS borough
  FROM trf_typed WHERE volume >= 0 AND year IS NOT NULL
)"""

CLEAN_TRAFFIC_SQL = f"WITH {CLEAN_TRAFFIC_CTES} SELECT * FROM clean_traffic"

_COLLISION_TYPED = ", ".join(
    f"CAST({timestamp_sql(c)} AS DATE) AS {c}" if c == "crash_date"
    else f"{double_sql(c)} AS {c}" if c in ("latitude", "longitude")
    else c
    for c in COLLISION_INPUT_COLUMNS
)

# Cleaned collisions: valid rows of the five boroughs, one per collision_id.
CLEAN_COLLISIONS_CTES = f"""
col_typed AS (
  SELECT {_COLLISION_TYPED},
         {integer_sql('number_of_persons_injured')} AS persons_injured,
         {integer_sql('number_of_persons_killed')} AS persons_killed
  FROM collisions
),
col_valid AS (
  SELECT * REPLACE ({canonical_borough_sql('borough')} AS borough),
         CAST(year(crash_date) AS INTEGER) AS year, CAST(month(crash_date) AS INTEGER) AS month
  FROM col_typed WHERE crash_date IS NOT NULL AND {known_borough_sql('borough')}
),
clean_collisions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY collision_id ORDER BY
           {_asc([c for c in COLLISION_INPUT_COLUMNS if c != 'collision_id'] + ['persons_injured', 'persons_killed', 'year', 'month'])}) AS rn
    FROM col_valid) WHERE rn = 1
)"""

CLEAN_COLLISIONS_SQL = f"WITH {CLEAN_COLLISIONS_CTES} SELECT * FROM clean_collisions"



def _write_and_read(spark: SparkSession, data_dir: str, spec: CleaningSpec) -> DataFrame:
    raw = read_table(spark, data_dir, RAW_TABLES[spec.dataset])
    table = write_cleaned(raw, spec, fresh_dir(spark, f"clean-{spec.dataset}"))
    return spark.read.parquet(table.path)


def run_clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``service_requests`` into a written table and return it."""
    return _write_and_read(spark, data_dir, REQUESTS_SPEC)


def run_clean_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``traffic_counts`` into a written table and return it."""
    return _write_and_read(spark, data_dir, TRAFFIC_SPEC)


def run_clean_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``collisions`` into a written table and return it."""
    return _write_and_read(spark, data_dir, COLLISIONS_SPEC)
