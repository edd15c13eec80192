"""Landing jobs: land paged records, write JSON lines, quarantine, scan, cache.

The landed-records table holds page lines as fetched from the paged API,
possibly with pages landed more than once after a stop. These jobs turn it
into the landing later reads see, JSON-lines folders per dataset, a
quarantine table of bad lines, typed scans and a cached columnar copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.catalog import CATALOG
from civicspark.sources import jsonl
from civicspark.sources.cache import load_cached
from civicspark.sources.landing import land, read_landing
from civicspark.sources.sinks import read_table as read_versioned
from civicspark.sources.sinks import write_table
from civicspark.storage import fresh_dir
from civicspark.tables import read_table

# Fields of landed traffic count records, all as text.
TRAFFIC_RECORD_SCHEMA = (
    "id string, boro string, yr string, m string, d string, hh string, mm string, vol string, "
    "segmentid string, direction string, fromst string, tost string"
)

# Fields of landed service request records, all as text.
REQUEST_RECORD_SCHEMA = (
    "unique_key string, created_date string, closed_date string, agency string, "
    "complaint_type string, status string, borough string, latitude string, longitude string, "
    "incident_address string"
)


def landing_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the landed-records table into a new store and read it back."""
    root = fresh_dir(spark, "landing")
    land(read_table(spark, data_dir, "landed_records"), root)
    return read_landing(spark, root)


def jsonl_from(spark: SparkSession, data_dir: str, root: str | None = None) -> dict[str, str]:
    """JSON-lines folders of every catalog dataset; returns dataset -> folder."""
    root = root or fresh_dir(spark, "jsonl")
    return jsonl.write_jsonl(landing_from(spark, data_dir), root, list(CATALOG))


def run_landing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_from(spark, data_dir)


def run_jsonl_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = jsonl_from(spark, data_dir)
    parts = [jsonl.read_jsonl_lines(spark, path, d) for d, path in folders.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    bad = jsonl.quarantine(landing_from(spark, data_dir))
    path = fresh_dir(spark, "quarantine")
    write_table(bad, path)
    return read_versioned(spark, path)


def run_json_scan_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = jsonl_from(spark, data_dir)["traffic_volume"]
    return jsonl.read_records(spark, folder, TRAFFIC_RECORD_SCHEMA)


def run_json_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = jsonl_from(spark, data_dir)["collisions"]
    return jsonl.read_records(spark, folder)


def run_load_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 311 requests through a cache whose JSON-lines tier is the landing."""
    root = fresh_dir(spark, "cache")

    def fetch() -> DataFrame:
        return landing_from(spark, data_dir).where(F.col("dataset") == "311_requests")

    return load_cached(spark, "311_requests", REQUEST_RECORD_SCHEMA, root, fetch)


# Reference SQL (DuckDB) over the raw table ``landed_records``.

LATEST_LANDING_CTE = """latest AS (
  SELECT dataset, page_offset, line_no, fetched_at, record FROM landed_records
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY dataset, page_offset)
)"""

CHECKED_LINES_CTE = LATEST_LANDING_CTE + """,
trimmed AS (
  SELECT dataset, page_offset, line_no, record,
         trim(record, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM latest
),
checked AS (
  SELECT *, CASE WHEN coalesce(t, '') = '' THEN 'empty'
                 WHEN NOT coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false)
                 THEN 'malformed'
            END AS reason
  FROM trimmed
)"""

LANDING_RESTART_SQL = f"WITH {LATEST_LANDING_CTE} SELECT * FROM latest"

JSONL_LANDING_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT dataset, page_offset, line_no, regexp_replace(t, '[\\r\\n]+', ' ', 'g') AS record
FROM checked WHERE reason IS NULL"""

LANDING_QUARANTINE_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT dataset, page_offset, line_no, reason, record FROM checked WHERE reason IS NOT NULL"""


def _fields_sql(ddl: str) -> str:
    names = [part.split()[0] for part in ddl.split(",")]
    return ", ".join(f"json_extract_string(t, '$.{n}') AS {n}" for n in names)


JSON_SCAN_SCHEMA_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT {_fields_sql(TRAFFIC_RECORD_SCHEMA)} FROM checked
WHERE reason IS NULL AND dataset = 'traffic_volume'"""

LOAD_CACHED_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT {_fields_sql(REQUEST_RECORD_SCHEMA)} FROM checked
WHERE reason IS NULL AND dataset = '311_requests'"""

JSON_SCAN_INFERRED_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT json_extract_string(t, '$.borough') AS borough,
       json_extract_string(t, '$.collision_id') AS collision_id,
       json_extract_string(t, '$.crash_date') AS crash_date,
       json_extract_string(t, '$.crash_time') AS crash_time,
       json_extract_string(t, '$.latitude') AS latitude,
       json_transform(json_extract(t, '$.location'),
         '{{"human_address": "VARCHAR", "latitude": "VARCHAR", "longitude": "VARCHAR"}}') AS location,
       json_extract_string(t, '$.longitude') AS longitude,
       json_extract_string(t, '$.number_of_persons_injured') AS number_of_persons_injured,
       json_extract_string(t, '$.number_of_persons_killed') AS number_of_persons_killed,
       json_extract_string(t, '$.on_street_name') AS on_street_name
FROM checked WHERE reason IS NULL AND dataset = 'collisions'"""
