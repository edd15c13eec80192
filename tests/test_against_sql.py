"""Every batch query against its reference SQL in DuckDB over the same raw tables.

Both engines read the raw Parquet tables of a data folder; the results must
have the same column names and the same multiset of rows. ``odd`` holds
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

import oracle
from civicspark.plans import (
    audit,
    backlog,
    borough_recovery,
    changes,
    charts,
    cleaning,
    collision_causes,
    collisions,
    landing,
    materialize,
    profile,
    refresh_job,
    repeat_problems,
    report_job,
    requests,
    steps,
    street_names,
    street_safety,
    street_traffic,
    subtotals,
    traffic,
    trends,
    upsert,
)

CHECKED = {
    "clean_requests": (cleaning.run_clean_requests, cleaning.CLEAN_REQUESTS_SQL),
    "clean_traffic": (cleaning.run_clean_traffic, cleaning.CLEAN_TRAFFIC_SQL),
    "clean_collisions": (cleaning.run_clean_collisions, cleaning.CLEAN_COLLISIONS_SQL),
    "stage_counts": (audit.run_stage_counts, audit.STAGE_COUNTS_SQL),
    "cleaning_rejects": (audit.run_cleaning_rejects, audit.CLEANING_REJECTS_SQL),
    "requests_upsert": (upsert.run_requests_upsert, upsert.REQUESTS_UPSERT_SQL),
    "parquet_sink": (materialize.run_parquet_sink, materialize.PARQUET_SINK_SQL),
    "partitioned_clean_write": (
        materialize.run_partitioned_clean_write, materialize.PARTITIONED_CLEAN_WRITE_SQL
    ),
    "report_job": (report_job.run_all_reports, report_job.REPORT_JOB_SQL),
    "borough_profile": (profile.run_borough_profile, profile.BOROUGH_PROFILE_SQL),
    "corridor_rank_by_borough": (
        collisions.run_corridor_rank_by_borough, collisions.CORRIDOR_RANK_BY_BOROUGH_SQL
    ),
    "landing_restart": (landing.run_landing_restart, landing.LANDING_RESTART_SQL),
    "jsonl_landing": (landing.run_jsonl_landing, landing.JSONL_LANDING_SQL),
    "landing_quarantine": (landing.run_landing_quarantine, landing.LANDING_QUARANTINE_SQL),
    "json_scan_schema": (landing.run_json_scan_schema, landing.JSON_SCAN_SCHEMA_SQL),
    "json_scan_inferred": (landing.run_json_scan_inferred, landing.JSON_SCAN_INFERRED_SQL),
    "load_cached": (landing.run_load_cached, landing.LOAD_CACHED_SQL),
    "conform_columns": (steps.run_conform_columns, steps.CONFORM_COLUMNS_SQL),
    "require_values": (steps.run_require_values, steps.REQUIRE_VALUES_SQL),
    "range_filter": (steps.run_range_filter, steps.RANGE_FILTER_SQL),
    "allow_list": (steps.run_allow_list, steps.ALLOW_LIST_SQL),
    "parse_temporal": (steps.run_parse_temporal, steps.PARSE_TEMPORAL_SQL),
    "parse_numeric": (steps.run_parse_numeric, steps.PARSE_NUMERIC_SQL),
    "calendar_parts": (steps.run_calendar_parts, steps.CALENDAR_PARTS_SQL),
    "elapsed_hours": (steps.run_elapsed_hours, steps.ELAPSED_HOURS_SQL),
    "canonical_names": (steps.run_canonical_names, steps.CANONICAL_NAMES_SQL),
    "dedup_by_key": (steps.run_dedup_by_key, steps.DEDUP_BY_KEY_SQL),
    "dedup_rows": (steps.run_dedup_rows, steps.DEDUP_ROWS_SQL),
    "requests_by_borough": (requests.run_requests_by_borough, requests.REQUESTS_BY_BOROUGH_SQL),
    "top_request_types": (requests.run_top_request_types, requests.TOP_REQUEST_TYPES_SQL),
    "resolution_by_agency": (requests.run_resolution_by_agency, requests.RESOLUTION_BY_AGENCY_SQL),
    "requests_monthly": (requests.run_requests_monthly, requests.REQUESTS_MONTHLY_SQL),
    "requests_weekday_hour": (requests.run_requests_weekday_hour, requests.REQUESTS_WEEKDAY_HOUR_SQL),
    "monthly_series": (charts.run_monthly_series, charts.MONTHLY_SERIES_SQL),
    "weekday_hour_matrix": (charts.run_weekday_hour_matrix, charts.WEEKDAY_HOUR_MATRIX_SQL),
    "borough_bar_series": (charts.run_borough_bar_series, charts.BOROUGH_BAR_SERIES_SQL),
    "traffic_borough_hour": (traffic.run_traffic_borough_hour, traffic.TRAFFIC_BOROUGH_HOUR_SQL),
    "traffic_yearly": (traffic.run_traffic_yearly, traffic.TRAFFIC_YEARLY_SQL),
    "traffic_peak_hours": (traffic.run_traffic_peak_hours, traffic.TRAFFIC_PEAK_HOURS_SQL),
    "hour_bar_series": (charts.run_hour_bar_series, charts.HOUR_BAR_SERIES_SQL),
    "collision_severity": (collisions.run_collision_severity, collisions.COLLISION_SEVERITY_SQL),
    "collisions_monthly": (collisions.run_collisions_monthly, collisions.COLLISIONS_MONTHLY_SQL),
    "collision_monthly_series": (
        charts.run_collision_monthly_series, charts.COLLISION_MONTHLY_SERIES_SQL
    ),
    "severity_long": (charts.run_severity_long, charts.SEVERITY_LONG_SQL),
    "collision_corridors": (collisions.run_collision_corridors, collisions.COLLISION_CORRIDORS_SQL),
    "collision_rate": (collisions.run_collision_rate, collisions.COLLISION_RATE_SQL),
    "collision_hours": (collision_causes.run_collision_hours, collision_causes.COLLISION_HOURS_SQL),
    "collision_factors": (
        collision_causes.run_collision_factors, collision_causes.COLLISION_FACTORS_SQL
    ),
    "traffic_weekday_hour": (trends.run_traffic_weekday_hour, trends.TRAFFIC_WEEKDAY_HOUR_SQL),
    "borough_monthly": (trends.run_borough_monthly, trends.BOROUGH_MONTHLY_SQL),
    "open_backlog": (requests.run_open_backlog, requests.OPEN_BACKLOG_SQL),
    "repeat_problems": (repeat_problems.run_repeat_problems, repeat_problems.REPEAT_PROBLEMS_SQL),
    "collision_borough_recovery": (
        borough_recovery.run_collision_borough_recovery, borough_recovery.COLLISION_BOROUGH_RECOVERY_SQL
    ),
    "traffic_before_collision": (street_traffic.run_traffic_before_collision, street_traffic.TRAFFIC_BEFORE_COLLISION_SQL),
    "open_requests_daily": (backlog.run_open_requests_daily, backlog.OPEN_REQUESTS_DAILY_SQL),
    "request_subtotals": (subtotals.run_request_subtotals, subtotals.REQUEST_SUBTOTALS_SQL),
    "refresh_changes": (changes.run_refresh_changes, changes.REFRESH_CHANGES_SQL),
    "refresh_job": (refresh_job.run_refresh_job, refresh_job.REFRESH_JOB_SQL),
    "street_safety_job": (street_safety.run_street_safety, street_safety.STREET_SAFETY_SQL),
    "street_name_matches": (street_names.run_street_name_matches, street_names.STREET_NAME_MATCHES_SQL),
}

_connections: dict[str, object] = {}


def duck(folder: str):
    if folder not in _connections:
        _connections[folder] = oracle.duckdb_over(folder)
    return _connections[folder]


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_small_folder(spark, small_dir, name):
    run, sql = CHECKED[name]
    oracle.assert_same(run(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_odd_folder(spark, odd_dir, name):
    run, sql = CHECKED[name]
    oracle.assert_same(run(spark, odd_dir), duck(odd_dir), sql)
