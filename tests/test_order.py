"""Row order of the ordered reports (the multiset comparison cannot see it)."""

from __future__ import annotations

import pytest

from civicspark.plans import charts, collisions, requests, traffic
from civicspark.plans.cleaning import clean_collisions, clean_requests, clean_traffic
from civicspark.tables import read_table


@pytest.fixture(scope="module")
def cleaned(spark, odd_dir):
    return {
        "requests": clean_requests(read_table(spark, odd_dir, "service_requests")).cache(),
        "traffic": clean_traffic(read_table(spark, odd_dir, "traffic_counts")).cache(),
        "collisions": clean_collisions(read_table(spark, odd_dir, "collisions")).cache(),
    }


def nulls_last(v):
    return (v is None, v)


def test_request_report_order(cleaned):
    by_borough = requests.requests_by_borough(cleaned["requests"]).collect()
    assert [r["rank"] for r in by_borough] == sorted(r["rank"] for r in by_borough)
    top = requests.top_request_types(cleaned["requests"]).collect()
    assert [(-r["count"], nulls_last(r.complaint_type)) for r in top] == sorted(
        (-r["count"], nulls_last(r.complaint_type)) for r in top
    )
    cases = [r.total_cases for r in requests.resolution_by_agency(cleaned["requests"]).collect()]
    assert cases == sorted(cases, reverse=True)
    months = [(r.year, r.month) for r in requests.requests_monthly(cleaned["requests"]).collect()]
    assert months == sorted(months)
    cells = [(r.day_of_week, r.hour) for r in requests.requests_weekday_hour(cleaned["requests"]).collect()]
    assert cells == sorted(cells)
    series = charts.monthly_series(requests.requests_monthly(cleaned["requests"])).collect()
    assert [r.position for r in series] == list(range(len(series)))
    assert [r.period for r in series] == sorted(r.period for r in series)


def test_traffic_report_order(cleaned):
    peak = [r.total_volume for r in traffic.traffic_peak_hours(cleaned["traffic"]).collect()]
    assert peak == sorted(peak, reverse=True)
    pairs = [(nulls_last(r.borough), nulls_last(r.hour)) for r in traffic.traffic_borough_hour(cleaned["traffic"]).collect()]
    assert pairs == sorted(pairs)


def test_collision_report_order(cleaned):
    severity = [r.total_collisions for r in collisions.collision_severity(cleaned["collisions"]).collect()]
    assert severity == sorted(severity, reverse=True)
    rates = [r.collisions_per_100k for r in collisions.collision_rate(cleaned["collisions"]).collect()]
    assert rates == sorted(rates, reverse=True)
    corridors = collisions.collision_corridors(cleaned["collisions"], min_collisions=1).collect()
    assert len(corridors) == 20
    keys = [(-r.collisions, r.borough, r.on_street_name) for r in corridors]
    assert keys == sorted(keys)
    matrix = charts.weekday_hour_matrix(requests.requests_weekday_hour(cleaned["requests"])).collect()
    assert [(r.day_of_week, r.day) for r in matrix] == list(
        zip(range(1, 8), ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"])
    )
