"""Backlogs, subtotals, changes, recovered boroughs and address estimates, on made-up rows and by their laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import oracle
from civicspark.plans import active_addresses as addresses
from civicspark.plans import borough_recovery as recovery
from civicspark.plans.backlog import open_requests_daily
from civicspark.plans.changes import FIELDS, apply_changes, field_changes, field_text
from civicspark.plans.cleaning import clean_requests
from civicspark.plans.subtotals import request_subtotals
from civicspark.plans.upsert import merge_requests
from civicspark.tables import read_table


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n, 12)


def test_open_requests_of_made_up_agencies(spark):
    rows = [("A", day(1), day(1)), ("A", day(1), day(3)), ("A", day(3), None), (None, day(2), day(9)), ("A", day(5), day(4)), ("B", day(4), None)]
    found = open_requests_daily(spark.createDataFrame(rows, "agency string, created_date timestamp_ntz, closed_date timestamp_ntz"))
    assert {(r.agency, r.day.day): tuple(r[2:]) for r in found.collect()} == {
        ("A", 1): (2, 1, 1), ("A", 2): (0, 0, 1), ("A", 3): (1, 1, 1), ("A", 4): (0, 0, 1),
        (None, 2): (1, 0, 1), (None, 3): (0, 0, 1), (None, 4): (0, 0, 1), ("B", 4): (1, 0, 1),
    }


def test_subtotals_tell_missing_agencies_from_totals(spark):
    rows = [("Bronx", None, 2024, 1, 1.0), ("Bronx", "A", 2024, 1, 2.0), ("Bronx", "A", 2024, 2, 720.5), ("Queens", "A", 2024, 2, None)]
    found = request_subtotals(spark.createDataFrame(rows, "borough string, agency string, year int, month int, resolution_hours double"))
    found = {tuple(r[:6]): tuple(r[6:]) for r in found.collect()}
    assert found[None, None, None, True, True, True] == (4, 2, 1.5)
    assert found["Bronx", None, "2024-01", False, False, False] == (1, 1, 1.0)
    assert found["Bronx", None, "2024-01", False, True, False] == (2, 2, 1.5)
    assert found[None, None, None, True, False, True] == (1, 1, 1.0)
    assert found["Queens", None, None, False, True, True] == (1, 0, None)
    kinds = {}
    for key, (requests, _, _) in found.items():
        kinds[key[3:]] = kinds.get(key[3:], 0) + requests
    assert kinds == {(a, b, c): 4 for a in (True, False) for b in (True, False) for c in (True, False)}


def test_changes_turn_the_old_table_into_the_new_one(spark, odd_dir):
    before = clean_requests(read_table(spark, odd_dir, "service_requests")).cache()
    after = merge_requests(before, read_table(spark, odd_dir, "request_refresh")).cache()
    changes = field_changes(before, after)
    assert changes.where("change = 'changed'").count() > 0 and changes.where("change = 'added'").count() > 0
    expected = after.select("unique_key", *(field_text(f).alias(f) for f in FIELDS))
    assert oracle.rows_of(apply_changes(before, changes)) == oracle.rows_of(expected)
    assert field_changes(after, after).isEmpty()


def test_boroughs_recovered_from_made_up_requests(spark, scratch):
    mapped = [
        ("1", "QUEENS", "40.701", "-73.801"), ("1", "queens", "40.701", "-73.801"), ("2", "BRONX", "40.709", "-73.809"),
        ("3", "NEW JERSEY", "40.701", "-73.801"), (None, "QUEENS", "40.701", "-73.801"), ("4", "QUEENS", "40.715", "-73.801"), ("5", "QUEENS", "0", "x"),
    ]
    requests = spark.createDataFrame(mapped, "unique_key string, borough string, latitude string, longitude string")
    crashes = [
        ("tie", "2024-01-02", None, "40.705", "-73.805"), ("one", "2024-01-02", " ", "40.7199", "-73.8001"), ("none", "2024-01-02", "", "41", "-73.8"),
        ("lost", "2024-01-02", None, None, "0"), ("undated", "n/a", None, "40.705", "-73.805"), ("known", "2024-01-02", "BRONX", "40.715", "-73.801"),
    ]
    crashes += crashes[:1]
    collisions = spark.createDataFrame(crashes, "collision_id string, crash_date string, borough string, latitude string, longitude string")
    collisions = collisions.withColumns({c: F.lit("0") for c in ("number_of_persons_injured", "number_of_persons_killed")})
    cells = recovery.boroughs_by_cell(requests)
    found = {r.collision_id: (r.borough, r.requests) for r in recovery.recover_boroughs(collisions, cells).collect()}
    assert found == {"tie": ("Bronx", 1), "one": ("Queens", 1), "none": (None, 0), "lost": (None, 0)}
    table = recovery.write_recovered_collisions(spark, collisions, cells, f"{scratch}/collisions")
    assert {(r.collision_id, r.borough) for r in spark.read.parquet(table.path).collect()} == {("tie", "Bronx"), ("one", "Queens"), ("known", "Bronx")}


@pytest.fixture(scope="module")
def summaries(spark):
    """Made-up requests of 2023 and 2024 from 20,000 addresses, and their daily summaries."""
    rng = random.Random(5)
    rows = [(rng.choice(["BRONX", "QUEENS"]), dt.date(2023, 1, 1) + dt.timedelta(days=int(730 * rng.random() ** 2)), rng.randint(1, 20_000)) for _ in range(60_000)]
    raw = spark.createDataFrame([(b, str(d), f"{a}  main st") for b, d, a in rows], "borough string, created_date string, incident_address string")
    return rows, addresses.daily_addresses(raw).cache()


def test_addresses_of_any_period(summaries):
    rows, daily = summaries
    for first, last in [(0, 0), (3, 40), (200, 600), (0, 729)]:
        first, last = (dt.date(2023, 1, 1) + dt.timedelta(days=n) for n in (first, last))
        for borough, found in addresses.addresses_between(daily, first, last).collect():
            exact = len({a for b, d, a in rows if b.title() == borough and first <= d <= last})
            assert abs(found - exact) <= 0.05 * exact


def test_addresses_of_twelve_months(summaries):
    rows, daily = summaries
    found = {(r.borough, r.month): r.addresses for r in addresses.active_addresses(daily).collect()}
    assert len(found) == 5 * 24 and found["Manhattan", "2023-05"] == 0
    exact = len({a for b, d, a in rows if b == "BRONX" and dt.date(2023, 3, 1) <= d < dt.date(2024, 3, 1)})
    assert abs(found["Bronx", "2024-02"] - exact) <= 0.05 * exact
