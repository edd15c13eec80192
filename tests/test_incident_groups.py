"""Incident groups against a comparison of all pairs of made-up requests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from civicspark.plans.incident_groups import incident_groups, located_requests

SCHEMA = "unique_key string, opened timestamp_ntz, kind string, lat double, lon double"


def metres(a: tuple, b: tuple) -> float:
    (la, oa), (lb, ob) = ((math.radians(x) for x in p[3:5]) for p in (a, b))
    return 2 * 6_371_000 * math.asin(math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2))


def by_all_pairs(rows: list[tuple]) -> set[tuple]:
    group = {r[0]: r[0] for r in rows}
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if a[2] == b[2] and abs(a[1] - b[1]) <= dt.timedelta(hours=6) and metres(a, b) <= 100:
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if g == high else g for k, g in group.items()}
    size = Counter(group.values())
    return {(k, g, size[g]) for k, g in group.items() if size[g] > 1}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 3, 30, 20)
    centres = [(40.7, -74.0), (-33.9, 179.9999), (0.0001, 0.0001)]
    rows = []
    for n in range(600):
        lat, lon = rng.choice(centres)
        lat, lon = lat + rng.uniform(-0.004, 0.004), lon + rng.uniform(-0.004, 0.004)
        opened = start + dt.timedelta(minutes=rng.randint(0, 3000))
        rows.append((str(n), opened, rng.choice("AB"), lat, lon if lon <= 180 else lon - 360))
    # Exactly six hours apart, a second more, and a busy place.
    rows += [(f"edge-{n}", start + dt.timedelta(hours=h, seconds=s), "C", 50.0, 8.0) for n, (h, s) in enumerate([(0, 0), (6, 0), (12, 1)])]
    rows += [(f"busy-{n}", start + dt.timedelta(hours=n % 40), "D", 50.0, 8.0 + n % 3 * 1e-3) for n in range(300)]
    found = incident_groups(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len({r.unique_key for r in found})
    assert {tuple(r) for r in found} == by_all_pairs(rows)


def test_no_requests_give_no_groups(spark):
    assert incident_groups(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_versions_of_a_request_are_one(spark):
    rows = [
        ("1", "2024-01-02", "Noise", "40.7", "-74"), ("1", "2024-01-01", " noise", "40.8", "-74"), ("2", "2024-01-01", "Noise", "0", "-74"),
        ("3", "soon", "Noise", "40.7", "-74"), ("4", "2024-01-01", None, "40.7", "-74"), (None, "2024-01-01", "Noise", "40.7", "-74"),
    ]
    raw = spark.createDataFrame(rows, "unique_key string, created_date string, complaint_type string, latitude string, longitude string")
    assert [tuple(r) for r in located_requests(raw).collect()] == [("1", dt.datetime(2024, 1, 1), "NOISE", 40.8, -74.0)]
