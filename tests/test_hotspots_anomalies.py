"""Hotspots and traffic anomalies on made-up rows, against brute-force answers."""

from __future__ import annotations

import random
import statistics

from civicspark.plans.anomalies import traffic_anomalies
from civicspark.plans.hotspots import request_hotspots, street_of

REQUEST_DDL = (
    "borough string, latitude double, longitude double, complaint_type string, incident_address string"
)


def test_street_of(spark):
    df = spark.createDataFrame(
        [("12 Main  St",), ("12-14 MAIN ST",), ("7A main st",), ("MAIN ST",), ("  ",), (None,)], "a string"
    )
    assert [r.s for r in df.select(street_of(df.a).alias("s")).collect()] == [
        "MAIN ST", "MAIN ST", "MAIN ST", "MAIN ST", None, None
    ]


def test_hot_street_and_cell_are_found(spark):
    # Made-up requests: one busy street and one busy grid cell in Queens.
    rng = random.Random(3)
    rows = []
    for i in range(30):
        for _ in range(2):
            rows.append(("Queens", 40.5 + 0.01 * i, -73.9, "Noise", f"{rng.randint(1, 99)} STREET {i}"))
    for _ in range(60):
        rows.append(("Queens", 40.7012, -73.8012, "Heat", f"{rng.randint(1, 99)} BUSY AVENUE"))
    rows.append(("Bronx", None, None, "Heat", None))
    got = request_hotspots(spark.createDataFrame(rows, REQUEST_DDL)).collect()
    kinds = {(r.place_kind, r.place) for r in got}
    assert ("street", "BUSY AVENUE") in kinds
    assert any(k == "cell" for k, _ in kinds)
    assert len(got) == 2
    street = [r for r in got if r.place_kind == "street"][0]
    counts = [2] * 30 + [60]
    mean, sd = statistics.fmean(counts), statistics.pstdev(counts)
    assert street.requests == 60 and street.top_request_type == "Heat"
    assert street.z_score == round((60 - mean) / (sd**2 + mean) ** 0.5, 2)


def test_uniform_places_give_no_hotspots(spark):
    rows = [("Bronx", 40.6 + 0.01 * (i % 20), -73.9, "Noise", f"1 STREET {i % 20}") for i in range(400)]
    assert request_hotspots(spark.createDataFrame(rows, REQUEST_DDL)).count() == 0


def test_traffic_anomalies_match_robust_scores(spark):
    # Made-up count intervals of one counter: steady volumes, one spike and one drop.
    rng = random.Random(5)
    volumes = [100 + rng.randint(-5, 5) for _ in range(40)]
    volumes[7], volumes[21] = 900, 0
    rows = [("C1", "NB", "Queens", 2021, 1, d + 1, 8, "00", v) for d, v in enumerate(volumes)]
    rows += [("C2", "SB", "Queens", 2021, 1, d + 11, 8, "00", 50 + 30 * (d == 4)) for d in range(5)]  # too few to be sure
    rows += [("C3", None, "Queens", 2021, 2, d + 1, 8, "00", 50 + 500 * (d == 29)) for d in range(30)]
    df = spark.createDataFrame(
        rows, "id string, direction string, borough string, year int, month int, day int, hour int, mm string, volume int"
    )
    found = traffic_anomalies(df).collect()
    assert [(r.id, r.direction, r.day, r.kind) for r in found if r.id != "C1"] == [("C3", None, 30, "spike")]
    got = {r.day: r for r in found if r.id == "C1"}
    ordered = sorted(volumes)
    median = ordered[(len(ordered) + 1) // 2 - 1]
    deviations = sorted(abs(v - median) for v in volumes)
    mad = deviations[(len(deviations) + 1) // 2 - 1]
    expected = {
        d + 1 for d, v in enumerate(volumes) if abs(0.6745 * (v - median) / (mad + (median + 1) / 40)) > 3.5
    }
    assert set(got) == expected
    assert got[8].kind == "spike" and got[22].kind == "drop"
    assert got[8].typical_volume == median and got[8].mad == mad
