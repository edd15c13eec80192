"""Joins by time, distance and likeness, and runs of events, against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import oracle
from civicspark.operators.asof import latest_before
from civicspark.operators.episodes import episodes
from civicspark.operators.similar_names import most_similar
from civicspark.plans.repeat_problems import repeat_problems
from civicspark.plans.road_faults import (
    ROAD_FAULTS_NEAR_COLLISIONS_SQL,
    road_faults_near_collisions,
    run_road_faults_near_collisions,
)
from civicspark.plans.street_traffic import traffic_before_collision

START = dt.datetime(2023, 1, 1)


def hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def test_episodes_equal_a_plain_loop(spark):
    rng = random.Random(1)
    events = [(rng.choice("ab"), hours(rng.randint(0, 30_000))) for _ in range(150)]
    events += [("busy", hours(n // 10)) for n in range(2000)] + [("gap", hours(n * 720)) for n in range(3)]
    events += [("gap", hours(5000)), ("gap", hours(5720) + dt.timedelta(seconds=1)), ("none", None)]
    expected = set()
    for key in {k for k, _ in events}:
        run = []
        for time in [*sorted(t for k, t in events if k == key and t), dt.datetime.max]:
            if run and time - run[-1] > dt.timedelta(hours=720):
                expected.add((key, run[0], run[-1], len(run)))
                run = []
            run.append(time)
    found = episodes(spark.createDataFrame(events, "k string, t timestamp_ntz"), ["k"], "t", 720)
    assert {tuple(r) for r in found.collect()} == expected


def test_one_request_is_no_repeated_problem(spark):
    rows = [
        ("1", "2024-01-01", "BRONX", "Noise", "1 MAIN ST"), ("1", "2024-01-03", "bronx ", "NOISE ", " 1 main  st"),
        ("2", "2024-02-02", "BRONX", "Noise", "2 MAIN ST"), ("3", "2024-03-01", "Bronx", "noise", "2  Main St "),
        ("4", "2024-04-01", "Bronx", "noise", None), ("5", "n/a", "Bronx", "noise", "2 MAIN ST"),
    ]
    raw = spark.createDataFrame(rows, "unique_key string, created_date string, borough string, complaint_type string, incident_address string")
    assert [tuple(r) for r in repeat_problems(raw).collect()] == [
        ("Bronx", "2 MAIN ST", "NOISE", dt.datetime(2024, 2, 2), dt.datetime(2024, 3, 1), 2)
    ]


def metres(a: tuple, b: tuple) -> float:
    (la, oa), (lb, ob) = ((math.radians(x) for x in p) for p in (a, b))
    return 2 * 6_371_000 * math.asin(math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2))


def test_near_faults_equal_all_pairs(spark):
    rng = random.Random(2)
    centres = [(40.7, -74.0), (-33.9, 179.9999), (89.9995, 12.0), (0.0001, 0.0001)]

    def point() -> tuple:
        lat, lon = rng.choice(centres)
        lat, lon = lat + rng.uniform(-0.004, 0.004), lon + rng.uniform(-0.004, 0.004)
        return min(lat, 90.0), lon if lon <= 180 else lon - 360

    day = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(6)]
    crashes = [(str(i), rng.choice(day), *point()) for i in range(150)] + [("far", day[0], 0.0, 5.0), ("lost", day[0], None, None)]
    faults = [(rng.choice(["Pothole", " POTHOLE ", "Noise"]), *point(), rng.choice(day[:4]), rng.choice([None, *day[2:]])) for _ in range(300)]
    expected = {}
    for key, crashed, *at in crashes:
        near = [
            metres(at, f[1:3]) for f in faults
            if None not in at and 0 not in at and f[0].strip().lower() == "pothole" and f[3] <= crashed and (not f[4] or f[4] >= crashed)
        ]
        near = [m for m in near if m <= 200]
        if near:
            expected[key] = (len(near), round(min(near), 4))
    collisions = spark.createDataFrame(crashes, "collision_id string, crash_date date, latitude double, longitude double")
    requests = spark.createDataFrame(faults, "complaint_type string, latitude double, longitude double, created_date date, closed_date date")
    found = road_faults_near_collisions(collisions, requests)
    assert len(expected) > 20
    assert {r.collision_id: (r.open_faults, round(r.nearest_m, 4)) for r in found.collect()} == expected


def test_near_faults_equal_their_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        found = run_road_faults_near_collisions(spark, folder).selectExpr("* EXCEPT (nearest_m)", "round(nearest_m, 3) AS nearest_m")
        sql = f"SELECT * REPLACE (round(nearest_m, 3) AS nearest_m) FROM ({ROAD_FAULTS_NEAR_COLLISIONS_SQL})"
        oracle.assert_same(found, oracle.duckdb_over(folder), sql)


def test_latest_before_equals_a_plain_search(spark):
    rng = random.Random(3)
    seen = [(rng.choice("ab"), hours(rng.randint(10, 400) / 2), rng.randint(0, 9)) for _ in range(150)]
    asked = [(rng.choice("abc"), hours(rng.randint(0, 1000) / 2), i) for i in range(200)]
    rows = spark.createDataFrame(asked, "k string, at timestamp_ntz, id int").repartition(3)
    found = latest_before(rows, spark.createDataFrame(seen, "k string, seen_at timestamp_ntz, v int"), ["k"], "at", "seen_at", "v")
    expected = {i: max(((t, v) for k, t, v in seen if k == key and t <= at), default=(None, None)) for key, at, i in asked}
    assert {r.id: (r.seen_at, r.v) for r in found.collect()} == expected


def test_traffic_before_made_up_collisions(spark):
    counts = [
        ("1", "BRONX", "2024", "1", "5", "7", "45", "30", "Main  St", "NB"), ("2", "bronx", "2024", "1", "5", "7", "45", "50", "MAIN ST ", "SB"),
        ("1", "BRONX", "2024", "1", "5", "9", "0", "99", "MAIN ST", "NB"), ("1", "BRONX", "2024", "2", "30", "9", "0", "9", "MAIN ST", "NB"),
        ("1", "BRONX", "2024", "1", "5", "8", "0", "-1", "MAIN ST", "NB"), ("1", "QUEENS", "2024", "1", "5", "8", "0", "70", "MAIN ST", "NB"),
    ]
    traffic = spark.createDataFrame(counts, "ID string, Boro string, Yr string, M string, D string, HH string, MM string, Vol string, street string, Direction string")
    day = dt.date(2024, 1, 5)
    crashes = [
        ("a", "Bronx", "main st", day, "8:59"), ("b", "Bronx", "MAIN ST", day, "7:44"), ("c", "Bronx", " ", day, "8:00"),
        ("d", "Bronx", "MAIN ST", day, "24:00"), ("e", "Bronx", "MAIN ST", day + dt.timedelta(days=40), "00:00"), ("f", "Bronx", "MAIN ST", day, None),
    ]
    collisions = spark.createDataFrame(crashes, "collision_id string, borough string, on_street_name string, crash_date date, crash_time string")
    found = {r.collision_id: (r.counted_at, r.volume) for r in traffic_before_collision(collisions, traffic).collect()}
    assert found == {"a": (dt.datetime(2024, 1, 5, 7, 45), 50), "b": (None, None), "e": (dt.datetime(2024, 1, 5, 9), 99)}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_most_similar_names_equal_all_pairs(spark):
    rng = random.Random(4)
    known = ["", "A", "12 STREET", "13 STREET", "É 漢字 ROAD", "MARTIN LUTHER KING BOULEVARD NORTH", "MARTIN LUTHER KING BOULEVARD SOUTH"]
    known += ["".join(rng.choice("AB ") for _ in range(rng.randint(1, 24))) for _ in range(60)]
    names = {"", "B1", "12 STRET", "X" * 3000, *known[:4]}
    for _ in range(200):
        name = list(rng.choice(known))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(name))
            name[at : at + rng.randint(0, 1)] = rng.choice(["", "A", "Z", "2"])
        names.add("".join(name))

    def digits(text: str) -> str:
        return "".join(c for c in text if c in "0123456789")

    expected = {n: min(((edits(n, k), k) for k in known if digits(k) == digits(n) and abs(len(k) - len(n)) < 3), default=(9, "")) for n in names}
    found = most_similar(spark.createDataFrame([(n,) for n in [*names, None]], "n string"), spark.createDataFrame([(k,) for k in known], "k string"))
    assert {r.name: (r.distance, r.match) for r in found.collect()} == {n: e if e[0] < 3 else (None, None) for n, e in expected.items()}
