"""Dataset catalog, dataset specs and city reference data.

City specifics live here as data, so that another city needs only new specs:
the endpoints and row caps of the paged record API, the borough alias table
and the borough populations used for per-capita rates.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Borough spellings (upper case, spaces trimmed) and their canonical names.
BOROUGH_ALIASES: dict[str, str] = {
    "MANHATTAN": "Manhattan",
    "BROOKLYN": "Brooklyn",
    "QUEENS": "Queens",
    "BRONX": "Bronx",
    "STATEN ISLAND": "Staten Island",
    "STATEN IS": "Staten Island",
}

# The five canonical borough names, in the order reports list them.
BOROUGHS: tuple[str, ...] = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island")

# Borough residents, 2020 census.
BOROUGH_POPULATION: dict[str, int] = {
    "Manhattan": 1_694_251,
    "Brooklyn": 2_736_074,
    "Queens": 2_405_464,
    "Bronx": 1_472_654,
    "Staten Island": 495_747,
}

# Weekday labels for day_of_week 1 (Sunday) .. 7 (Saturday).
WEEKDAY_LABELS: tuple[str, ...] = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


@dataclass(frozen=True)
class ApiDataset:
    """One dataset of the paged record API."""

    name: str
    endpoint: str
    description: str
    row_cap: int


# The paged record API: dataset name -> endpoint and row cap.
API_ROOT = "https://data.cityofnewyork.us/resource"
CATALOG: dict[str, ApiDataset] = {
    "311_requests": ApiDataset(
        "311_requests", f"{API_ROOT}/erm2-nwe9.json", "311 service requests", 500_000
    ),
    "traffic_volume": ApiDataset(
        "traffic_volume", f"{API_ROOT}/btm5-ppia.json", "Automated traffic volume counts", 200_000
    ),
    "collisions": ApiDataset(
        "collisions", f"{API_ROOT}/h9gi-nx95.json", "Motor vehicle collisions", 300_000
    ),
}

# Largest page the API serves in one request.
MAX_PAGE_SIZE = 50_000


def api_dataset(name: str) -> ApiDataset:
    """Look up a catalog dataset, failing with the list of valid names."""
    try:
        return CATALOG[name]
    except KeyError:
        raise ValueError(
            f"Unknown dataset {name!r}; valid names are: {', '.join(sorted(CATALOG))}"
        ) from None


@dataclass(frozen=True)
class Check:
    """One validity rule of a cleaner; a row failing it is dropped with ``reason``.

    ``rule`` is ``"not_null"``, ``"min"`` (NULL or below ``bound`` fails) or
    ``"known_borough"`` (text not in the alias table, or NULL, fails).
    """

    reason: str
    column: str
    rule: str
    bound: int | None = None


@dataclass(frozen=True)
class CleaningSpec:
    """Declarative description of how one raw dataset is cleaned.

    Steps, in order: normalise headers; check ``required`` columns; keep the
    ``keep`` columns that exist, in that order (``None`` keeps every column);
    parse ``timestamps``, ``dates`` and ``doubles`` in place and append the
    ``integers`` (new column, raw column) pairs; drop rows failing ``checks``
    (first failing check is the reason); make the borough canonical (in place,
    or appended as ``borough`` when ``borough_from`` is another column); append
    calendar parts of ``calendar_from`` and the ``elapsed`` hours; finally keep
    one row per ``key`` ordered by ``survivor`` then all other columns, or,
    without a key, remove exact repeated rows.
    """

    dataset: str
    required: tuple[str, ...]
    keep: tuple[str, ...] | None
    checks: tuple[Check, ...]
    timestamps: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    doubles: tuple[str, ...] = ()
    integers: tuple[tuple[str, str], ...] = ()
    borough_from: str = "borough"
    calendar_from: str | None = None
    weekday_hour: bool = False
    elapsed: tuple[str, str, str] | None = None
    key: str | None = None
    survivor: tuple[tuple[str, str], ...] = field(default=())


REQUESTS_SPEC = CleaningSpec(
    dataset="311_requests",
    required=("unique_key", "created_date", "closed_date", "borough", "latitude", "longitude"),
    keep=(
        "unique_key", "created_date", "closed_date", "agency", "complaint_type", "descriptor",
        "status", "borough", "latitude", "longitude", "city", "zip_code",
    ),
    checks=(
        Check("bad_created_date", "created_date", "not_null"),
        Check("null_borough", "borough", "not_null"),
    ),
    timestamps=("created_date", "closed_date"),
    doubles=("latitude", "longitude"),
    calendar_from="created_date",
    weekday_hour=True,
    elapsed=("resolution_hours", "created_date", "closed_date"),
    key="unique_key",
    # Latest closing first (open requests last), then earliest opening.
    survivor=(("closed_date", "desc"), ("created_date", "asc")),
)

TRAFFIC_SPEC = CleaningSpec(
    dataset="traffic_volume",
    required=("yr", "m", "d", "hh", "vol", "boro"),
    keep=("id", "yr", "m", "d", "hh", "mm", "vol", "boro", "direction", "fromst", "tost"),
    checks=(
        Check("bad_volume", "volume", "min", 0),
        Check("null_year", "year", "not_null"),
    ),
    integers=(("volume", "vol"), ("year", "yr"), ("month", "m"), ("day", "d"), ("hour", "hh")),
    borough_from="boro",
)

COLLISIONS_SPEC = CleaningSpec(
    dataset="collisions",
    required=(
        "crash_date", "borough", "latitude", "longitude",
        "number_of_persons_injured", "number_of_persons_killed",
    ),
    keep=None,
    checks=(
        Check("bad_crash_date", "crash_date", "not_null"),
        Check("borough_not_allowed", "borough", "known_borough"),
    ),
    dates=("crash_date",),
    doubles=("latitude", "longitude"),
    integers=(
        ("persons_injured", "number_of_persons_injured"),
        ("persons_killed", "number_of_persons_killed"),
    ),
    calendar_from="crash_date",
    key="collision_id",
)

SPECS: dict[str, CleaningSpec] = {
    s.dataset: s for s in (REQUESTS_SPEC, TRAFFIC_SPEC, COLLISIONS_SPEC)
}

# Raw table names of each dataset in a data folder.
RAW_TABLES: dict[str, str] = {
    "311_requests": "service_requests",
    "traffic_volume": "traffic_counts",
    "collisions": "collisions",
}
