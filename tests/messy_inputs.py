"""Synthetic input tables for tests, with deliberately corrupted keys and values."""

import math
import random
from datetime import datetime, timedelta

from panelcast.domain import (
    CHANNELS,
    CONTEXT_SERIES,
    EMAIL_TYPES,
    SPECIALTIES,
    TARGET_BRANDS,
)

MONTHS = [f"{year}-{month:02d}" for year in (2019, 2020) for month in range(1, 13)][8:]
INVALID_MONTHS = [
    None,
    "",
    "2020-13",
    "2020-00",
    "2020/03",
    "2020-3",
    "2020-03\n",
    "٢٠٢٠-03",
    "tbd",
]

# The last two regions with sales sort differently in code point order and UTF-16 order.
REGIONS_WITH_SALES = [
    "region_2",
    "region_10",
    "Region_2",
    "",
    "missing",
    'a,"b"\nc ',
    "～",
    "\U0001f30d",
]
REGIONS_WITHOUT_SALES = ["north", "o'neill\\"]
REGIONS = [*REGIONS_WITH_SALES, *REGIONS_WITHOUT_SALES]

_INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
_EDGE_CASE_SPECIALTIES = [
    None,
    "Cardiology",
    "cardiology ",
    "a.b `c`",
    "${x}",
    "",
    "é" * 250,
]
_SPECIALTIES = [*SPECIALTIES * 3, *_EDGE_CASE_SPECIALTIES]
_CONTENTS = ["c", None, "", " a,b ", 'say "hi"\\', "one\r\ntwo\rthree\n", "#\\N", " "]
_BRANDS = [*TARGET_BRANDS * 8, "Brand_1", None]


def make_messy_tables() -> dict[str, list[tuple]]:
    """Return shuffled rows for every input table, keyed by table name."""
    rng = random.Random(7)
    tables = {
        "sales_train": _make_sales_rows(rng),
        "submission_sample": _make_submission_rows(),
        "regions": _make_region_rows(),
        "regions_hcps": _make_registry_rows(),
        "hcps": _make_hcp_rows(rng),
        "rtes": _make_email_rows(rng),
        "activity": _make_activity_rows(rng),
        "sales_revisions": _make_revision_rows(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_sales_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for region_scale, region in enumerate(REGIONS, start=1):
        brands = [
            *CONTEXT_SERIES,
            *(TARGET_BRANDS if region in REGIONS_WITH_SALES else ()),
        ]
        for month_idx, month in enumerate(MONTHS):
            for brand in brands:
                base_sales = (
                    region_scale
                    * (20 + month_idx)
                    * (1 if brand in TARGET_BRANDS else 9)
                )
                if rng.random() < 0.9:
                    rows.append(
                        (month, region, brand, base_sales * rng.uniform(0.9, 1.1))
                    )
    rows += rng.sample(rows, 30)
    conflicting_values = [0.0, -2.5, *_INVALID_NUMBERS]
    rows += [(*row[:3], rng.choice(conflicting_values)) for row in rng.sample(rows, 40)]
    rows += [(month, "north", "brand_1", 5.0) for month in INVALID_MONTHS]
    return rows + [
        (None, None, None, None),
        ("2020-01", None, "brand_1", 3.0),
        ("2020-01", "north", None, 3.0),
        ("2020-01", "region_2", "Brand_1", 4.0),
        ("2020-02", "region_2", "Brand_1", 4.0),
        ("2020-02", "region_10", "brand_9", -4.0),
        ("2000-02", "region_10", "brand_1", 0.0),
        ("2000-02", "region_10", "brand_3_market", 0.0),
        ("2000-02", "region_10", "brand_12_market", 0.0),
        ("1900-02", "region_2", "brand_2", None),
        ("2020-12", "newcomer", "brand_2", 7.0),
    ]


def _make_submission_rows() -> list[tuple]:
    keys = [
        (month, region, brand)
        for month in [*MONTHS[-6:], "2021-01"]
        for region in [*REGIONS_WITHOUT_SALES, "", "nowhere"]
        for brand in TARGET_BRANDS
    ]
    keys += [("2020-13", "north", "brand_1"), ("2020-05", "north", "brand_3")]
    return [(*key, 0.0, None, math.nan) for key in keys]


def _make_region_rows() -> list[tuple]:
    rows = [
        (name, 900 * k, 2.5 * k, 100.0 + k, 110.0 - k)
        for k, name in enumerate(REGIONS[2:])
    ]
    return rows + [
        ("region_2", None, math.nan, math.inf, 5.0),
        ("unused", 10, None, None, None),
    ]


def _make_registry_rows() -> list[tuple]:
    rows = [
        (name, 1.0, 2.0, 3.0, 10 * k, k, None) for k, name in enumerate(REGIONS[:-2])
    ]
    return rows + [("only_registered", None, None, None, 1, 2, 3)]


def _make_contact_key(rng: random.Random) -> tuple:
    """Return a random (hcp, region, brand) key, skewed so a third of contacts share one region."""
    hcp = rng.choice([None, "", *(f"hcp_{i}" for i in range(12))])
    return (
        hcp,
        rng.choice([*REGIONS, None, "NORTH", *["north"] * 5]),
        rng.choice(_BRANDS),
    )


def _make_hcp_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            *_make_contact_key(rng)[:2],
            rng.choice(_SPECIALTIES),
            rng.choice([1, 2, 3, 10, -1, None]),
        )
        for _ in range(120)
    ]
    return rows + [
        ("hcp_1", "no_tier", "cardiology", None),
        (None, "no_specialty", None, 1),
    ]


def _make_email_rows(rng: random.Random) -> list[tuple]:
    timestamps = [
        f"{month}-28 23:30:00{offset}" for month in MONTHS for offset in ("", "-08:00")
    ]
    rows = [
        (
            *_make_contact_key(rng),
            rng.choice(_SPECIALTIES),
            rng.choice([*EMAIL_TYPES * 2, "Event", None]),
            rng.choice(_CONTENTS),
            rng.choice([*timestamps, *INVALID_MONTHS, "2020-03", "28/03/2020"]),
            rng.choice([0, 0, 1, 2**40, None]),
        )
        for _ in range(900)
    ]
    return rows + rows[:50] + [(None,) * 8]


def _make_activity_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            *_make_contact_key(rng),
            rng.choice([*MONTHS * 4, *INVALID_MONTHS]),
            rng.choice(_SPECIALTIES),
            rng.choice([*CHANNELS * 2, "F2F", None]),
            rng.choice([1.0, 1.5, 1.25, 0.25, -0.75, -2.0, *_INVALID_NUMBERS]),
        )
        for _ in range(900)
    ]
    return rows + rows[:50] + [(None,) * 7]


def _make_revision_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            revision_id,
            datetime(2021, 1, 1) + timedelta(days=rng.randrange(4)),
            rng.choice([*MONTHS[3:6], "2018-07", "2020-13", None]),
            rng.choice([*REGIONS[:3], "north", None]),
            rng.choice([*TARGET_BRANDS, "brand_12_market", None]),
            rng.choice([*(rng.uniform(-5, 500) for _ in range(8)), *_INVALID_NUMBERS]),
            rng.random() < 0.3,
        )
        for revision_id in range(400)
    ]
    # This revision deletes the only sales record for its month and brand.
    rows.append(
        (400, datetime(2021, 1, 9), "2000-02", "region_10", "brand_1", None, True)
    )
    return rows + rows[:40]
