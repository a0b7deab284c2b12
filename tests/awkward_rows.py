"""Generators for small edge-case tables. All data, including the malformed text, is synthetic."""

import random
from datetime import date, datetime, timedelta

from shelfrank.schemas import ADS_LOG, ADVERTISERS, MODELS, VIEWS_LOG

HOT_ADVERTISER = "HOT"
ACTIVE_ADVERTISER_IDS = [
    HOT_ADVERTISER,
    "A",
    "A",
    "B",
    "b ",
    "",
    "007",
    "O'NEIL",
    'SAY "X"',
    "É",
    "IDLE",
    None,
]
INACTIVE_ADVERTISER_IDS = ["a", " A", "B ", "7", "é", "GONE", None]

EDGE_CASE_PRODUCTS = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "007",
        "7",
        " pad ",
        "a,b",
        'say "x"',
        '"',
        '""',
        "back\\",
    ),
    *("#1", "é", "\N{REPLACEMENT CHARACTER}", "\N{GRINNING FACE}", "long" * 9_000),
]
CONTROL_CHAR_PRODUCTS = ["two\nlines", "cr\rlf\r\n", "nul\0"]
PLAIN_PRODUCTS = [f"p{number}" for number in range(45)]

EVENT_TYPES = (
    ["impression"] * 8 + ["click"] * 5 + ["Click", "click ", "hover", "", None]
)
DAYS_IN_MAY = (1, 2, 3, 13, 14, 14, 14, 15, 21, 22, 28)
DAYS = [date(2024, 4, 30), *(date(2024, 5, day) for day in DAYS_IN_MAY)]
DATE_FORMATS = [
    "{:%Y-%m-%d}",
    "{0.year}-{0.month}-{0.day}",
    "{:%Y-%m-%d}T23:10:00-03:00",
    "{:%F} x",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2024-02-30",
        "14/05/2024",
        " 2024-05-14",
        "2024-05-14x",
        "2024-05-14\n",
    ),
    *("2024-05", "0000-01-01", "+2024-05-14"),
    *("0001-01-01", "1582-10-10", "1970-01-01", "9999-12-31"),
]
LANDED_DATES = ["2024-05-29"] * 5 + ["2024-5-29T01", "2024-05-30", "29/5", None]
RATES = [0.0, 0.0, 0.25, 1 / 3, 0.5, 2.0, None, float("nan"), float("inf")]
MALFORMED_CSV_LINES = ["", " ", ",,,,,,", 'a"b,c,d', '"open,c,d', '"a"b,c,d']


def _random_advertiser(rng: random.Random) -> str | None:
    if rng.random() < 0.4:
        return HOT_ADVERTISER
    return rng.choice(
        [
            name
            for name in ACTIVE_ADVERTISER_IDS + INACTIVE_ADVERTISER_IDS
            if name != "IDLE"
        ]
    )


def _random_product(rng: random.Random) -> str | None:
    edge_cases = EDGE_CASE_PRODUCTS + CONTROL_CHAR_PRODUCTS
    return rng.choice(
        rng.choice([PLAIN_PRODUCTS[:2], PLAIN_PRODUCTS, PLAIN_PRODUCTS, edge_cases])
    )


def _generate_events(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        day = rng.choice(DAYS)
        raw_date = (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.1
            else rng.choice(DATE_FORMATS).format(day)
        )
        delay = timedelta(
            days=rng.choice([0, 0, 0, 0, 1, 7]),
            minutes=rng.choice([0, 1, 30, 31, 360, 1410, 1439]),
            microseconds=rng.choice([0, 0, 0, 1, 999_999]),
        )
        logged_at = datetime.fromordinal(day.toordinal()) + delay
        event = (_random_advertiser(rng), _random_product(rng), raw_date, logged_at)
        rows += [event] * rng.choice([1, 1, 1, 2, 7])
    return rows


def _generate_ad_events(rng: random.Random) -> list[tuple]:
    events = _generate_events(rng)
    sequence_numbers = rng.sample(range(-100, 10_000), len(events))
    return [
        (seq, advertiser, product, rng.choice(EVENT_TYPES), raw_date, logged_at)
        for seq, (advertiser, product, raw_date, logged_at) in zip(
            sequence_numbers, events
        )
    ]


def _generate_history(
    rng: random.Random, scores: list, allow_null_products: bool
) -> list[tuple]:
    days = [
        date(2024, 4, 24) + timedelta(days=offset)
        for offset in (0, 1, 2, 5, 6, 7, 8, 10)
    ]
    days.append(date(2024, 5, 13 if allow_null_products else 15))
    rows = []
    for _ in range(700):
        advertiser = _random_advertiser(rng)
        product = _random_product(rng)
        if advertiser is not None and (allow_null_products or product is not None):
            row = (advertiser, product, rng.choice(days), rng.choice(scores))
            rows += [row] * rng.choice([1, 1, 1, 2])
    return [*rows, ("BLANK", None, days[3], None)] if allow_null_products else rows


def _generate_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(150):
        elapsed = timedelta(days=rng.randrange(14), seconds=rng.choice([0, -1]))
        requested_at = datetime(2024, 4, 23) + elapsed
        endpoint = rng.choice(
            ["recommendations"] * 4 + ["history", "history", "History", None]
        )
        model = rng.choice([*MODELS * 4, "top_ctr_df ", None])
        rows += [
            (request_id, requested_at, endpoint, _random_advertiser(rng), model)
        ] * rng.choice([1, 1, 2])
    return rows


def _generate_csv_body(rng: random.Random, required_cols: list[str]) -> str:
    header = rng.choice(
        [required_cols] * 5
        + [
            [*required_cols, "note"],
            [*required_cols, required_cols[0]],
            required_cols[1:],
        ]
    )
    header = rng.sample(header, len(header))
    generators = {
        "advertiser_id": lambda: _random_advertiser(rng),
        "product_id": lambda: rng.choice(
            rng.choice([PLAIN_PRODUCTS, EDGE_CASE_PRODUCTS])
        ),
        "type": lambda: rng.choice(EVENT_TYPES),
        "date": lambda: rng.choice(LANDED_DATES),
        "note": lambda: "a, b",
    }

    def format_line(fields: list[str | None]) -> str:
        return ",".join(_format_csv_field(rng, field or "") for field in fields)

    lines = [
        format_line(header) if rng.random() < 0.9 else rng.choice(MALFORMED_CSV_LINES)
    ]
    for _ in range(rng.choice([0, 4, 4 if len(required_cols) == 1 else 60])):
        valid_line = format_line([generators[name]() for name in header])
        lines.append(
            valid_line if rng.random() < 0.85 else rng.choice(MALFORMED_CSV_LINES)
        )
    line_ending = rng.choice(["\n", "\r\n"])
    bom = rng.choice(["", "", "\N{ZERO WIDTH NO-BREAK SPACE}"])
    return (
        bom + line_ending.join(lines) + rng.choice(["", line_ending])
        if rng.random() < 0.95
        else ""
    )


def _format_csv_field(rng: random.Random, text: str) -> str:
    if "," in text or '"' in text or rng.random() < 0.2:
        return '"' + text.replace('"', '""') + '"'
    return text
