"""Small edge-case tables with nulls, duplicates, malformed strings, ties and boundary timestamps.

All data, including the corrupted text, is synthetic and generated with a fixed seed.
"""

import json
import random
from datetime import timedelta

from storetide.functions.macs import PLACEHOLDER_MAC
from storetide.rules import DAY, HOUR
from storetide.sources.schemas import LOG_FIELDS
from tests.builders import MONDAY, to_naive_timestamp

MACS = [
    f"{prefix}:00:00:00:00:{suffix:02x}"
    for prefix in ("a4", "da")
    for suffix in range(12)
]
EDGE_CASE_MACS = [
    None,
    "",
    " ",
    MACS[0].upper(),
    f" {MACS[0]}",
    "a4:00",
    "a4-00-00-00-00-01",
    "～",
    "😀",
    'x"\\' * 400,
]
EDGE_CASE_TIMES = [
    None,
    "",
    f" {MONDAY}",
    f"{MONDAY}\n",
    f"-{MONDAY}",
    f"+{MONDAY}",
    f"{MONDAY}.5",
    f"{MONDAY}000",
    "１２３",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "-1",
    "0",
    "007",
    "61.5",
    "3m",
    " 7",
    "99999999999",
]

# Values on both sides of the thresholds for buckets, gaps, bounces, deep visits and delays.
STEPS = [0, 1, 30, 59, 60, 60, 61, 120, 179, 180, 181, 299, 300, 300, 301, 601, 1800]
STAYS = [0, 0, 1, 60, 179, 180, 181, 300, 1199, 1200, 1201, 4000]
DELAYS = [0, 0.5, 20, 20, 200, 200, 900, 3599.999999, 3600, 3600.000001, -0.000001, DAY]

SHOPS = [
    (1, 'Tea, Cups & "More"', 10, "Zürich", "food"),
    (2, "Shoes", 10, "Zürich", "fashion"),
    (3, "Shoes", 10, "Zürich", None),
    (4, "Corner", None, "zürich", "food"),
    (5, "Kiosk", 11, None, "food"),
    (6, "Never visited", 11, "Oslo", "toys"),
]
PROBES = [
    ("00000001", 1, "entrance", 0.0, 0.0),
    ("00000002", 1, "aisle", 12.0, 0.0),
    ("00000003", 1, "checkout", 0.0, 9.0),
    ("00000004", 1, "aisle", float("nan"), 1.0),
    ("00000005", 2, "checkout", None, None),
    ("00000006", 2, None, 3.0, float("inf")),
    ("00000007", 4, "", 1.0, 1.0),
    ("00000008", 99, "entrance", 1.0, 1.0),
    ("00000009", None, "entrance", 1.0, 1.0),
    ("0000000a", 6, "silent", 1.0, 1.0),
]
LOG_PROBE_IDS = [probe[0] for probe in PROBES[:-1]] + ["ffffffff", "", None]


def generate_edge_case_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(11)
    log = _generate_probe_log(rng)
    records = _generate_visit_records(rng)
    return {
        "probe_log": log,
        "log_lines": [
            (n, f"file-{n % 3}.log", _generate_log_line(rng, row[:5]))
            for n, row in enumerate(log)
        ],
        "probe_uploads": _generate_uploads(rng, log),
        "visit_records": records,
        "people_flow": _generate_flow(rng, records),
        "probes": PROBES,
        "shops": SHOPS,
        "device_labels": [
            (mac, rng.choice(["shopper", "shopper", "staff"]))
            for mac in MACS + MACS[:6]
        ],
        "events": _with_duplicates(rng, [_generate_event(rng) for _ in range(300)]),
    }


def _maybe_inject_edge_case(rng, value, edge_cases):
    return value if rng.random() < 0.92 else rng.choice(edge_cases)


def _generate_mac(rng):
    return (
        PLACEHOLDER_MAC
        if rng.random() < 0.3
        else _maybe_inject_edge_case(rng, rng.choice(MACS), EDGE_CASE_MACS)
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_probe_log(rng):
    """Generate sighting sequences that start around midnight, leaving one day in the date range empty."""
    rows = []
    for mac in EDGE_CASE_MACS + [_generate_mac(rng) for _ in range(130)]:
        t = MONDAY + rng.choice([49, 50, 53, 54]) * DAY + rng.randrange(-40, 150) * 60
        nearby_probe_ids = rng.choice(
            [LOG_PROBE_IDS[:4], LOG_PROBE_IDS[:4], LOG_PROBE_IDS]
        )
        for _ in range(rng.choice([1, 1, 2, 5, 14])):
            for probe_id in rng.sample(nearby_probe_ids, rng.choice([1, 1, 2, 4])):
                distance = rng.choice([1, 4, 5, 6, 10, 11, 20, 50, 51])
                measurements = [
                    _maybe_inject_edge_case(rng, str(n), EDGE_CASE_NUMBERS)
                    for n in (90 - distance - rng.randrange(5), distance)
                ]
                reading = (
                    probe_id,
                    mac,
                    _maybe_inject_edge_case(rng, str(t), EDGE_CASE_TIMES),
                    *measurements,
                )
                delays = rng.choices(DELAYS, k=_maybe_inject_edge_case(rng, 1, [2]))
                rows += [
                    (*reading, to_naive_timestamp(t) + timedelta(seconds=delay))
                    for delay in delays
                ]
            t += rng.choice(STEPS)
    return _with_duplicates(rng, rows)


def _generate_log_line(rng, values):
    fields = dict(zip(LOG_FIELDS, values))
    text = json.dumps(fields, separators=(",", ":"), ensure_ascii=False)
    variants = [
        *("", "   ", "probe restarted", "null", "17", "{}"),
        *(
            text[:-1],
            text[:30],
            text + text,
            f"{text},{text}",
            f"[{text}]",
            f"  {text} ",
        ),
        json.dumps(dict(reversed(fields.items()))),
        json.dumps({**fields, "time": MONDAY + 50 * DAY, "rssi": -61, "range": 2.5}),
        json.dumps({"extra": {"mac": "inner", "time": "1"}, **fields}),
        json.dumps({name.upper(): value for name, value in fields.items()}),
    ]
    return text if rng.random() < 0.8 else rng.choice(variants)


def _generate_uploads(rng, log):
    coordinates = [
        (47.37, 8.54),
        (-33.865, -70.1),
        (90.0, -180.0),
        (0.0, 8.5),
        (0.0, 0.0),
        (91.0, 0.0),
        (None, 8.5),
        None,
    ]
    rows = []
    for upload_id in range(160):
        readings = [
            _maybe_inject_edge_case(rng, row[1:5], [None])
            for row in rng.choices(log[:300], k=rng.choice([0, 1, 12]))
        ]
        probe_id, payload = rng.choice(LOG_PROBE_IDS[:-1]), (
            rng.choice(coordinates),
            _maybe_inject_edge_case(rng, readings, [None]),
        )
        sent_at = MONDAY + rng.randrange(40) * HOUR + rng.choice([0, 0, 0.9, 1])
        rows += [
            (upload_id, probe_id, to_naive_timestamp(sent_at + delay), *payload)
            for delay in rng.choice([[0], [0], [0, 0], [0, 90]])
        ]
    return rng.sample(rows, len(rows))


def _generate_visit_records(rng):
    """Generate seven weeks of visits with empty days, a traffic spike, a resident device and a companion chain at midnight."""
    days = [day for day in range(50) if day not in (9, 10, 11)]
    shop_ids = [1, 1, 2, 3, 4, 5, 77]
    visits = [
        (
            _generate_mac(rng),
            rng.choice(days),
            rng.randrange(-8, 9) * 300 + rng.choice([0, 0, 1, 60]),
        )
        for _ in range(1200)
    ]
    visits = [
        (
            *visit,
            _maybe_inject_edge_case(rng, rng.choice(STAYS), [-50, 3 * DAY]),
            rng.choice(shop_ids),
        )
        for visit in visits
    ]
    visits += [(f"rush-{n}", 44, 9000 + n * 200, 30, 2) for n in range(40)]
    visits += [
        (f"rare-{n}", rng.choice(days), 40_000, 500 + n * 100, 3)
        for n in range(25)
        for _ in range(2)
    ]
    visits += [
        ("staff", day, 30_000 + shift * 6000, 5400, 4)
        for day in range(5)
        for shift in range(2)
    ]
    visits += [
        (f"friend-{n}", day, n * 60 - 90, 500, 5)
        for day in (2, 3, 20, 21)
        for n in range(5)
    ]
    rows = [("first", MONDAY - DAY, MONDAY - DAY, 0, 1, to_naive_timestamp(MONDAY))]
    for mac, day, second, stay, shop_id in visits:
        in_time = MONDAY + day * DAY + second
        for reported_stay in _maybe_inject_edge_case(
            rng, [stay], [[stay, stay], [stay, rng.choice(STAYS)]]
        ):
            clean_times = in_time, in_time + reported_stay, reported_stay
            corrupted_times = [
                _maybe_inject_edge_case(rng, value, edge_cases)
                for value, edge_cases in zip(clean_times, ([None], [None], [None, 7]))
            ]
            times = corrupted_times if mac in [PLACEHOLDER_MAC, *MACS] else clean_times
            rows.append(
                (
                    mac,
                    *times,
                    shop_id,
                    to_naive_timestamp(
                        MONDAY + (day + rng.choice([1, 1, 1, 2, 30])) * DAY
                    ),
                )
            )
    return _with_duplicates(rng, rows)


def _generate_flow(rng, records):
    minutes = [
        (in_time // 60 * 60, shop_id)
        for _, in_time, _, _, shop_id, _ in records
        if in_time
    ]
    sampled_minutes = rng.choices(minutes, k=1500)
    counts = [0, None, 1, 5, 9, 30]
    return [
        (time - _maybe_inject_edge_case(rng, 0, [1, 59]), rng.choice(counts), shop_id)
        for time, shop_id in sampled_minutes
    ]


def _generate_event(rng):
    event_time = (
        MONDAY
        + rng.choice([*range(20), *range(40, 60)]) * 6 * HOUR
        + rng.choice([0, 0.9, 1, 180, 1200])
    )
    return _maybe_inject_edge_case(
        rng, rng.randrange(-1, 6), [None]
    ), _maybe_inject_edge_case(rng, to_naive_timestamp(event_time), [None])
