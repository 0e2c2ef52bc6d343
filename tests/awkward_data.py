"""Small edge-case input tables with many ties, nulls, duplicates and malformed values.

All data is synthetic, including the corrupted files and configurations.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, time, timedelta
from random import Random

from termtide.sources.csv_snapshots import csv_header
from tests.support import sunday, week

REGIONS = [
    "Alpha",
    "alpha",
    " Alpha ",
    "Beta  Coast",
    "beta coast",
    "Beta\tCoast",
    'Gamma, "Upper"',
    "Écume",
    "écume",
    "防火墙",
    "～ wave",
    "😀 Isle",
    "",
    "nan",
    "#hash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "x" * 300,
]
WEEKS = [offset for offset in [*range(-56, -50), *range(-12, 12)] if offset != -3]
MANUAL_WINDOWS = [
    (date(2022, 12, 5), date(2022, 12, 12)),
    (date(2022, 12, 12), date(2022, 12, 19)),
    (date(2023, 1, 1), date(2023, 1, 31)),
    (date(2023, 1, 4), date(2023, 1, 5)),
    (date(2023, 2, 14), date(2023, 2, 14)),
    (date(2023, 2, 12), date(2023, 2, 5)),
    (date(2010, 1, 1), date(2010, 2, 1)),
    (date(1500, 3, 1), date(9999, 12, 31)),
]
ADDED_TERMS = ["free vpn", "vpnx", "VPN", "écoute", "~tilde", "zero day", "😀", "～"]
TEXTS = [
    *["vpn", "hack", "cyber", "security", "wifi"] * 3,
    *[" VPN ", "Wifi", "vpn\t", "\N{NO-BREAK SPACE}vpn"],
    *["free vpn", "free  vpn", "ÉCOUTE", "écoute"],
    *["proxy", "", "  ", None, 'a "b"\nc', "y" * 3000],
]
DATE_TEXTS = [
    *["2023-01-01", "2023-1-8", "2023-01-08", "2023-05-07", "2023-5-14", "2024-02-29"]
    * 3,
    *[
        "2023-02-30",
        "0000-01-01",
        " 2023-01-01",
        "2023-01-01\n",
        "2023-01-01T00:00",
        "23-1-1",
    ],
    *["2023-001-01", "２０２３-01-01", "07/05/2023", "", None],
]
CONFIGURATIONS = [
    None,
    "",
    " ",
    "{}",
    " { \n} ",
    "null",
    "[]",
    '"text"',
    "last week",
    '{"note": "retry"}',
    '{"start_date": "2023-01-01"}',
    '{"start_date": "2023-01-01", "end_date": null}',
    '{"Start_Date": "2023-01-01", "End_Date": "2023-01-08"}',
    '{"start_date": "2023-01-01", "end_date": "2023-01-31"}',
    '{"start_date": "2023-1-1", "end_date": "2023-1-31", "more": {"end_date": 1}}',
    '{"start_date": "2023-01-04", "end_date": "2023-01-05"}',
    '{"start_date": "1900-01-01", "end_date": "2200-01-01"}',
    '{"start_date": "0001-01-01", "end_date": "2020-01-01"}',
    '{"start_date": "2010-01-01", "end_date": "2010-02-01"}',
    '{"start_date": "soon", "start_date": "2022-12-30", "end_date": "2023-02-01"}',
    '{"start_date": "2022-12-01", "end_date": "2023-02-01", "end_date": null}',
    '{"start_date": "2023-02-14", "end_date": "2023-2-14"}',
    '{"start_date": "2023-02-01", "end_date": "2023-02-30"}',
    '{"start_date": 20230101, "end_date": ["2023-01-08"]}',
    '{"start_date": "2023-01-02", "end_date": "2023-01-09"} trailing',
    '[{"start_date": "2023-01-02", "end_date": "2023-01-09"}]',
    "{'start_date': '2023-01-02', 'end_date': '2023-01-09'}",
    '{"start_date": "2023-01-02", "end_',
]

_CSV_DATES = "2023-01-01,2023-1-8,2023-01-09"
_LONG_NAME = 'a,""' * 5000
CSV_LINES = [
    f"Alpha,10,20,30,40,0,{_CSV_DATES}",
    f'"Gamma, ""Upper""",,"","-3",007,999999999999999999,{_CSV_DATES}',
    f'" padded ",1,2,3,4,5,{_CSV_DATES}',
    f'"""",1,2,3,4,5,{_CSV_DATES}',
    f"lone\rreturn é😀,1,2,3,4,5,{_CSV_DATES}",
    f'"{_LONG_NAME}",1,2,3,4,5,{_CSV_DATES}',
    "",
    " ",
    f"Alpha,1,2,3,4,{_CSV_DATES}",
    f"Alpha,1,2,3,4,5,{_CSV_DATES},",
    f'"Open,1,2,3,4,5,{_CSV_DATES}',
    f'In"side,1,2,3,4,5,{_CSV_DATES}',
    f'"Closed"early,1,2,3,4,5,{_CSV_DATES}',
    f",1,2,3,4,<1,{_CSV_DATES}",
    f'"",1,2,3,4,5,{_CSV_DATES}',
    f"Alpha,<1,2,3,4,5,{_CSV_DATES}",
    f"Alpha, 1,2,3,4,5,{_CSV_DATES}",
    f"Alpha,+1,2,3,4,5,{_CSV_DATES}",
    f"Alpha,-,2,3,4,5,{_CSV_DATES}",
    f"Alpha,1,2,3,4,1000000000000000000,{_CSV_DATES}",
    "Alpha,1,2,3,4,5,2023-02-30,2023-03-05,2023-03-05",
    "Alpha,1,2,3,4,5,2023-02-26,2023-03-05,",
    csv_header(),
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "raw_interest": _raw(rng),
        "staged_interest": _make_staged_rows(rng),
        "search_log": _make_searches(rng),
        "snapshot_rows": _make_snapshot_rows(rng),
        "snapshot_files": _make_snapshot_files(),
        "geo_areas": _make_areas(),
        "run_requests": _make_requests(),
        "ranked_interest": _make_ranked_rows(rng),
    }


def _make_shares(rng: Random) -> list[int | None]:
    draw = rng.random()
    if draw < 0.2:
        return [rng.choice([0, 20, None])] * 5
    if draw < 0.7:
        return rng.sample([10, 10, 20, 30, 30], 5)
    return rng.choices([None, -1, 0, 10, 20, 30, 100, 250], k=5)


def _raw(rng: Random) -> list[tuple]:
    rows = []
    for index, region in enumerate(REGIONS):
        sample_rate = 0.9 if index % 3 == 0 else rng.choice([0.1, 0.6, 0.9])
        for start, end in [*map(week, WEEKS), *MANUAL_WINDOWS]:
            if rng.random() < sample_rate:
                for _ in range(rng.choice([1, 1, 2, 6])):
                    pull_date = start + timedelta(days=rng.choice([4, 7, 7, 8, 70]))
                    rows.append((region, *_make_shares(rng), start, end, pull_date))
    constant_rows = [
        ("Steady", 20, 20, 20, 20, 20, *week(n), sunday(n + 1)) for n in range(5)
    ]
    return [*rows, *constant_rows, *rng.sample(rows, 40), *[rows[0]] * 400]


def _make_staged_rows(rng: Random) -> list[tuple]:
    rows = []
    windows = [
        *map(week, range(-4, 10)),
        *MANUAL_WINDOWS,
        (date(2023, 1, 10), date(2023, 1, 11)),
    ]
    for region in [*REGIONS[::2], "Only staged"]:
        for window in rng.sample(windows, 14):
            labels = ["vpn", "hack", "cyber", "security", "wifi"]
            term_shares = [
                pair for pair in zip(labels, _make_shares(rng)) if rng.random() < 0.9
            ]
            for label in rng.choices(
                [*labels, *ADDED_TERMS], k=rng.choice([0, 0, 2, 9])
            ):
                term_shares.append((label, rng.choice([None, 0, 10, 20])))
            rows += [(region, label, share, *window) for label, share in term_shares]
    return [*rows, *[rows[0]] * 400]


def _make_ranked_rows(rng: Random) -> list[tuple]:
    """Generate shuffled ranked rows, including duplicates, with about 10% of ranks off by one."""
    groups = defaultdict(list)
    for row in _make_staged_rows(rng):
        groups[row[0], *row[3:]].append(row)
    rows = []
    for group in groups.values():
        group.sort(
            key=lambda row: (row[2] is None, -(row[2] or 0), row[1] == "vpn", row[1])
        )
        rows += [
            (*row, rank + (rng.random() < 0.1))
            for rank, row in enumerate(group, start=1)
        ]
    return rng.sample(rows, len(rows))


def _make_requests() -> list[tuple]:
    requests = [
        (datetime(2023, 1, 1) + timedelta(hours=23 * n), c)
        for n, c in enumerate(CONFIGURATIONS)
    ]
    requests += [(datetime(2023, 1, day), None) for day in (8, 8, 9, 10, 15, 21, 22)]
    requests += [(datetime(2023, 1, 8, 12), "{}"), (datetime(2030, 1, 1), "")]
    return [(run_id, "weekly", *request) for run_id, request in enumerate(requests)]


def _make_searches(rng: Random) -> list[tuple]:
    microsecond = timedelta(microseconds=1)
    rows = []
    for search_id in range(4000):
        week_start = datetime.combine(
            sunday(rng.choice([-157, -156, 0, 1, 2, 5, 20, 21])), time()
        )
        random_offset = timedelta(days=rng.random() * 7)
        searched_at = week_start + rng.choice(
            [timedelta(0), -microsecond, random_offset]
        )
        boundary = week_start + timedelta(days=rng.choice([-30, 7, 8, 9, 10, 14]))
        received_at = rng.choice(
            [searched_at, searched_at, boundary, boundary - microsecond]
        )
        received_at = min(received_at, datetime(2023, 6, 1))
        rows.append(
            (
                search_id - 100,
                rng.choice([*[searched_at] * 20, None]),
                received_at,
                rng.choice([*REGIONS, *["Alpha"] * 9, "Unlisted", None]),
                rng.choice([rng.randrange(300), None]),
                rng.choice(TEXTS),
            )
        )
    return [*rows, *rng.sample(rows, 300), *[rows[0]] * 2000]


def _make_snapshot_rows(rng: Random) -> list[tuple]:
    rows = [
        (
            -5,
            "Clean",
            20,
            20,
            20,
            20,
            20,
            "2023-05-07",
            "2023-05-14",
            datetime(2023, 5, 14),
        )
    ]
    for pull_id in range(60):
        window = rng.choices(DATE_TEXTS, k=2)
        pulled_at = datetime(2023, 1, 8, 23, 59, 59) + timedelta(
            seconds=rng.choice([0, 1, 10**7])
        )
        for region in rng.choices([*REGIONS, None], k=8):
            rows.append((pull_id, region, *_make_shares(rng), *window, pulled_at))
    return [*rows, *rng.sample(rows[1:], 30)]


def _make_snapshot_files() -> list[tuple]:
    header, valid_line = csv_header(), CSV_LINES[0]
    files = {
        "unix.csv": "\n".join([header, *CSV_LINES, ""]),
        "windows.csv": "\r\n".join([header, *CSV_LINES]),
        "cut_ending.csv": f"{header}\r\n{valid_line}\r\n{valid_line}\r",
        "null.csv": None,
        "empty.csv": "",
        "header_only.csv": header,
        "blank_first.csv": f"\n{header}\n{valid_line}\n",
        "lower_case.csv": f"{header.lower()}\n{valid_line}\n",
        "byte_order_mark.csv": f"\ufeff{header}\n{valid_line}\n",
        "error.csv": "Too many requests.",
    }
    for name in [
        "../escape.csv",
        "_hidden.csv",
        "a b+c%20:*.csv",
        "packed.csv.gz",
        "n" * 400,
    ]:
        files[name] = f"{header}\n{valid_line}\n{valid_line}"
    timestamps = [datetime(2023, 2, 25, 23, 59, 59), datetime(2023, 2, 26)]
    return [
        (name, timestamps[n % 2], text) for n, (name, text) in enumerate(files.items())
    ]


def _make_areas() -> list[tuple]:
    deep_hierarchy = [(f"Level {n}", f"Level {n + 1}", "North", 5) for n in range(20)]
    return [
        ("Alpha", "Level 0", "North", 1000),
        ("alpha", "Alpha", "North", 1000),
        ("Beta  Coast", "Écume", None, 7),
        ("Écume", "防火墙", "unknown", 9_000_000_000_000_000_000),
        ("防火墙", "Beta  Coast", "all", 3),
        ("nan", "Écume", "South", 0),
        ("", "", "South", 12),
        ("😀 Isle", None, "South", None),
        ("two\nlines", "", "South", -4),
        *deep_hierarchy,
    ]
