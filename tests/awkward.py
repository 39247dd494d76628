"""Small edge-case raw tables with nulls, duplicates, ties and skewed keys.

All data here, including the malformed CSV and JSON, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta

TEXTS = [
    *(
        "paid_search",
        "PAID_SEARCH",
        "video_ads",
        "검색광고",
        "",
        " ",
        "null",
        "a,b",
        'say "hi"',
    ),
    *("back\\slash", "two\nlines", "cr\rlf\r\n", "café", "café", "🎁", "￮", "x" * 33),
    "y" * 32 + " ",
]
TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 8),
    datetime(2024, 1, 14, 23, 59, 59, 999_999),
    datetime(2024, 1, 15),
    datetime(2024, 1, 15, 12, 0, 0, 120),
    datetime(2024, 1, 15, 23, 59, 59, 999_999),
    datetime(2024, 1, 16),
    datetime(2024, 1, 21, 23),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 30, 9),
    datetime(2024, 5, 1),
    datetime(2024, 6, 1),
    datetime(2024, 6, 30, 23, 59, 59),
    datetime(2024, 7, 1),
]
ANSWER_LINES = [
    *(
        "1,2024-01-15 00:00:00,9",
        '"2","2024-01-15 12:00:00.00012","3"',
        ",,",
        '"","",""',
        "",
    ),
    *(
        "3,2024-03-10 02:30:00,-1",
        "4,,7",
        ",2024-07-01 00:00:00.5,",
        "007,2024-01-16 00:00:00,99",
    ),
]
BAD_ANSWER_LINES = [
    *(
        "id,created_at,score",
        "5,2024-01",
        "5,2024-01-15 00:00:00,9,web",
        "5,2024-01-15,9",
        " ",
    ),
    *(
        "5,2024-02-30 00:00:00,9",
        "5,2024-01-15 24:00:00,9",
        "5,2024-01-15T00:00:00,9",
        " 5,,9",
    ),
    *(
        "5,,ten",
        "5,,9.0",
        "5,,2147483648",
        "9223372036854775808,,9",
        '"5,,9',
        '5,,"9"x',
        '"5,",9',
    ),
    *("5,2024-01-15 00:00:00.1234567,9", "5,2024-01-15 00:00:00Z,9", "5,,9\r\r"),
]
NAME_LINES = [
    *(
        "Ada,F",
        "O'Neil,M",
        ",",
        " Bo , M",
        '"Cy",F',
        "",
        "name,gender",
        "🎁" * 32 + ",unstated",
    ),
]
BAD_NAME_LINES = [
    "Ada",
    "a,b,c",
    "n" * 33 + ",F",
    "Ada,F" + " " * 8,
    '"Doe, Jo",F',
    " ",
]
FIRST_LINES = ["name,gender", "Name,GENDER", "﻿name,gender", "", "a banner", "Di,F"]


def day(offset, **temp):
    """Build one element of a response's ``daily`` array, ``offset`` days after 1 January 2024."""
    return {
        "dt": 1704124800 + 86_400 * offset,
        "temp": {"day": 1.5, "min": -1, "max": 3, **temp},
    }


def make_response_body(*elements):
    return json.dumps({"lat": 1.5, "daily": list(elements)})


def generate_edge_case_tables(seed):
    """Generate rows for every raw table. Each key column has a hot key in about a third of rows."""
    rng = random.Random(seed)

    def sample_value(values):
        p = rng.random()
        return None if p < 0.08 else values[0] if p < 0.38 else rng.choice(values)

    def make_rows(count, *columns):
        rows = [tuple(map(sample_value, columns)) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5) + [(None,) * len(columns)]

    def make_csv(header_lines, valid_lines, invalid_lines):
        lines = (
            header_lines + rng.choices(valid_lines, k=rng.randrange(5)) + invalid_lines
        )
        line_ending = rng.choice(["\n", "\r\n"])
        return line_ending.join(lines) + rng.choice(["", line_ending])

    def make_forecast():
        start = rng.randrange(4)
        offsets = sorted(
            rng.choices(range(start, start + 5), k=rng.choice([0, 1, 3, 5, 9]))
        )
        return make_response_body(
            *(day(offset, day=rng.randrange(-8, 8) / 4) for offset in offsets)
        )

    session_ids = [f"s{index}" for index in range(60)] + ["S1", ""]
    user_ids = [77, 0, -5, 2**40, *range(1, 20)]
    scores = [10, -1, 99, *range(10)]
    noon = datetime(2024, 1, 15, 12)
    fetch_times = [datetime(2024, 1, 1) + timedelta(days=days) for days in range(4)]

    staged_files = [make_csv([], ANSWER_LINES, []) for _ in range(20)] + [None, ""]
    staged_files += [make_csv([], ANSWER_LINES, [line]) for line in BAD_ANSWER_LINES]
    name_files = [
        (200, make_csv([header], NAME_LINES, [])) for header in FIRST_LINES * 3
    ]
    name_files += [
        (200, make_csv(["name,gender"], NAME_LINES, [line])) for line in BAD_NAME_LINES
    ]
    name_files += [(200, ""), (200, None), (None, None), (404, "name,gender\nAda,F")]
    responses = [(200, make_forecast()) for _ in range(40)] + [
        (503, make_forecast()),
        (None, None),
    ]
    responses += [
        (200, body) for body in (None, "", "<html>", "{}", '{"daily": 1}', "[]")
    ]
    responses += [
        (200, make_forecast()[:-1]),
        (200, make_forecast() + "}"),
        (200, make_response_body("today", day(1))),
    ]
    responses += [
        (200, make_response_body(day(0), day(1, min=value))) for value in (None, "4")
    ]
    response_rows = [
        (index, sample_value(range(5)) or 0, rng.choice(fetch_times), *response)
        for index, response in enumerate(responses)
    ]
    dates = [date(2024, 1, day_of_month) for day_of_month in range(1, 7)]
    temperatures = [1.5, -2.0, 9.25]
    return {
        "user_session_channel": make_rows(150, user_ids, session_ids, TEXTS),
        "session_timestamp": make_rows(110, session_ids, TIMESTAMPS[::-1]),
        "session_transaction": make_rows(
            70, session_ids, [40, 0, -3, 3, 7, 3_000_000_000], [False, True]
        ),
        "channel_catalog": make_rows(14, TEXTS, ["ads", "", "d" * 64, "d" * 65]),
        "nps": make_rows(150, range(1, 40), TIMESTAMPS[6:] + TIMESTAMPS[1:6], scores),
        "nps_replica": make_rows(
            80, range(1, 50), TIMESTAMPS[6:] + TIMESTAMPS[1:6], scores
        ),
        "nps_staged_files": [
            (index, "key", noon, body) for index, body in enumerate(staged_files)
        ],
        "name_gender": make_rows(
            60, [" Ada ", "\tBo", *TEXTS], ["F", "M ", "Unisex", "", "g" * 9]
        ),
        "name_gender_files": [
            (index, "url", noon, *response) for index, response in enumerate(name_files)
        ],
        "forecast_responses": response_rows + rng.choices(response_rows, k=10),
        "weather_forecast": make_rows(
            60, range(7), dates, *[temperatures] * 3, fetch_times
        ),
    }
