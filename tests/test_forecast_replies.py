"""Tests for validating and flattening JSON responses. The malformed bodies are synthetic."""

import json
from datetime import date, datetime

import pytest

from tallyloft.sources.forecasts import flatten_responses, parse_responses
from tests.awkward import day, make_response_body
from tests.support import RESPONSE_SCHEMA, assert_rows, collect_tuples

FETCHED_AT = datetime(2024, 1, 1, 2)
VALID_BODY = make_response_body(day(0), day(1))
BODIES_BY_STATUS = {
    "ok": [
        VALID_BODY,
        f" \n{VALID_BODY}\r\n",
        json.dumps(
            {"daily": [day(0), {"x": [{}], **day(1, night="cold")}], "seal": "x"},
            indent=2,
        ),
        json.dumps(
            {"notice": 'a "quoted" \\ word\\', "damage": 1, "daily": [day(0), day(1)]}
        ),
        *(
            make_response_body(today, day(1))
            for today in (None, 5, "x", [[]], {}, day(0, min="low"))
        ),
        *(
            make_response_body(day(0), {**day(1), "dt": seconds})
            for seconds in (0, 9_999_999_999)
        ),
    ],
    "empty": [
        make_response_body(),
        make_response_body(day(0)),
        make_response_body("anything"),
    ],
    "bad_json": [
        *(
            "",
            " ",
            "null",
            "7",
            '"text"',
            "<html></html>",
            "[]",
            f"[{VALID_BODY}]",
            "{'daily': []}",
        ),
        *(
            VALID_BODY[:-1],
            VALID_BODY + "}",
            VALID_BODY + " x",
            VALID_BODY + VALID_BODY,
            f"{VALID_BODY},{VALID_BODY}",
            VALID_BODY + "]}",
        ),
        *(
            VALID_BODY.replace("1.5", "NaN"),
            VALID_BODY.replace("1.5", "01.5"),
            "\ufeff" + VALID_BODY,
        ),
        '{"daily": 5, "cut": ',
    ],
    "no_daily": [
        VALID_BODY.replace("daily", "Daily"),
        *(json.dumps({"daily": value}) for value in (None, 5, "", "[]", {}, day(1))),
        "{}",
    ],
    "bad_element": [
        *(
            make_response_body(day(0), day(1), day(2, max=value))
            for value in (None, "3", "NaN", True, [3], {})
        ),
        *(
            make_response_body(day(0), {**day(1), "dt": dt})
            for dt in (None, "1", 1.0, -1, 10**10, 10**30)
        ),
        *(
            make_response_body(day(0), element)
            for element in (None, 5, {}, [day(1)], json.dumps(day(1)))
        ),
        make_response_body(day(0), {"dt": 1, "temp": 5}),
        VALID_BODY.replace("min", "Min"),
    ],
}


@pytest.mark.parametrize("verdict", BODIES_BY_STATUS)
def test_parse_responses_assigns_expected_status(frame, verdict):
    bodies = BODIES_BY_STATUS[verdict]
    responses_df = frame(
        RESPONSE_SCHEMA,
        [(n, 1, FETCHED_AT, 200, body) for n, body in enumerate(bodies)],
    )
    actual = collect_tuples(
        parse_responses(responses_df).select("response_id", "verdict")
    )
    assert {
        bodies[response_id]: status for response_id, status in actual
    } == dict.fromkeys(bodies, verdict)


def test_bad_http_status_or_missing_body_is_marked_fetch_failed(frame):
    outcomes = [(503, VALID_BODY), (None, VALID_BODY), (200, None)]
    responses_df = frame(
        RESPONSE_SCHEMA, [(1, 1, FETCHED_AT, *outcome) for outcome in outcomes]
    )
    assert_rows(
        parse_responses(responses_df).select("verdict", "days"),
        [("fetch_failed", None)] * 3,
    )


def test_flatten_responses_skips_first_element_and_applies_time_zone(frame):
    body = make_response_body(day(-1), day(0, day=0.1 + 0.2, max=1e-7), day(0))
    responses_df = frame(RESPONSE_SCHEMA, [(9, 4, FETCHED_AT, 200, body)] * 2)
    assert collect_tuples(
        flatten_responses(responses_df, "Asia/Seoul").orderBy("days_ahead")
    ) == [
        (9, 1, 4, date(2024, 1, 2), 0.1 + 0.2, -1.0, 1e-7, FETCHED_AT),
        (9, 2, 4, date(2024, 1, 2), 1.5, -1.0, 3.0, FETCHED_AT),
    ]
