"""Downloads are tested with file URLs and a patched urlopen, so no port is opened."""

import io
import time
import urllib.error
import urllib.request

import pytest

from tallyloft.plans.downloads import land_downloads, poll_forecasts
from tallyloft.plans.forecasts import refresh_forecasts
from tallyloft.sources.downloads import Fetcher, fetch_urls
from tests.awkward import day, make_response_body
from tests.support import assert_rows, collect_tuples

# Dummy API key.
API_KEY = "made-up-key"
FILE_FETCHER = Fetcher(schemes=("file",))


class FakeResponse(io.BytesIO):
    status = 200


class SlowResponse(FakeResponse):
    def read1(self, size):
        time.sleep(0.01)
        return b"x"


class TruncatedResponse(FakeResponse):
    length = 100


def test_land_downloads_preserves_bodies_and_isolates_failures(schema, frame, tmp_path):
    bodies = ["\ufeffname,gender\r\n검,F\n", ""]
    for index, body in enumerate(bodies):
        (tmp_path / str(index)).write_bytes(body.encode())
    (tmp_path / "2").write_bytes(b"\xff")
    urls = [(tmp_path / str(index)).as_uri() for index in range(4)] + [None, "no url"]
    target = schema.table("downloads")
    land_downloads(frame("id INT, url STRING", enumerate(urls)), target, FILE_FETCHER)

    (tmp_path / "0").write_text("changed after the download")
    actual = collect_tuples(
        target.read().orderBy("id").select("http_status", "body", "error")
    )
    assert actual[:2] == [(200, body, None) for body in bodies]
    assert len(actual) == 6 and all(
        body is None and error for _, body, error in actual[2:]
    )


def test_local_files_are_not_read_by_default(tmp_path):
    (tmp_path / "private").write_text("x")
    _, _, body, error = Fetcher().fetch((tmp_path / "private").as_uri())
    assert body is None and "scheme" in error


@pytest.mark.parametrize(
    ("outcome", "status", "error"),
    [
        (
            urllib.error.HTTPError(API_KEY, 429, API_KEY, {}, io.BytesIO()),
            429,
            "HTTP status 429",
        ),
        (
            urllib.error.URLError(ConnectionRefusedError(API_KEY)),
            None,
            "ConnectionRefusedError",
        ),
        (SlowResponse(), None, "TimeoutError"),
        (TruncatedResponse(b"half of it"), None, "ConnectionResetError"),
    ],
)
def test_failed_request_returns_error_without_api_key(
    monkeypatch, outcome, status, error
):
    def fake_urlopen(url, timeout):
        assert (url, timeout) == (f"https://example.invalid/?key={API_KEY}", 0.05)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    result = Fetcher(API_KEY, timeout=0.05).fetch("https://example.invalid/?key=")
    assert result[1:] == (status, None, error)


def test_api_key_is_not_exposed_in_query_plan_or_repr(frame):
    fetcher = Fetcher(API_KEY)
    plan = fetch_urls(frame("url STRING", []), fetcher)._jdf.queryExecution().toString()
    assert API_KEY not in plan + repr(fetcher)


def test_forecast_refresh_loads_polled_responses(schema, frame, tmp_path):
    (tmp_path / f"7-{API_KEY}").write_text(make_response_body(day(0), day(1), day(2)))
    locations_df = frame("location_id BIGINT", [(7,), (7,), (8,), (None,)])
    responses_table = schema.table("responses")
    forecast_table = schema.table("forecast")
    for _ in range(2):
        fetcher = Fetcher(API_KEY, schemes=("file",))
        poll_forecasts(
            locations_df,
            responses_table,
            tmp_path.as_uri() + "/{location_id}-",
            fetcher,
        )

    responses_df = responses_table.read()
    assert_rows(
        responses_df.select("location_id", "http_status"), [(7, 200), (8, None)] * 2
    )
    assert responses_df.select("response_id").distinct().count() == 4
    assert API_KEY not in str(collect_tuples(responses_df))
    assert refresh_forecasts(responses_df, forecast_table).table_rows == 2
