"""Tests for fetching, landing and validating raw pages. The malformed pages and the API key are synthetic."""

from __future__ import annotations

import io
import json
from unittest.mock import patch
from urllib.error import HTTPError, URLError

import pytest

from cabpulse import schemas
from cabpulse.sources.positions import flatten_positions
from cabpulse.sources.service import (
    API_KEY_HEADER,
    DumpService,
    MissingDumpError,
    fetch_registry,
)
from tests.support import at, frame, collect_sorted_rows, slot

TIMESTAMP = "2024-02-29T22:00:05.000Z"


def page(*reports, received_at=TIMESTAMP):
    return json.dumps({"items": [{"receivedAt": received_at, "items": list(reports)}]})


def report(taxi="A", **fields):
    return {"taxi": taxi, "timestampUTC": TIMESTAMP} | fields


def create_fetches_df(spark, rows):
    """Create a position dumps DataFrame from (slot number, page number, body) tuples given in fetch order."""
    fetches = [
        (fetch_id, slot(slot_no), page_no, at(0), body)
        for fetch_id, (slot_no, page_no, body) in enumerate(rows)
    ]
    return frame(spark, schemas.POSITION_DUMPS_SCHEMA, fetches)


def test_type_mismatch_does_not_affect_other_values(spark):
    envelopes = [
        7,
        {"items": "none"},
        {
            "receivedAt": TIMESTAMP,
            "items": [[1], report("B", lat={"deg": 1}, lon="2.5")],
        },
    ]
    reports_df = flatten_positions(
        create_fetches_df(spark, [(1, 0, json.dumps({"items": envelopes}))])
    )
    result_df = reports_df.select("envelope_pos", "item_pos", "taxi", "lat", "lon")
    assert collect_sorted_rows(result_df) == [
        (2, 0, None, None, None),
        (2, 1, "B", None, 2.5),
    ]


def test_missing_registry_dump_is_not_treated_as_empty(spark, tmp_path):
    (tmp_path / "taxis.json").write_text("[]")
    with pytest.raises(MissingDumpError, match="for ads"):
        fetch_registry(spark, DumpService(str(tmp_path)), ["taxis", "ads"])


SERVICE = DumpService(
    "https://dumps.example/api/", {API_KEY_HEADER: "made-up-key"}, backoff_seconds=0
)


def make_http_error(status):
    return HTTPError("https://dumps.example", status, "failed", None, None)


def test_download_sends_credentials_and_retries_transient_errors():
    ((_, url),) = SERVICE.pages("taxi-positions/2024-02-29T22:10:00.000Z")
    with patch(
        "urllib.request.urlopen",
        side_effect=[make_http_error(429), URLError("down"), io.BytesIO(b"{}")],
    ) as mock_urlopen:
        assert SERVICE.download(url) == b"{}"
    request = mock_urlopen.call_args.args[0]
    assert (
        request.full_url
        == "https://dumps.example/api/taxi-positions/2024-02-29T22:10:00.000Z"
    )
    assert list(request.unredirected_hdrs.values()) == ["made-up-key"]
    assert "made-up-key" not in repr(SERVICE)


def test_download_returns_none_on_404():
    with patch("urllib.request.urlopen", side_effect=make_http_error(404)):
        assert SERVICE.download("https://dumps.example/api/taxis") is None


@pytest.mark.parametrize(("status", "attempts"), [(401, 1), (503, SERVICE.attempts)])
def test_download_raises_other_http_errors(status, attempts):
    with patch(
        "urllib.request.urlopen", side_effect=make_http_error(status)
    ) as mock_urlopen, pytest.raises(HTTPError):
        SERVICE.download("https://dumps.example/api/taxis")
    assert mock_urlopen.call_count == attempts
