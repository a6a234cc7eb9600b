"""Test the HTTP transport against a fake service, without network access. The tokens are dummy values."""

import io
import json
from collections import Counter
from datetime import UTC, datetime
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit
from urllib.request import Request
from urllib.response import addinfourl

import pytest

from tests.builders import make_registry_entry, make_df
from tests.compare import to_sorted_dicts
from zonewatt.operators.polls import build_poll_requests
from zonewatt.schemas import REGISTRY_SCHEMA
from zonewatt.sources.service import RESPONSE_SCHEMA, HttpTransport


class FakeService:
    """Fake URL opener that returns a response or raises an error depending on the requested zone and token."""

    def __init__(self):
        self.attempts = Counter()

    def __call__(self, request: Request, timeout: float) -> addinfourl:
        query_params = parse_qs(urlsplit(request.full_url).query)
        zone = query_params["zone"][0]
        token = request.unredirected_hdrs.get("Auth-token")
        self.attempts[zone] += 1
        body = io.BytesIO(
            json.dumps(query_params | {"attempt": self.attempts[zone]}).encode()
        )
        if zone == "down":
            raise URLError(ConnectionRefusedError())
        if zone == "garbled":
            raise ValueError(f"Invalid header value {token}")
        if token != "made-up-token":
            raise HTTPError(request.full_url, 401, "Unauthorized", {}, body)
        if zone == "broken" or (zone == "busy" and self.attempts[zone] == 1):
            raise HTTPError(
                request.full_url,
                503 if zone == "broken" else 429,
                "Try later",
                {},
                body,
            )
        return addinfourl(body, {}, request.full_url, 200)


@pytest.fixture(scope="module")
def answers(spark):
    entries = [
        make_registry_entry(str(i), zone)
        for i, zone in enumerate(["A&B ö", "down", "garbled", "broken", "busy"])
    ]
    registry_df = make_df(
        spark,
        [
            *entries,
            make_registry_entry("8", "no token", None),
            make_registry_entry("9", None),
        ],
        REGISTRY_SCHEMA,
    )
    transport = HttpTransport(
        "https://grid.invalid/latest?unit=MW",
        connections=2,
        backoff=0,
        open_url=FakeService(),
    )
    return {
        row["zone"]: row
        for row in to_sorted_dicts(transport.fetch(build_poll_requests(registry_df)))
    }


def attempts(response):
    return response["http_status"], json.loads(response["body"])["attempt"]


def test_sends_zone_as_query_parameter_and_token_as_header(answers):
    response = answers["A&B ö"]
    assert json.loads(response["body"]) == {
        "unit": ["MW"],
        "zone": ["A&B ö"],
        "attempt": 1,
    }
    assert (response["zoneid"], response["http_status"], response["error"]) == (
        "0",
        200,
        None,
    )
    assert abs((datetime.now(UTC) - response["fetched_at"]).total_seconds()) < 600


def test_retries_only_transient_errors(answers):
    assert attempts(answers["busy"]) == (200, 2)
    assert attempts(answers["broken"]) == (503, 3)
    assert attempts(answers["no token"]) == (401, 1)


def test_connection_failure_produces_error_row(answers):
    assert (answers["down"]["http_status"], answers["down"]["error"]) == (
        None,
        "ConnectionRefusedError",
    )
    assert (
        len({response["request_id"] for response in answers.values()})
        == len(answers)
        == 6
    )


def test_transport_output_does_not_leak_tokens(answers):
    assert list(answers["garbled"]) == RESPONSE_SCHEMA.names
    assert "made-up-token" not in repr(answers)
