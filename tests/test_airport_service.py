"""Tests for the airport service HTTP client. URLs, keys and responses are synthetic,
and no network requests are made."""

import io
from urllib.error import HTTPError

import pytest

from airledger.sources.airport_service import HttpService
from tests.builders import make_df
from tests.compare import rows

URL = "https://airports.example/?icao={icao}"
NO_DELAY_OPTIONS = {"requests_per_second": 1e9, "first_retry_s": 0.0}


def make_mock_http_service(
    *responses: bytes | int | Exception,
) -> tuple[HttpService, list]:
    requests = []

    def opener(request, timeout):
        response = responses[len(requests)]
        requests.append(request)
        if isinstance(response, bytes):
            return io.BytesIO(response)
        raise (
            HTTPError(URL, response, "", None, None)
            if isinstance(response, int)
            else response
        )

    return (
        HttpService(URL, {"X-Key": "made-up"}, opener=opener, **NO_DELAY_OPTIONS),
        requests,
    )


def test_request_includes_url_encoded_code_and_credentials():
    service, requests = make_mock_http_service(b"{}")
    assert service.ask("X &/") == "{}"
    assert requests[0].full_url == "https://airports.example/?icao=X%20%26%2F"
    assert requests[0].get_header("X-key") == "made-up"
    assert "made-up" not in repr(service)


@pytest.mark.parametrize(
    ("replies", "answer"),
    [((429, 503, TimeoutError(), b"{}"), "{}"), ((404,), None)],
)
def test_retries_only_transient_failures(replies, answer):
    service, requests = make_mock_http_service(*replies)
    assert service.ask("XAAA") == answer
    assert len(requests) == len(replies)


def test_raises_connection_error_after_max_retries():
    service, requests = make_mock_http_service(500, 429, TimeoutError(), 503)
    with pytest.raises(ConnectionError, match="status 503"):
        service.ask("XAAA")
    assert len(requests) == 4


def test_invalid_credentials_raise_permission_error():
    with pytest.raises(PermissionError):
        make_mock_http_service(401)[0].ask("XAAA")


def test_executors_send_one_request_per_code(spark, tmp_path):
    def opener(request, timeout):
        code = request.full_url.rpartition("=")[2]
        (tmp_path / code).touch(exist_ok=False)
        return io.BytesIO(f"answer for {code}".encode())

    codes = [f"X{i:03d}" for i in range(20)]
    service = HttpService(URL, connections=2, opener=opener, **NO_DELAY_OPTIONS)
    responses_df = service(make_df(spark, "icao string", [(code,) for code in codes]))
    assert rows(responses_df, "icao", "body") == [
        (code, f"answer for {code}") for code in codes
    ]
