"""Live and recorded clients for the airport lookup service.

A service takes a DataFrame of distinct codes (``icao``) and returns one row per code with the
fetch timestamp (``fetched_at``) and the raw ``body``, which is null if there was no response.
"""

import datetime as dt
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import IO
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from airledger.operators.keys import latest_per_key

AirportService = Callable[[DataFrame], DataFrame]

RESPONSES_SCHEMA = "icao string, fetched_at timestamp, body string"

_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_recorded_service(responses: DataFrame) -> AirportService:
    """Create a service that replays the latest recorded response for each code, valid or not."""
    latest_responses = latest_per_key(
        responses, ["icao"], ["fetched_at", "response_id"]
    )
    return lambda codes: codes.join(
        latest_responses.drop("response_id"), "icao", "left"
    )


@dataclass(frozen=True)
class HttpService:
    """Client for the live service that sends one GET request per code from the executors.

    ``url`` contains the placeholder ``{icao}``, and ``headers`` holds the credentials. The
    ``requests_per_second`` rate limit is split across ``connections`` tasks. Network errors,
    throttling and server errors are retried with exponential backoff. If retries are exhausted,
    the lookup raises instead of reporting the code as unknown.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    requests_per_second: float = 20.0
    attempts: int = 4
    first_retry_s: float = 1.0
    timeout_s: float = 10.0
    opener: Callable[..., IO[bytes]] = field(default=urlopen, repr=False)

    def __call__(self, codes: DataFrame) -> DataFrame:
        partitioned_codes = codes.select("icao").repartition(self.connections, "icao")
        return partitioned_codes.mapInPandas(self._answer_batches, RESPONSES_SCHEMA)

    def _answer_batches(
        self, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = [
                (code, dt.datetime.now(dt.UTC), self.ask(code))
                for code in batch["icao"]
            ]
            yield pd.DataFrame(responses, columns=["icao", "fetched_at", "body"])

    def ask(self, code: str) -> str | None:
        """Fetch the raw response body for a code, or return None if the code is rejected."""
        request = Request(
            self.url.format(icao=quote(code, safe="")), headers=dict(self.headers)
        )
        delay_s = self.connections / self.requests_per_second
        last_error = "no attempts"
        for attempt in range(self.attempts):
            time.sleep(delay_s)
            try:
                with self.opener(request, timeout=self.timeout_s) as response:
                    return response.read().decode(errors="replace")
            except HTTPError as http_error:
                if http_error.code in (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN):
                    raise PermissionError(
                        "the airport service refused the credentials"
                    ) from None
                if http_error.code < 500 and http_error.code not in _RETRYABLE_STATUSES:
                    return None
                last_error = f"status {http_error.code}"
            except (OSError, HTTPException) as error:
                last_error = type(error).__name__
            delay_s = max(delay_s, self.first_retry_s * 2**attempt)
        raise ConnectionError(
            f"the airport service did not answer for {code!r}: {last_error}"
        )
