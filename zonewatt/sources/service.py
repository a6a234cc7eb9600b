"""Ways to ask the web service for a zone's latest snapshot."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException, HTTPResponse
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType

from zonewatt.operators.skew import join_lookup, last_row_per_key
from zonewatt.schemas import CALL_SCHEMA, TOKEN_NAME, extend_schema
from zonewatt.session import add_package_to_worker_path

RESPONSE_SCHEMA = extend_schema(CALL_SCHEMA, zoneid=StringType(), error=StringType())


class Transport(Protocol):
    """Turns requests into answers."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """One row of `ANSWER_SCHEMA` per request (`zone`, `zoneid`, `token`).

        A failed call is a row as well, with its status or an `error`. The token is in no column.
        """


@dataclass(frozen=True)
class RecordedTransport:
    """Answers each request with the newest of the recorded `calls` for its zone."""

    calls: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        """One answer per request; a zone that was never called gets an `error`."""
        newest = last_row_per_key(self.calls, ["zone"], ["fetched_at", "request_id"])
        answers = join_lookup(requests, newest, ["zone"])
        error = F.when(F.isnull("request_id"), "no_recorded_call")
        return answers.withColumn("error", error).select(*RESPONSE_SCHEMA.names)


@dataclass(frozen=True)
class HttpTransport:
    """Calls `url` from the executors, with the zone as a query parameter and the token as a header.

    At most `connections` calls run at once, and each task waits `pause` seconds between its calls. Silence,
    throttling and server errors are retried after `backoff` seconds, doubling each time.
    """

    url: str
    connections: int = 8
    timeout: float = 30.0
    retries: int = 2
    backoff: float = 1.0
    pause: float = 0.0
    open_url: Callable = urllib.request.urlopen

    def fetch(self, requests: DataFrame) -> DataFrame:
        """One answer per request. Every action on the result calls the service again."""
        add_package_to_worker_path(requests.sparkSession)
        numbered = requests.withColumn("request_id", F.xxhash64(F.expr("uuid()")))
        return numbered.repartition(self.connections).mapInArrow(
            self._answer_all, RESPONSE_SCHEMA
        )

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(RESPONSE_SCHEMA)
        for batch in batches:
            answers = [
                request | self._answer(request["zone"], request["token"])
                for request in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(answers, schema)

    def _answer(self, zone: str, token: str | None) -> dict:
        time.sleep(self.pause)
        answer = self._call(zone, token)
        for retry in range(self.retries):
            status = answer.get("http_status")
            if status is not None and status != 429 and status < 500:
                break
            time.sleep(self.backoff * 2**retry)
            answer = self._call(zone, token)
        return answer | {"fetched_at": datetime.now(UTC)}

    def _call(self, zone: str, token: str | None) -> dict:
        separator = "&" if "?" in self.url else "?"
        request = urllib.request.Request(
            self.url + separator + urllib.parse.urlencode({"zone": zone})
        )
        if token:
            request.add_unredirected_header(TOKEN_NAME, token)
        try:
            with self._open(request) as response:
                return {
                    "http_status": response.status,
                    "body": response.read().decode(errors="replace"),
                }
        except (OSError, HTTPException, ValueError) as failure:
            # Only the kind of failure is kept, because its text can quote the token.
            cause = (
                failure.reason
                if isinstance(getattr(failure, "reason", None), OSError)
                else failure
            )
            return {"error": type(cause).__name__}

    def _open(
        self, request: urllib.request.Request
    ) -> HTTPResponse | urllib.error.HTTPError:
        try:
            return self.open_url(request, timeout=self.timeout)
        except urllib.error.HTTPError as response:
            return response
