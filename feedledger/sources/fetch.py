"""Download one archive per time window.

A source maps a DataFrame of requests (`startdatetime`, `enddatetime`, `parameters`, `timeout_secs`,
`attempt`) to one response per request (the window bounds, `http_status`, `content`). A source with
response timestamps also returns `archive_id` and `posted_at`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedledger.functions.clock import moment
from feedledger.plans.keys import last_per_key
from feedledger.policy import REQUEST_TIMEOUT_SECONDS
from feedledger.schemas import WINDOW
from feedledger.sources.archives import FIRST_HTTP_ERROR, write_files

Source = Callable[[DataFrame], DataFrame]

# Sent with every request: zipped CSV, API version 1, and no filter on the log.
FIXED_PARAMETERS = {
    "resultformat": "6",
    "version": "1",
    "feed_section": "ALL",
    "status": "ALL",
    "pubversion": "ALL",
}

_RESPONSE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(WINDOW, pa.string()),
        "http_status": pa.int32(),
        "content": pa.binary(),
    }
)


def http_source(
    url: str,
    max_connections: int = 4,
    opener: Callable = urlopen,
    bounds: Sequence[str] = WINDOW,
) -> Source:
    """Create a source that GETs `url` once per window, from at most `max_connections` tasks.

    `bounds` holds the query parameter names for the window start and end.
    """

    def fetch(request: dict) -> tuple[int | None, bytes | None]:
        window_params = zip(bounds, map(request.get, WINDOW), strict=True)
        query = urlencode([*request["parameters"], *window_params])
        separator = "&" if "?" in url else "?"
        try:
            with opener(
                f"{url}{separator}{query}", timeout=request["timeout_secs"]
            ) as response:
                return response.status, response.read()
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                request["http_status"], request["content"] = fetch(request)
                yield pa.RecordBatch.from_pylist([request], _RESPONSE_SCHEMA)

    schema = from_arrow_schema(_RESPONSE_SCHEMA)
    return lambda requests: requests.repartition(max_connections).mapInArrow(
        fetch_batches, schema
    )


def recorded_source(archives: DataFrame) -> Source:
    """Create a source that returns the latest logged download for each window."""
    latest = last_per_key(archives, WINDOW, ["posted_at", "archive_id"])
    return lambda requests: requests.join(latest, list(WINDOW), "left").select(
        *_RESPONSE_SCHEMA.names
    )


def replayed_source(archives: DataFrame, max_attempts: int = 10) -> Source:
    """Create a source that replays a window's n-th logged download (or its last) on attempt n."""
    row_num = F.row_number().over(
        Window.partitionBy(*WINDOW).orderBy("posted_at", "archive_id")
    )
    ranked = archives.withColumn("place", row_num).where(F.col("place") <= max_attempts)

    def replay_responses(requests: DataFrame) -> DataFrame:
        matches = requests.join(ranked, list(WINDOW), "left").where(
            "ifnull(place, 0) <= attempt"
        )
        return last_per_key(matches, WINDOW, ["place"]).select(*archives.columns)

    return replay_responses


def download(
    windows: DataFrame,
    source: Source,
    parameters: Mapping[str, str] = FIXED_PARAMETERS,
    timeout_secs: int = REQUEST_TIMEOUT_SECONDS,
    attempt: int = 1,
) -> DataFrame:
    """Request each distinct window once. Failures are returned as regular response rows."""
    param_literals = [F.lit(text) for pair in parameters.items() for text in pair]
    request_columns = {
        "parameters": F.create_map(*param_literals).cast("map<string,string>"),
        "timeout_secs": F.lit(timeout_secs),
        "attempt": F.lit(attempt),
    }
    return source(windows.select(*WINDOW).distinct().withColumns(request_columns))


def responses_to_archives(responses: DataFrame, as_of: datetime) -> DataFrame:
    """Default `posted_at` to `as_of` and `archive_id` to a hash of the window and body."""
    metadata_columns = {
        "archive_id": F.xxhash64(*WINDOW, "content"),
        "posted_at": moment(as_of),
    }
    for name in metadata_columns.keys() & set(responses.columns):
        metadata_columns[name] = F.coalesce(name, metadata_columns[name])
    return responses.withColumns(metadata_columns)


def save_responses(responses: DataFrame, folder: str, as_of: datetime) -> DataFrame:
    """Save each successful response body unchanged and return the outcome of every request.

    Refetching a window does not create a duplicate file. If the body has changed, it is written
    under a new name so that a loader that already processed the old file also ingests the new one.
    """
    status = F.col("http_status")
    outcome = (
        F.when(status >= FIRST_HTTP_ERROR, "http_error")
        .when(status.isNull() | F.isnull("content"), "no_response")
        .otherwise("saved")
    )
    body = F.when(outcome == "saved", F.col("content"))
    # Window bounds are arbitrary text, so use only a leading date as the subfolder name.
    day = F.lpad(F.regexp_extract("startdatetime", r"\A\d{0,8}", 0), 8, "0")
    result_columns = {
        "outcome": outcome,
        "n_bytes": F.length(body).cast("bigint"),
        "sha256": F.sha2(body, 256),
    }
    files = responses_to_archives(responses, as_of).withColumns(
        {**result_columns, "content": body}
    )
    return write_files(files, folder, day, restamp=False).select(
        *WINDOW, "http_status", *result_columns
    )
