"""Tests for window selection and downloads. The URL is fake and no test uses the network."""

import io
from datetime import datetime
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from feedledger.jobs import download, ingest
from feedledger.operators.windows import high_water_mark, with_next_window
from feedledger.schemas import FEED_ARCHIVES, PUBLICATIONS, REPORT_XREF, TASK_LEDGER
from feedledger.sources import fetch
from feedledger.streaming.feed import keep_polling, stream_ingest
from tests.support import (
    MINUTE,
    NOW,
    make_archive,
    make_csv,
    frame,
    make_dimension_row,
    make_record,
    write_table,
    values,
    make_zip,
)

URL = "https://feed.example/log?queryname=LOG"


def make_fake_opener(body=None):
    """Build an opener that returns `body` or echoes the request, but fails for hours 2 and 3."""

    def opener(url, timeout):
        if "T02%3A" in url:
            raise HTTPError(url, 503, "busy", {}, None)
        if "T03%3A" in url:
            raise TimeoutError
        response = io.BytesIO(body or f"{url}&timeout={timeout}".encode())
        response.status = 200
        return response

    return opener


def make_fact(publication_id, publication_date):
    return {
        "publication_id": publication_id,
        "xref_id": 1,
        "publication_date": publication_date,
    }


@pytest.mark.parametrize(
    ("newest", "as_of", "start", "end"),
    [
        (
            datetime(2024, 1, 30, 12, 0, 59),
            NOW,
            "20240130T10:00-0800",
            "20240131T00:00-0800",
        ),
        (None, NOW, "20240129T23:00-0800", "20240131T00:00-0800"),
        (
            datetime(2024, 11, 3, 3, 30),
            datetime(2024, 11, 3, 8),
            "20241103T01:30-0800",
            "20241104T00:00-0800",
        ),
        (
            datetime(2024, 11, 3, 2, 59),
            datetime(2024, 11, 3, 6),
            "20241103T00:59-0700",
            "20241103T00:00-0700",
        ),
        (
            datetime(2024, 3, 10, 4, 30),
            datetime(2024, 3, 10, 9),
            "20240310T02:30-0800",
            "20240311T00:00-0700",
        ),
    ],
)
def test_next_window(spark, newest, as_of, start, end):
    watermark_df = high_water_mark(
        frame(spark, PUBLICATIONS, make_fact(1, newest)), as_of
    )
    assert values(with_next_window(watermark_df, as_of), *fetch.WINDOW) == [
        (start, end)
    ]


def test_fetch_writes_no_files_for_failed_windows_and_is_idempotent(
    spark, warehouse, tmp_path
):
    windows = frame(
        spark, FEED_ARCHIVES, *[make_archive(hour, None) for hour in (1, 1, 2, 3)]
    )
    landing_dir = tmp_path / "landing"
    for _ in range(2):
        warehouse.run(
            download.fetch_windows,
            windows,
            fetch.http_source(URL, opener=make_fake_opener()),
            str(landing_dir),
        )

    (archive_path,) = landing_dir.rglob("*.zip")
    assert dict(parse_qsl(urlsplit(archive_path.read_text()).query)) == {
        **fetch.FIXED_PARAMETERS,
        "queryname": "LOG",
        "startdatetime": "20240130T01:00-0800",
        "enddatetime": "20240131T00:00-0800",
        "timeout": "120",
    }
    assert values(
        warehouse.read(download.FETCH_LOG), "outcome", "http_status", "n_bytes"
    ) == [
        ("http_error", 503, None),
        ("no_response", None, None),
        ("saved", 200, archive_path.stat().st_size),
    ]


def test_refetched_corrupt_window_is_loaded_once(spark, warehouse, tmp_path):
    windows = frame(spark, FEED_ARCHIVES, make_archive(1, None))
    landing_dir = str(tmp_path / "landing")
    valid_zip = make_zip(("a.csv", make_csv(make_record(1, 10))))
    # Truncate the first response to simulate a corrupt download.
    for minute, body in enumerate([valid_zip[:-30], valid_zip, valid_zip]):
        source = fetch.http_source(URL, opener=make_fake_opener(body))
        warehouse.run(
            download.fetch_windows,
            windows,
            source,
            landing_dir,
            as_of=NOW + minute * MINUTE,
        )
        stream_ingest(landing_dir, warehouse, every=None).awaitTermination()
    assert values(warehouse.read(PUBLICATIONS), "posted_at") == [NOW + MINUTE]
    assert values(warehouse.read(ingest.ARCHIVE_LOG), "outcome") == [
        "loaded",
        "unreadable",
    ]


def test_source_supports_custom_query_parameters(spark):
    source = fetch.http_source(URL, opener=make_fake_opener(), bounds=["from", "to"])
    response = fetch.download(
        frame(spark, FEED_ARCHIVES, make_archive(1, None)), source, {"zip": "1"}
    )
    (echoed_url,) = values(response, "content")
    query_params = dict(parse_qsl(urlsplit(echoed_url.decode()).query))
    assert list(query_params) == ["queryname", "zip", "from", "to", "timeout"]


def test_backfill_retries_logs_persistent_failures_and_is_idempotent(
    spark, warehouse, tmp_path
):
    valid_zip, invalid_zip = (
        make_zip(("a.csv", make_csv(make_record(1, publication_id))))
        for publication_id in (10, "x")
    )
    retry_response = {
        **make_archive(1, valid_zip, posted_at=NOW + MINUTE),
        "archive_id": 5,
    }
    responses = [
        make_archive(1, None, http_status=503),
        retry_response,
        make_archive(2, invalid_zip),
    ]
    responses_df = frame(spark, FEED_ARCHIVES, *responses)
    args = (
        responses_df,
        fetch.replayed_source(responses_df),
        str(tmp_path / "in"),
        NOW,
        2,
    )
    runs = [warehouse.run(download.backfill_from_source, *args) for _ in range(2)]
    assert [(run.metrics["new_facts"], run.metrics["rejected"]) for run in runs] == [
        (1, 1),
        (0, 1),
    ]
    assert values(
        warehouse.read(download.BACKFILL_LOG), "archive_id", "requests", "reason"
    ) == [
        (2, 2, "record 0 of a.csv: null_publication_id"),
        (5, 2, None),
    ]
    assert values(warehouse.read(ingest.ARCHIVE_LOG), "archive_id") == [1, 2, 5]


def test_rejected_window_loads_after_adding_header_aliases(spark, warehouse, tmp_path):
    csv_text = make_csv(make_record(1, 10)).replace("pubversion", "edition")
    source = fetch.http_source(
        URL, opener=make_fake_opener(make_zip(("a.csv", csv_text)))
    )
    args = (
        frame(spark, FEED_ARCHIVES, make_archive(1, None)),
        source,
        str(tmp_path / "in"),
    )
    for as_of, aliases, n_facts in [
        (NOW, {}, 0),
        (NOW + MINUTE, {"pubversion": ["edition"]}, 1),
    ]:
        result = warehouse.run(
            download.backfill_from_source, *args, as_of, 1, aliases=aliases
        )
        assert result.metrics["new_facts"] == n_facts


def test_poll_loads_window_and_logs_failed_download(spark, warehouse):
    write_table(warehouse, REPORT_XREF, make_dimension_row(1))
    first_archive = make_archive(
        1,
        make_zip(("a.csv", make_csv(make_record(1, 10)))),
        startdatetime="20240129T23:00-0800",
    )
    source = fetch.recorded_source(
        frame(
            spark, FEED_ARCHIVES, first_archive, make_archive(10, None, http_status=500)
        )
    )
    warehouse.run(download.poll, source, NOW)
    warehouse.run(download.poll, source, NOW + MINUTE)
    assert values(warehouse.read(TASK_LEDGER), "source_posted_at") == [NOW]
    assert values(warehouse.read(ingest.ARCHIVE_LOG), "outcome", "reason") == [
        ("loaded", None),
        ("unreadable", "HTTP status 500"),
    ]


def test_polling_service_ingests_source_data(warehouse):
    source = fetch.http_source(
        URL, opener=make_fake_opener(make_zip(("a.csv", make_csv(make_record(1, 10)))))
    )
    keep_polling(source, warehouse, every=None).awaitTermination()
    assert values(warehouse.read(PUBLICATIONS), "publication_id") == [10]


def test_missing_days_are_fetched(warehouse, tmp_path):
    write_table(warehouse, REPORT_XREF, make_dimension_row(1))
    write_table(
        warehouse,
        PUBLICATIONS,
        make_fact(1, datetime(2024, 3, 8, 5)),
        make_fact(2, datetime(2024, 3, 12, 5)),
    )
    warehouse.run(
        download.fetch_missing_days,
        fetch.http_source(URL, opener=make_fake_opener()),
        str(tmp_path / "in"),
    )
    assert values(warehouse.read(download.FETCH_LOG), *fetch.WINDOW, "outcome") == [
        ("20240309T00:00-0800", "20240312T00:00-0700", "saved")
    ]
