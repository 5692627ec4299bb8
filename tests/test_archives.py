"""Test archive reading and loading against a sequential reference implementation."""

import csv
import io
import re
import zipfile
from datetime import UTC, datetime
from itertools import pairwise, zip_longest
from operator import itemgetter, sub

import pytest

from feedledger.jobs import download, ingest
from feedledger.queries import ingestion, streams
from feedledger.schemas import (
    BACKFILL_ARCHIVES,
    FEED_ARCHIVES,
    NATURAL_KEY,
    PUBLICATIONS,
    REPORT_XREF,
    STAGING_KEY,
    TASK_LEDGER,
    WINDOW,
)
from feedledger.sources.archives import (
    csv_records,
    land_archives,
    read_archives,
    scan_archives,
)
from tests.support import (
    HEADER,
    NOW,
    make_archive,
    assert_same_rows,
    make_csv,
    read_exported_rows,
    frame,
    make_dimension_row,
    make_record,
    collect_rows,
    write_table,
    values,
    write_export,
    make_zip,
)

ARRIVAL_SORT_KEY = itemgetter("posted_at", "archive_id")


def reference_extract_records(download_row):
    """Return (entry index, name, record index, header, cells) tuples, or None if unreadable."""
    if download_row["http_status"] is None or download_row["http_status"] >= 400:
        return None
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(download_row["content"] or b""))
        names = [name for name in zip_file.namelist() if name[-4:].upper() == ".CSV"]
        texts = [zip_file.read(name).decode("utf-8-sig") for name in names]
    except (zipfile.BadZipFile, UnicodeDecodeError):
        return None
    tables = [
        [line for line in csv.reader(io.StringIO(text, newline="")) if line]
        for text in texts
    ]
    return [
        (entry_index, names[entry_index], record_index, lines[0], cells)
        for entry_index, lines in enumerate(tables)
        for record_index, cells in enumerate(lines[1:])
    ]


def reference_parse_value(name, text):
    if name in NATURAL_KEY or text is None:
        return text
    if name not in ("opr_dt", "publication_date"):
        limit = 2**63 if name == "publication_id" else 2**31
        is_valid = (
            re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII)
            and -limit <= int(text) < limit
        )
        return int(text) if is_valid else None
    timestamp_formats = ["%Y-%m-%dT%H:%M:%S", "%Y-%m-%d_%H:%M:%S", "%m/%d/%Y_%H:%M"]
    for fmt in ["%Y-%m-%d", "%m/%d/%Y"] if name == "opr_dt" else timestamp_formats:
        try:
            # Use underscores because a space in the format would match any run of whitespace.
            parsed = datetime.strptime(text.replace(" ", "_"), fmt)
        except ValueError:
            continue
        return parsed.date() if name == "opr_dt" else parsed
    return None


def reference_parse_row(header, cells, aliases):
    """Return the typed row, or None if the record is invalid."""
    by_name = dict(zip_longest([name.lower() for name in header], cells))
    raw_values = {
        name: by_name.get(name) or by_name.get(name.replace("_", "")) for name in HEADER
    }
    raw_values |= {
        name: by_name.get(alias)
        for name, (alias,) in aliases
        if raw_values[name] is None
    }
    row = {name: reference_parse_value(name, text) for name, text in raw_values.items()}
    has_staging_key = all(row[name] is not None for name in STAGING_KEY)
    return row if has_staging_key and len(cells) <= len(header) else None


def get_load_outcome(rows):
    if not rows:
        return "empty"
    return "loaded" if all(rows) else "rejected"


def get_natural_key(row):
    return tuple(row[name] for name in NATURAL_KEY)


def classify_archive(download_row, aliases=()):
    """Return an archive's load outcome and its typed rows."""
    records = reference_extract_records(download_row)
    rows = [
        reference_parse_row(header, cells, aliases)
        for *_, header, cells in records or []
    ]
    return "unreadable" if records is None else get_load_outcome(rows), rows


def reference_load_archives(export_dir, downloads=None, aliases=()):
    """Load archives sequentially and return the log and the new facts with their task fields."""
    xref_by_key = {
        get_natural_key(xref): xref
        for xref in read_exported_rows(export_dir, REPORT_XREF)
    }
    seen_keys = set(xref_by_key)
    seen_ids = {
        fact["publication_id"] for fact in read_exported_rows(export_dir, PUBLICATIONS)
    }
    active_tasks = [
        entry
        for entry in read_exported_rows(export_dir, TASK_LEDGER)
        if entry["status"] in ("pending", "running")
    ]
    active_keys = {
        (entry["sys_string"], entry["source_posted_at"]) for entry in active_tasks
    }
    log, facts, queued_keys = [], [], set()
    for archive in downloads or sorted(
        read_exported_rows(export_dir, FEED_ARCHIVES), key=ARRIVAL_SORT_KEY
    ):
        outcome, rows = classify_archive(archive, aliases)
        accepted = rows if outcome == "loaded" else []
        counts_before = len(seen_keys), len(seen_ids), len(queued_keys)
        for row in accepted:
            seen_keys.add(get_natural_key(row))
            if row["publication_id"] in seen_ids:
                continue
            seen_ids.add(row["publication_id"])
            xref_row = xref_by_key.get(get_natural_key(row), {})
            command_parts = [
                xref_row.get("sys_string"),
                *[row[n] for n in ("market_run_id", *HEADER[-3:], "pubversion")],
            ]
            priority = 3 if xref_row.get("priority") is None else xref_row["priority"]
            dedup_key = (
                "{} -m {} -d {} -r {} -i {} -v {}".format(*command_parts),
                archive["posted_at"],
            )
            should_enqueue = (
                None not in command_parts
                and priority in (1, 2, 3)
                and dedup_key not in active_keys
            )
            queued_keys.update([dedup_key] * should_enqueue)
            task = {
                "sys_string": dedup_key[0] if should_enqueue else None,
                "priority": priority if should_enqueue else None,
            }
            facts.append(
                {
                    **row,
                    "posted_at": archive["posted_at"],
                    "new_member": not xref_row,
                    **task,
                }
            )
        count_deltas = map(
            sub, (len(seen_keys), len(seen_ids), len(queued_keys)), counts_before
        )
        staged_count = len(
            {(get_natural_key(row), row["publication_id"]) for row in accepted}
        )
        log.append(
            (archive["archive_id"], outcome, len(rows), staged_count, *count_deltas)
        )
    return sorted(log), facts


def expected_stream_facts(export_dir):
    seen_keys = set()
    facts = sorted(
        reference_load_archives(export_dir)[1], key=lambda fact: fact["publication_id"]
    )
    for fact in facts:
        dedup_key = fact["sys_string"], fact["posted_at"]
        if dedup_key in seen_keys:
            fact.update(sys_string=None, priority=None)
        seen_keys.add(dedup_key)
    return facts


@pytest.mark.parametrize("kind", ["ordinary", "awkward"])
def test_records_match_reference_reader(spark, exports, kind):
    expected = [
        (
            archive["archive_id"],
            entry_index,
            record_index,
            name,
            header,
            cells + [None] * (len(header) - len(cells)),
        )
        for archive in read_exported_rows(exports[kind], FEED_ARCHIVES)
        for entry_index, name, record_index, header, cells in reference_extract_records(
            archive
        )
        or []
    ]
    assert values(ingestion.read_zipped_csv(spark, exports[kind])) == sorted(expected)


@pytest.mark.parametrize("kind", ["ordinary", "awkward"])
def test_batch_ingest_matches_sequential_load(spark, exports, kind):
    expected, _ = reference_load_archives(exports[kind])
    assert values(ingestion.ingest_archives(spark, exports[kind])) == expected
    assert {entry[1] for entry in expected} == {
        "unreadable",
        "empty",
        "rejected",
        "loaded",
    }


@pytest.mark.parametrize("kind", ["ordinary", "awkward"])
def test_stream_ingest_matches_sequential_load(spark, exports, kind):
    assert_same_rows(
        collect_rows(streams.stream_ingest(spark, exports[kind])),
        expected_stream_facts(exports[kind]),
    )


@pytest.mark.parametrize("kind", ["ordinary", "awkward"])
def test_backfill_matches_sequential_fetch_and_load(spark, exports, kind):
    aliases = ingestion.HISTORY_ALIASES.items()
    get_window = itemgetter(*WINDOW)
    recorded = sorted(
        read_exported_rows(exports[kind], BACKFILL_ARCHIVES), key=ARRIVAL_SORT_KEY
    )
    pending_windows, last_attempts, fetched = set(map(get_window, recorded)), {}, []
    for attempt in (1, 2, 3):
        responses = [
            [a for a in recorded if get_window(a) == window][:attempt][-1]
            for window in pending_windows
        ]
        fetched += sorted(responses, key=ARRIVAL_SORT_KEY)
        last_attempts |= {get_window(a): (attempt, a["archive_id"]) for a in responses}
        pending_windows = {
            get_window(a)
            for a in responses
            if classify_archive(a, aliases)[0] not in ("loaded", "empty")
        }
    log = {
        entry[0]: entry
        for entry in reference_load_archives(exports[kind], fetched, aliases)[0]
    }
    expected = [
        (*window, n, *log[id_][:3], *log[id_][4:])
        for window, (n, id_) in last_attempts.items()
    ]
    assert values(ingestion.backfill_from_source(spark, exports[kind])) == sorted(
        expected
    )


def reference_download_span(download_row):
    """Return the UTC publication time range a download covers, or None if its window is invalid."""
    try:
        bounds = [
            datetime.strptime(download_row[name], "%Y%m%dT%H:%M%z") for name in WINDOW
        ]
    except ValueError:
        return None
    # `strptime` ignores case.
    if not all(download_row[name].isupper() for name in WINDOW):
        return None
    start, end = (bound.astimezone(UTC).replace(tzinfo=None) for bound in bounds)
    return start, max(start, min(end, download_row["posted_at"]))


def reference_uncovered_secs(span, covered_spans):
    boundaries = {
        time
        for interval in [span, *covered_spans]
        for time in interval
        if span[0] <= time <= span[1]
    }
    return sum(
        (until - since).total_seconds()
        for since, until in pairwise(sorted(boundaries))
        if not any(start <= since < end for start, end in covered_spans)
    )


@pytest.mark.parametrize("kind", ["ordinary", "awkward"])
def test_skipped_downloads_match_brute_force(spark, exports, kind):
    outcomes = {
        entry[0]: entry[1] for entry in reference_load_archives(exports[kind])[0]
    }
    spans = {
        row["archive_id"]: reference_download_span(row)
        for row in read_exported_rows(exports[kind], FEED_ARCHIVES)
    }
    skipped_ids = sorted(n for n in spans if outcomes[n] in ("unreadable", "rejected"))
    covered_spans = [span for n, span in spans.items() if span and n not in skipped_ids]
    result_df = ingestion.skipped_downloads(spark, exports[kind])
    assert values(result_df, "archive_id", "outcome", "uncovered_secs") == [
        (
            n,
            outcomes[n],
            spans[n]
            and pytest.approx(reference_uncovered_secs(spans[n], covered_spans)),
        )
        for n in skipped_ids
    ]


def test_later_poll_covers_skipped_download_only_where_windows_overlap(spark, tmp_path):
    downloads = [
        make_archive(9, None),
        make_archive(11, make_zip()),
        make_archive(12, None),
    ]
    result_df = ingestion.skipped_downloads(
        spark, write_export(tmp_path, {"feed_archives": downloads})
    )
    assert values(result_df, "archive_id", "uncovered_secs") == [(9, 7200), (12, 0)]


def test_scan_tolerates_corruption_at_any_byte(spark):
    # Deliberately corrupt each byte of each archive in turn.
    corrupted = []
    for method in (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", method) as zip_file:
            zip_file.writestr("a.csv", "a\n1")
        valid_zip = buffer.getvalue()
        for mask in (0x01, 0x80, 0xFF):
            corrupted += [
                valid_zip[:n] + bytes([b ^ mask]) + valid_zip[n + 1 :]
                for n, b in enumerate(valid_zip)
            ]
    downloads = [
        make_archive(archive_id, content)
        for archive_id, content in enumerate(corrupted)
    ]
    scanned = collect_rows(scan_archives(frame(spark, FEED_ARCHIVES, *downloads)))
    assert len(scanned) == len(corrupted)
    assert all(row["cells"] in (None, ["1"]) for row in scanned)


def test_quoting_padding_and_long_cells(spark):
    long_cell = "x" * 300_000
    text = f'\N{ZERO WIDTH NO-BREAK SPACE}a,b\r\n\r\n"1,\r\n""2""", 3 \n4\n,\n5,6,{long_cell}'
    archives_df = frame(
        spark,
        FEED_ARCHIVES,
        make_archive(1, make_zip(("n.xml", "<a/>"), ("h.csv", "a,b"), ("d.CSV", text))),
    )
    records_df = csv_records(scan_archives(archives_df))
    assert values(records_df, "entry_index", "record_index", "header", "cells") == [
        (1, 0, ["a", "b"], ['1,\r\n"2"', " 3 "]),
        (1, 1, ["a", "b"], ["4", None]),
        (1, 2, ["a", "b"], ["", ""]),
        (1, 3, ["a", "b"], ["5", "6", long_cell]),
    ]


def test_record_order_is_preserved_across_chunks(spark):
    text = "\n".join(["n", *map(str, range(350_000))])
    records_df = csv_records(
        scan_archives(
            frame(spark, FEED_ARCHIVES, make_archive(1, make_zip(("big.csv", text))))
        )
    )
    assert values(records_df, "record_index", "cells") == [
        (n, [str(n)]) for n in range(350_000)
    ]


def test_any_corruption_makes_whole_archive_unreadable(spark, warehouse, tmp_path):
    # The archives are deliberately corrupted.
    valid_entry = ("good.csv", "a\n1")
    downloads = [
        make_archive(1, make_zip(valid_entry, ("latin.csv", b"a\n\xe9"))),
        make_archive(
            2,
            make_zip(valid_entry, ("flipped.csv", "a\nBEFORE")).replace(
                b"BEFORE", b"BEF0RE"
            ),
        ),
        make_archive(3, make_zip(valid_entry), http_status=503),
        make_archive(4, None),
        make_archive(5, make_zip(valid_entry)),
    ]
    land_archives(frame(spark, FEED_ARCHIVES, *downloads), str(tmp_path / "landing"))
    warehouse.run(download.unpack_archives, str(tmp_path / "landing"))
    problems = values(
        warehouse.read(download.UNREADABLE_ARCHIVES), "archive_id", "problem"
    )
    assert [problem.split(":")[0] for _, problem in problems] == [
        "UnicodeDecodeError",
        "BadZipFile",
        "HTTP status 503",
        "BadZipFile",
    ]
    assert values(
        csv_records(warehouse.read(download.ARCHIVE_CONTENTS)), "archive_id"
    ) == [5]


def test_encrypted_entry_makes_archive_unreadable_only_if_csv(spark):
    def make_encrypted_zip(name):
        # Only the encryption flag is set; the content is not actually encrypted.
        content = bytearray(make_zip(("good.csv", "a\n1"), (name, "secret")))
        content[content.rindex(b"PK\x01\x02") + 8] |= 1
        return bytes(content)

    downloads = [
        make_archive(1, make_encrypted_zip("note.txt")),
        make_archive(2, make_encrypted_zip("more.csv")),
    ]
    scanned_df = scan_archives(frame(spark, FEED_ARCHIVES, *downloads))
    assert values(csv_records(scanned_df), "archive_id") == [1]


def test_corruption_at_end_of_large_archive_yields_no_records(spark):
    # The last byte is deliberately invalid UTF-8.
    content = make_zip(("big.csv", (b"x" * 99_999 + b"\n") * 120 + b"\xe9"))
    scanned_df = scan_archives(frame(spark, FEED_ARCHIVES, make_archive(1, content)))
    assert values(scanned_df, "record_index") == [None]


def test_incremental_load_ingests_only_new_files(spark, warehouse, tmp_path):
    fetched_counts = []
    for archive_id in (2, 1, 1):
        download_row = make_archive(
            archive_id, make_zip(("a.csv", make_csv(make_record(1, archive_id))))
        )
        land_archives(frame(spark, FEED_ARCHIVES, download_row), str(tmp_path / "in"))
        fetched_counts.append(
            warehouse.run(ingest.ingest_archives, tmp_path / "in").metrics["fetched"]
        )
    assert fetched_counts == [1, 1, 0]
    assert values(warehouse.read(ingest.ARCHIVE_LOG), "archive_id", "new_facts") == [
        (1, 1),
        (2, 1),
    ]


def test_archives_round_trip_through_landing_directory(spark, tmp_path):
    downloads = [
        make_archive(
            -3, b"one", posted_at=datetime(2024, 3, 10, 2, 30, 0, 120), http_status=None
        ),
        make_archive(2**62, b"two", http_status=429),
    ]
    archives_df = frame(spark, FEED_ARCHIVES, *downloads)
    land_archives(archives_df, str(tmp_path / "landing zone"))
    result_df = read_archives(spark, str(tmp_path / "landing zone"))
    assert values(result_df) == values(archives_df, *result_df.columns)


def test_loads_files_with_nonstandard_names(warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "by hand.zip").write_bytes(
        make_zip(("a.csv", make_csv(make_record(1, 10))))
    )
    warehouse.run(ingest.ingest_archives, str(tmp_path / "landing"))
    facts_df = warehouse.read(PUBLICATIONS)
    ((publication_id, posted_at),) = values(facts_df, "publication_id", "posted_at")
    assert publication_id == 10 and posted_at > NOW


def test_log_records_rejection_reason_and_attributes_duplicate_task_to_first_archive(
    spark, warehouse
):
    write_table(warehouse, REPORT_XREF, make_dimension_row(1))
    downloads = [
        make_archive(1, make_zip(("a.csv", make_csv(make_record(1, 20))))),
        make_archive(2, make_zip(("a.csv", make_csv(make_record(1, 10))))),
        make_archive(
            3, make_zip(("a.csv", make_csv(make_record(1, 30), make_record(2, "x"))))
        ),
    ]
    warehouse.run(
        ingest.load_archives,
        frame(spark, FEED_ARCHIVES, *downloads),
        twin_order=["archive_id"],
    )
    log_df = warehouse.read(ingest.ARCHIVE_LOG)
    assert values(log_df, "archive_id", "new_facts", "enqueued", "reason") == [
        (1, 1, 1, None),
        (2, 1, 0, None),
        (3, 0, 0, "record 1 of a.csv: null_publication_id"),
    ]
