"""Small test tables with a high density of edge cases.

All data is synthetic, including the deliberately malformed text and archives. Values come from
low-cardinality domains, so ties, key collisions, duplicates, nulls and boundary timestamps are
frequent. Keys are skewed: one publication and one task each make up about a third of their log.
"""

import csv
import io
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from feedledger.schemas import NATURAL_KEY
from tests.support import HEADER, MINUTE, NOW, MICROSECOND, make_zip

REPORTS = [
    "A",
    "a",
    "A ",
    "",
    "NULL",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
]
KEYS = [
    dict(zip(NATURAL_KEY, key, strict=True))
    for key in product(
        REPORTS, ["ok", ""], ["*", 'x,"y"\n'], ["DAM", "dam", "RTM"], ["1", ""]
    )
]
TIMESTAMPS = [
    *[NOW - n * MINUTE for n in (0, 1, 61, 1440, 1500, 10080, 43200)],
    datetime(2023, 3, 12, 2, 30, 0, 5),
]
FEED_TIMES = [
    start + step * 30 * MINUTE
    for start in (
        datetime(2023, 3, 12),
        datetime(2023, 11, 5),
        datetime(2024, 1, 30, 10),
    )
    for step in range(10)
]
DAYS = [date(2023, 3, 12), date(2023, 11, 5), date(2024, 1, 30), None]
ERRORS = [
    None,
    "",
    " 7\t8\n",
    "\N{NO-BREAK SPACE}disk 100%s full\N{EM SPACE}\n",
    "\N{ELECTRIC PLUG}" * 2100,
]
EDGE_CASE_CELLS = [
    *[
        "",
        " ",
        "NULL",
        "null",
        " +7\t",
        "-0",
        "007",
        "7\n",
        "7.0",
        "1e3",
        "1_0",
        "2147483648",
    ],
    *[
        "9223372036854775808",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
        "2023-3-12T2:30:0",
        "3/12/2023 2:30",
    ],
    *[
        "2024-02-30",
        "0000-01-01",
        "0001-1-1",
        "2/29/2024",
        "2024-01-05\n",
        "2024-01-05 24:00:00",
    ],
    *[
        "2024-01-05T08:00:00.5",
        "2024-01-05T08:00:00Z",
        "2024-01-05  08:00:00",
        "1/5/2024 8:00:00",
    ],
]
KINDS = [
    *["enqueue"] * 2,
    *["start"] * 7,
    *["fail"] * 3,
    *["succeed", "requeue", "reprioritize", "recover", "START"],
]
COMMAND = "{sys_string} -m {market_run_id} -d {opr_dt} -r {opr_hr} -i {opr_interval} -v {pubversion}"
LOG_START = datetime(2023, 3, 11, 20)


def generate_edge_case_tables(seed):
    rng = Random(seed)
    keys = rng.sample(KEYS, 40)
    xref_rows = [
        {
            "xref_id": 2 * i,
            **key,
            "sys_string": rng.choice(
                [
                    None,
                    "",
                    "run",
                    "run",
                    "run \N{ELECTRIC PLUG}",
                    "run \N{FULLWIDTH TILDE}",
                ]
            ),
            "priority": rng.choice([None, 0, 1, 1, 2, 2, 3, 9]),
        }
        for i, key in enumerate(keys[:28])
    ]
    publication_ids = [*range(-5, 400), 2**40, 2**62]
    publications = [
        {
            "publication_id": publication_id,
            "xref_id": 2 * rng.randrange(30),
            **_random_published_values(rng),
            "posted_at": rng.choice([*TIMESTAMPS, None]),
        }
        for publication_id in rng.sample(publication_ids, 200)
    ]

    def make_feed_row(seq):
        publication_id = 77 if rng.random() < 0.3 else rng.choice(publication_ids)
        key = (
            rng.choice(keys)
            if rng.random() < 0.04
            else keys[publication_id % len(keys)]
        )
        content = _random_published_values(
            rng if rng.random() < 0.3 else Random(publication_id)
        )
        row = {
            "seq": seq,
            "posted_at": rng.choice(TIMESTAMPS),
            **key,
            "publication_id": publication_id,
            **content,
        }
        return {**row, rng.choice(HEADER): None} if rng.random() < 0.05 else row

    feed_rows = [make_feed_row(seq) for seq in rng.sample(range(-100, 5000), 900)]
    ledger = _random_ledger(rng, xref_rows, publications, feed_rows)
    task_ids = (
        [task["queue_id"] for task in ledger]
        + [9001, 9002]
        + [ledger[0]["queue_id"]] * 150
    )
    return {
        "report_xref": xref_rows,
        "publications": publications,
        "feed_rows": feed_rows,
        "feed_records": [
            {**row, **_to_text_record(rng, _random_header(rng), row, 0.1)}
            for row in feed_rows
        ],
        "feed_archives": [
            _random_archive(rng, archive_id, feed_rows)
            for archive_id in rng.sample(range(-5, 500), 70)
        ],
        "task_ledger": ledger,
        "legacy_ledger": _random_legacy_ledger(rng, ledger),
        "run_outcomes": _shuffle_with_duplicates(
            rng,
            [_random_outcome(rng, outcome_id, task_ids) for outcome_id in range(700)],
        ),
        "task_requests": [
            {
                "request_id": request_id,
                "queue_id": rng.choice(task_ids),
                "requested_at": rng.choice(TIMESTAMPS[:3]),
                "kind": rng.choice(["requeue", "reprioritize", "start", "Start"]),
                "priority": rng.choice([None, 0, 1, 2, 3, 4]),
            }
            for request_id in range(1200)
        ],
        "task_events": generate_edge_case_events(
            rng, 900, [1] * 30 + list(range(2, 60))
        ),
    }


def generate_edge_case_events(rng, count, task_ids, kinds=KINDS, steps=120):
    """Generate events on a five-minute grid, so many fall exactly on a deadline or retry time."""
    events = [
        {
            "event_seq": seq,
            "queue_id": rng.choice(task_ids),
            "event_time": LOG_START
            + 5 * MINUTE * rng.randrange(steps)
            + MICROSECOND * (seq % 7 == 0),
            "kind": rng.choice(kinds),
            "report_name": rng.choice(["A", "A", "a"]),
            "market_run_id": rng.choice(["DAM", "DAM", "RTM"]),
            "priority": rng.choice([None, 1, 1, 2, 3, 7]),
            "error": rng.choice(ERRORS),
        }
        for seq in range(count)
    ]
    return _shuffle_with_duplicates(rng, events)


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 30
    return rng.sample(rows, len(rows))


def _random_published_values(rng):
    return {
        "publication_date": rng.choice(
            [*FEED_TIMES, FEED_TIMES[-1] + timedelta(seconds=59), None, None]
        ),
        "opr_dt": rng.choice(DAYS),
        "opr_hr": rng.choice([None, -1, 1, 1, 1, 2, 23, 24, 25, 40]),
        "opr_interval": rng.choice([None, 0, 0, 0, 0, 1]),
    }


def _random_ledger(rng, xref_rows, publications, feed_rows):
    """Generate tasks for stored and unstored publications.

    Tasks are keyed by `posted_at` or `publication_date`. Finished tasks may have duplicate keys.
    """
    xref_by_id = {xref["xref_id"]: xref for xref in xref_rows}
    xref_by_key = {
        tuple(xref[name] for name in NATURAL_KEY): xref for xref in xref_rows
    }
    sources = [(row, xref_by_id.get(row["xref_id"])) for row in publications]
    sources += [
        (row, xref_by_key.get(tuple(row[name] for name in NATURAL_KEY)))
        for row in feed_rows[:200]
    ]
    ledger, active_keys = [], set()
    for queue_id in rng.sample(range(1, 1000), 400):
        source, xref = rng.choice([pair for pair in sources if pair[1]])
        key_time = (
            source[rng.choice(["posted_at", "posted_at", "publication_date"])] or NOW
        )
        dedup_key = COMMAND.format(**{**source, **xref}), key_time
        status = rng.choice(
            ["done", "done", "failed"]
            + ["pending", "pending", "running"] * (dedup_key not in active_keys)
        )
        if status in ("pending", "running"):
            active_keys.add(dedup_key)
        boundary_times = [
            None,
            NOW,
            NOW - MICROSECOND,
            NOW - 10 * MINUTE,
            NOW - 10 * MINUTE - MICROSECOND,
            NOW + MINUTE,
            TIMESTAMPS[-1],
        ]
        ledger.append(
            {
                **source,
                **xref,
                "queue_id": queue_id,
                "sys_string": dedup_key[0],
                "source_posted_at": dedup_key[1],
                "status": status,
                "attempt_count": rng.choice([0, 1, 1, 1, 2, 3, 5, 10, 20]),
                "max_attempts": rng.choice([0, 3, 3, 5, 10, 50]),
                "queued_at": rng.choice(
                    [*TIMESTAMPS, NOW - 60 * MINUTE, NOW - 10 * MINUTE, NOW + MINUTE]
                ),
                "started_at": rng.choice(boundary_times),
                "completed_at": rng.choice(boundary_times),
                "last_error": rng.choice(ERRORS),
                "priority": rng.choice([1, 2, 3]),
                "rescrape_target_time": rng.choice(boundary_times),
            }
        )
    return ledger


def _random_legacy_ledger(rng, ledger):
    def corrupt_task(task):
        status = rng.choice(
            ["pending", "pending", "running", "done", "Done", "pending "]
        )
        row = {**task, "queue_id": rng.randrange(900, 1500), "status": status}
        null_column = rng.choice([name for name in row if name != "queue_id"])
        return {**row, null_column: None} if rng.random() < 0.4 else row

    return _shuffle_with_duplicates(
        rng, [corrupt_task(task) for task in rng.choices(ledger[:120], k=240)]
    )


def _random_outcome(rng, outcome_id, task_ids):
    return {
        "outcome_id": outcome_id,
        "queue_id": rng.choice(task_ids),
        "finished_at": rng.choice(TIMESTAMPS),
        "exit_code": rng.choice([None, 0, 0, 1, -9]),
        "stderr": rng.choice(ERRORS),
        "timed_out": rng.random() < 0.1,
        "exception_text": rng.choice([None] * 12 + ERRORS),
    }


def _random_header(rng):
    format_name = rng.choice([str.upper, str.title, lambda name: name.replace("_", "")])
    extra_columns = rng.sample(
        ["OprHr", "STATUS", " opr_dt", "pub_version", "reportname", "note"],
        rng.randrange(3),
    )
    names = [*map(format_name, HEADER), *extra_columns]
    return rng.sample(names, len(names))


def _to_text_record(rng, header, row, edge_case_rate):
    normalized_row = {
        name.replace("_", ""): value for name, value in row.items() if value is not None
    }
    cells = [
        (
            rng.choice(EDGE_CASE_CELLS)
            if rng.random() < edge_case_rate
            else str(normalized_row.get(name.lower().replace("_", ""), ""))
        )
        for name in header
    ]
    if rng.random() < edge_case_rate:
        cells = rng.choice([cells[:-1], [*cells, "surplus"]])
    return {"header": header, "cells": cells}


def _random_archive(rng, archive_id, rows):
    def make_entry(name):
        header = _random_header(rng)
        buffer = io.StringIO()
        records = [
            _to_text_record(rng, header, row, 0.01)["cells"]
            for row in rng.sample(rows, rng.randrange(4))
        ]
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerows([header, [], *records])
        return name, buffer.getvalue().encode(
            rng.choice(["utf-8", "utf-8-sig"] * 8 + ["utf-16"])
        )

    content = make_zip(
        *map(
            make_entry, rng.sample(["z.csv", "in/a.CSV", "note.txt"], rng.randint(1, 3))
        )
    )
    return {
        "archive_id": archive_id,
        "posted_at": rng.choice(TIMESTAMPS),
        "startdatetime": rng.choice(
            [f"202401{day:02d}T00:00-0800" for day in range(1, 20)] + ["../a b", ""]
        ),
        "enddatetime": rng.choice(["20240131T00:00-0800", "20240131t00:00-0800"]),
        "http_status": rng.choice([200] * 12 + [None, 399, 400]),
        "content": rng.choice([content] * 12 + [None, b"", content[:-30]]),
    }
