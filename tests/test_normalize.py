"""Tests for header matching and lenient type coercion. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedledger.functions.parsing import parse
from feedledger.operators.normalize import canonicalize_columns
from feedledger.schemas import FEED_RECORDS
from tests.support import frame, collect_rows, override_conf, values

EIGHT_AM = datetime(2025, 1, 5, 8)
PARSE_CASES = {
    "int": {
        **dict.fromkeys([" 7 ", "+7", "007", "\t7\r\n", "0" * 30 + "7"], 7),
        **dict.fromkeys(
            [
                "7.0",
                "1e3",
                "",
                "NULL",
                "1_000",
                "2147483648",
                "+ 7",
                "\N{NO-BREAK SPACE}7",
                "\x017",
            ]
        ),
        "-2147483648": -(2**31),
    },
    "bigint": {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
    "date": {
        **dict.fromkeys(
            ["2025-1-5", "2025-01-05", "1/5/2025", "01/05/2025"], EIGHT_AM.date()
        ),
        **dict.fromkeys(
            [
                "2025",
                "25-1-5",
                "2025-02-29",
                "0000-01-01",
                " 2025-1-5",
                "2025-1-5\n",
                "2025-1-5T8:0:0",
            ]
        ),
        "0001-1-1": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
    },
    "timestamp_ntz": {
        **dict.fromkeys(
            ["2025-1-5T8:0:0", "1/5/2025 8:00", "2025-01-05 08:00:00"], EIGHT_AM
        ),
        **dict.fromkeys(
            [
                "2025-01-15T08:00:00-00:00",
                "2025-01-15T08:00:00.5",
                "2025-01-15",
                "2025-1-5 8:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2025-02-30 01:00:00",
                "2025-1-5 24:0:0",
                "2025-1-5 23:59:60",
                "1/5/2025 8:00:00",
            ]
        ),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    },
}


@pytest.mark.parametrize("sql_type", PARSE_CASES)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_returns_null_unless_entire_string_is_valid(spark, sql_type, ansi):
    with override_conf(spark, "spark.sql.ansi.enabled", ansi):
        raw_df = spark.createDataFrame(
            [(text,) for text in PARSE_CASES[sql_type]], "text string"
        )
        parsed_df = raw_df.withColumn("value", parse(F.col("text"), sql_type))
        assert dict(values(parsed_df)) == PARSE_CASES[sql_type]


def test_cells_are_mapped_by_header_name(spark):
    cases = [
        (["REPORT_NAME", "ReportName"], ["", "A"], "report_name", "A"),
        (["report_name", "reportname"], ["", ""], "report_name", ""),
        (["report_name"], [""], "report_name", None),
        (["status"], [""], "status", ""),
        (["opr_hr", "oprhr"], ["NULL", "5"], "opr_hr", "NULL"),
        (["Status", "STATUS"], ["first", "last"], "status", "last"),
        (["Status", "STATUS"], ["first"], "status", None),
        ([" status"], ["padded name", "surplus"], "status", None),
        ([], ["surplus"], "status", None),
    ]
    records = [
        {"seq": n, "header": header, "cells": cells}
        for n, (header, cells, _, _) in enumerate(cases)
    ]
    canonical_rows = collect_rows(
        canonicalize_columns(frame(spark, FEED_RECORDS, *records)).orderBy("seq")
    )
    for row, (_, _, column, expected) in zip(canonical_rows, cases, strict=True):
        assert row[column] == expected


def test_source_supports_custom_header_aliases(spark):
    records = frame(
        spark,
        FEED_RECORDS,
        {"header": ["pubversion", "v"], "cells": ["", "1"]},
        {"header": ["LOG_VERSION", "v"], "cells": ["2", "9"]},
        {"header": ["v"], "cells": ["3"]},
    )
    aliases = {"pubversion": ["Log_Version", "v"]}
    assert values(canonicalize_columns(records, aliases), "pubversion") == [
        "",
        "2",
        "3",
    ]


def test_commas_and_quotes_in_headers_are_matched_literally(spark):
    header = ["status", "x,status", "it's, \\ v", "a,b,c"]
    records = frame(
        spark, FEED_RECORDS, {"header": header, "cells": ["1", "2", "3", "4"]}
    )
    canonical_df = canonicalize_columns(records, {"pubversion": ["It's, \\ V"]})
    assert values(canonical_df, "status", "pubversion") == [("1", "3")]
