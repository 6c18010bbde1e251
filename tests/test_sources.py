"""Tests for the bar data contract and the three source readers, using synthetic vendor data."""

import math
from datetime import date, datetime

import pytest

from marketbars.runtime import create_literal_df
from marketbars.schemas import BAR_SCHEMA, VENDOR_FILE_SCHEMA, SchemaError
from marketbars.sources.extracts import (
    validate_rows,
    extract,
    summarize_fetch_validation,
    quarantined_rows,
)
from marketbars.sources.seeds import HEADER, load_seed, read_seed_files
from marketbars.sources.vendor_files import ingest_vendor_files
from marketbars.vendors import INTL, VN
from tests.builders import make_extracts, response, collect_tuples

DAY = date(2024, 1, 2)


def verdicts(spark, vendor, field, values):
    """Validate each value of `field`, returning the parsed value if valid or the errors if not."""
    rows = [
        response(vendor, n, "A", DAY) | {field: value} for n, value in enumerate(values)
    ]
    validated_rows = (
        validate_rows(make_extracts(spark, {vendor: rows}))
        .orderBy("fetch_id")
        .collect()
    )
    return [
        row.errors or row["date" if field == vendor.day_column else field]
        for row in validated_rows
    ]


@pytest.mark.parametrize(
    ("vendor", "field", "cases"),
    [
        (VN, "symbol", {"\tabc ": "ABC", "\xa0đ\x85": "Đ", "ß": "SS", "a b": "A B"}),
        (VN, "symbol", dict.fromkeys([None, "", " \N{EM SPACE}"], "symbol")),
        (VN, "time", {"2024-01-02T00:00:00+07:00": DAY, "2024-01-02<html>": DAY}),
        (
            VN,
            "time",
            dict.fromkeys(
                [None, "2023-02-29", "2024-1-2", "0000-01-01", "2024"], "date"
            ),
        ),
        (VN, "close", {" +1.5 ": 1.5, ".5": 0.5, "5.": 5.0, "1E2": 100.0}),
        (
            VN,
            "close",
            dict.fromkeys([None, "0", "-1", "1f", "NaN", "1e999", "1\n", "٣"], "close"),
        ),
        (VN, "low", {"99": 99.0}),
        (VN, "volume", {"0": 0, "-0": 0, " +7 ": 7, str(2**63 - 1): 2**63 - 1}),
        (
            VN,
            "volume",
            dict.fromkeys([None, "-1", "12.9", "1e3", str(2**63)], "volume"),
        ),
        (INTL, "open", dict.fromkeys([None, 0.0, -1.0, math.nan, math.inf], "open")),
        (INTL, "volume", {12.9: 12, -0.5: 0, 0.0: 0}),
        (
            INTL,
            "volume",
            dict.fromkeys([None, -1.0, math.nan, math.inf, 2.0**63], "volume"),
        ),
    ],
)
def test_contract_rules(spark, vendor, field, cases):
    assert verdicts(spark, vendor, field, cases) == list(cases.values())


def test_schema_error_lists_missing_and_present_columns(spark):
    responses_df = make_extracts(spark, {VN: []})[VN].withColumnRenamed(
        "close", "Close"
    )
    with pytest.raises(SchemaError, match=r"missing columns \['close'\].*'Close'"):
        extract({VN: responses_df})


def test_request_filters_rows_but_validates_entire_fetch(spark):
    rows = [
        response(VN, 1, "good", DAY),
        response(VN, 1, "good", "2024-01-03", row_no=2),
        response(VN, 2, "SPOILED", DAY),
        response(VN, 2, "SPOILED", "2024-01-03", row_no=2, open="0"),
        response(VN, 3, "OTHER", DAY, open="0"),
    ]
    result = extract(
        make_extracts(spark, {VN: rows}), [" Good", "SPOILED", "GONE"], DAY, DAY
    )
    assert collect_tuples(result.records, "symbol", "date") == [("GOOD", DAY)]
    assert collect_tuples(result.rejected, "fetch_id", "row_no", "errors") == [
        (2, 2, "open")
    ]
    assert collect_tuples(result.absent, "source", "symbol") == [(VN.source, "GONE")]


def test_report_counts_all_invalid_rows_and_lists_first_ten(spark):
    rows = [
        response(VN, 1, "A", DAY, row_no=n, open="x", volume="")
        for n in range(12, 0, -1)
    ]
    validated_df = validate_rows(make_extracts(spark, {VN: rows}))
    [summary] = summarize_fetch_validation(validated_df).collect()
    assert (summary.bad_rows, summary.accepted) == (12, False)
    assert summary.first_errors == ";".join(f"{n}:open,volume" for n in range(1, 11))
    assert quarantined_rows(validated_df).first().original.open == "x"


def test_rejected_files_are_quarantined_with_reason(spark, tmp_path):
    header = "time,open,high,low,close,volume"
    line = "2024-01-02,1,1,1,1,1"
    bodies = [
        f"{header}\n{line}",
        header,
        f"time,open\n{line}",
        f"{header}\n{line}\n{line}.5",
    ]
    metadata = {"source": VN.source, "symbol": "a", "received_at": datetime(2024, 1, 2)}
    files = [metadata | {"file_id": n, "body": body} for n, body in enumerate(bodies)]
    result = ingest_vendor_files(
        create_literal_df(spark, files, VENDOR_FILE_SCHEMA), str(tmp_path)
    )
    assert collect_tuples(result.records, "file_id", "symbol") == [(0, "A")]
    assert collect_tuples(result.quarantine, "file_id", "status", "reason") == [
        (1, "empty", "no data lines"),
        (2, "drift", "missing high,low,close,volume"),
        (3, "rejected", "2:volume"),
    ]


def test_seed_load_overwrites_previous_seed_and_reports_rejected_files(
    spark, warehouse, tmp_path
):
    line = "vnstock,0050,2024-01-02,1,1,1,0,1"
    (tmp_path / "old.csv").write_text(f"{HEADER}\n{line.replace('0050', 'OLD')}\n")
    (tmp_path / "new_sound.csv").write_text(f"{HEADER}\r\n{line}\r\n")
    (tmp_path / "new_short.csv").write_text(f"{HEADER}\n{line}\nvnstock,A\n")
    seed_table = warehouse.table("seed", BAR_SCHEMA)
    load_seed(read_seed_files(spark, f"{tmp_path}/old.csv"), seed_table)
    rejected_df = load_seed(read_seed_files(spark, f"{tmp_path}/new_*.csv"), seed_table)
    assert collect_tuples(seed_table.read(), "symbol", "close") == [("0050", 0.0)]
    assert collect_tuples(rejected_df, "reason") == [("data line 2 is malformed",)]
