"""Test that archived responses yield the same extracts while scanning fewer files.

All responses are synthetic.
"""

from datetime import date, datetime

import pytest

from marketbars.sources.archive import archive_responses
from marketbars.sources.extracts import extract, validate_rows_in_range
from marketbars.sources.inputs import Inputs
from marketbars.vendors import VN
from tests.builders import make_extracts, response, collect_tuples

DAY = date(2024, 1, 15)
RESPONSES = [
    response(VN, 1, "OLD", "2024-01-02"),
    response(VN, 2, "RANGE", "2024-01-02"),
    response(VN, 2, "RANGE", DAY, row_no=2),
    response(VN, 2, "RANGE", "2024-01-19", row_no=3),
    response(VN, 3, "SPOILED", "2024-01-02", open="0"),
    response(VN, 3, "SPOILED", DAY, row_no=2),
    response(VN, 4, "MIDNIGHT", "2024-01-12", fetched_at=datetime(2024, 1, 14, 23, 59)),
    response(VN, 4, "MIDNIGHT", "<html>", row_no=2, fetched_at=datetime(2024, 1, 15)),
    response(VN, 5, "AGELESS", "0001-01-01"),
    response(VN, 5, "AGELESS", "9999-12-31", row_no=2),
]


def test_daily_extract_prunes_older_partitions_and_validates_whole_fetches(
    spark, tmp_path
):
    archive_responses(make_extracts(spark, {VN: RESPONSES}), str(tmp_path))
    archived = Inputs(spark, str(tmp_path)).extracts([VN])
    # Deliberately corrupt this file so that any scan that opens it fails.
    [old_file] = tmp_path.glob("*/fetch_last_day=2024-01-02/*.parquet")
    old_file.write_bytes(bytes(old_file.stat().st_size))

    result = extract(archived, start=DAY, end=DAY)
    assert collect_tuples(result.records, "symbol", "date") == [("RANGE", DAY)]
    assert collect_tuples(result.rejected, "fetch_id", "errors") == [
        (3, "open"),
        (4, "date"),
    ]
    assert collect_tuples(validate_rows_in_range(archived, DAY, DAY), "symbol") == [
        ("RANGE",),
        ("SPOILED",),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        archived[VN].count()


def test_rearchiving_appends_only_new_rows(spark, tmp_path):
    for rows in ([], RESPONSES[4:], RESPONSES):
        extracts = make_extracts(spark, {VN: rows})
        archive_responses(extracts, str(tmp_path))
    archived = Inputs(spark, str(tmp_path)).extracts([VN])
    assert collect_tuples(archived[VN], *VN.extract_schema) == collect_tuples(
        extracts[VN], *VN.extract_schema
    )


def test_rejects_table_not_partitioned_by_day(spark, tmp_path):
    extracts = make_extracts(spark, {VN: RESPONSES})
    extracts[VN].write.parquet(str(tmp_path / "vn_extract.parquet"))
    with pytest.raises(ValueError, match="not archived by day"):
        archive_responses(extracts, str(tmp_path))
