"""Vendor responses ("fetches"), mapped to the bar contract.

Validation is all-or-nothing per fetch: one invalid row rejects it, without affecting other fetches.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.joins import broadcast_if_small
from marketbars.runtime import run_concurrently, create_empty_df, materialize
from marketbars.schemas import (
    BAR_SCHEMA,
    FETCH_ROW_SCHEMA,
    UNIVERSE_SCHEMA,
    OHLCV_COLUMNS,
    require_columns,
)
from marketbars.sources.contract import (
    VALIDATED_COLUMNS,
    apply_contract,
    violates_contract,
    summarize_errors,
)
from marketbars.sources.watchlist import filter_watched, watch_list_from_symbols
from marketbars.storage.table import store
from marketbars.vendors import Vendor

Extracts = Mapping[Vendor, DataFrame]

FETCH_KEY = ["source", "fetch_id"]
REJECTED_FETCH_SCHEMA = {
    "source": "string",
    "fetch_id": "bigint",
    "row_no": "int",
    "errors": "string",
}

# The date range covered by a row's entire fetch. Only archived responses have these columns.
FIRST_DAY = "fetch_first_day"
LAST_DAY = "fetch_last_day"


@dataclass(frozen=True)
class ExtractionResult:
    """The result of extracting vendor responses.

    Attributes:
        records: The typed rows of the accepted fetches.
        rejected: The invalid rows of the rejected fetches, with their validation errors.
        absent: The requested symbols for which no rows were received, valid or invalid.
    """

    records: DataFrame
    rejected: DataFrame
    absent: DataFrame

    def store_reports(self, root: str) -> None:
        """Write ``rejected_fetches`` and ``absent_symbols`` as tables under ``root``."""
        run_concurrently(
            self.records.sparkSession,
            [
                lambda: store(self.rejected, root, "rejected_fetches"),
                lambda: store(self.absent, root, "absent_symbols"),
            ],
        )


def validate_rows(extracts: Extracts) -> DataFrame:
    """Parse and validate every response row, adding ``errors`` and ``original`` fields as strings.

    Supports streaming DataFrames. Raises ``SchemaError`` if a vendor column is missing; extra
    columns are ignored.
    """
    validated_dfs = [
        _validate_vendor_rows(responses, vendor)
        for vendor, responses in extracts.items()
    ]
    return reduce(DataFrame.unionByName, validated_dfs)


def extract(
    extracts: Extracts,
    symbols: Collection[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> ExtractionResult:
    """Accept or reject each fetch, optionally filtering by symbols and an inclusive date range.

    A fetch is validated on all its rows, including those outside the filters. When filtering, one
    narrow scan finds the matching fetches, and only their rows are validated and materialized.
    Archived fetches that do not overlap the date range are pruned without being read.
    """
    extracts = _prune_fetches_to_range(extracts, start, end)
    if symbols is None and start is None and end is None:
        return split_fetches_by_validity(validate_rows(extracts).drop("original"))
    candidates = _validate_candidate_rows(extracts, start, end)
    requested = (
        None
        if symbols is None
        else watch_list_from_symbols(candidates.sparkSession, symbols, extracts)
    )

    def filter_requested(rows: DataFrame) -> DataFrame:
        rows = rows.filter(_is_dated_in_range(start, end))
        return rows if requested is None else filter_watched(rows, requested)

    fetches = materialize(filter_requested(candidates).select(*FETCH_KEY).distinct())
    rows = materialize(
        validate_rows(_filter_to_fetches(extracts, fetches)).drop("original")
    )
    unfiltered_result = split_fetches_by_validity(rows)
    absent = unfiltered_result.absent
    if requested is not None:
        received = filter_requested(rows).select(*UNIVERSE_SCHEMA).distinct()
        absent = requested.join(received, list(UNIVERSE_SCHEMA), "left_anti")
    return ExtractionResult(
        filter_requested(unfiltered_result.records), unfiltered_result.rejected, absent
    )


def extract_days(extracts: Extracts, days: Sequence[date]) -> list[ExtractionResult]:
    """Run ``extract`` for each day, sharing a single lookup of candidate fetches across days."""

    def may_match_any_day(vendor: Vendor) -> Column:
        return F.greatest(*(_may_be_in_range(vendor, day, day) for day in days))

    if len(days) > 1:
        extracts = _prune_fetches_to_range(extracts, min(days), max(days))
        fetches = materialize(
            _validate_matching_rows(extracts, may_match_any_day)
            .select(*FETCH_KEY)
            .distinct()
        )
        extracts = {
            v: materialize(rows)
            for v, rows in _filter_to_fetches(extracts, fetches).items()
        }
    spark = next(iter(extracts.values())).sparkSession
    return run_concurrently(
        spark, [partial(extract, extracts, start=day, end=day) for day in days]
    )


def validate_rows_in_range(extracts: Extracts, start: date, end: date) -> DataFrame:
    """Return the rows of ``validate_rows`` that have a parseable date within an inclusive range.

    Dates are compared as strings before parsing, so that predicate pushdown can skip row groups.
    """
    extracts = _prune_fetches_to_range(extracts, start, end)
    rows = _validate_matching_rows(
        extracts, lambda vendor: _is_in_range(vendor.day_column, "string", start, end)
    )
    return rows.filter(F.col("date").between(start, end))


def split_fetches_by_validity(validated: DataFrame) -> ExtractionResult:
    """Split the output of ``validate_rows`` into accepted and rejected fetches.

    Invalid rows are materialized first. As long as they are few, their fetch keys are broadcast
    and the valid rows need no shuffle.
    """
    invalid_rows = _materialize_invalid_rows(validated)
    rejected_keys = broadcast_if_small(invalid_rows.select(*FETCH_KEY).distinct())
    records = validated.join(rejected_keys, FETCH_KEY, "left_anti").select(
        *FETCH_ROW_SCHEMA, *BAR_SCHEMA
    )
    return ExtractionResult(
        records, invalid_rows, create_empty_df(validated.sparkSession, UNIVERSE_SCHEMA)
    )


def quarantined_rows(validated: DataFrame) -> DataFrame:
    """Return rows that violate the contract, with parsed symbol and date and original values."""
    return validated.filter(violates_contract()).select(
        "source", *FETCH_ROW_SCHEMA, "symbol", "date", "errors", "original"
    )


def summarize_fetch_validation(validated: DataFrame) -> DataFrame:
    """Summarize each fetch: first row's symbol, row counts, acceptance status and first errors."""
    fetches = validated.groupBy(*FETCH_KEY).agg(
        F.min_by("symbol", "row_no").alias("symbol"), F.count("*").alias("row_count")
    )
    errors = summarize_errors(_materialize_invalid_rows(validated), FETCH_KEY, "row_no")
    return fetches.join(errors, FETCH_KEY, "left").select(
        *FETCH_KEY,
        "symbol",
        "row_count",
        F.zeroifnull("bad_rows").alias("bad_rows"),
        F.isnull("bad_rows").alias("accepted"),
        F.coalesce("first_errors", F.lit("")).alias("first_errors"),
    )


def reporting_date() -> Column:
    """Return a validated row's date, or its fetch date if unparseable, so it is still reported."""
    return F.coalesce("date", F.col("fetched_at").cast("date"))


def _prune_fetches_to_range(
    extracts: Extracts, start: date | None, end: date | None
) -> Extracts:
    """Filter out archived fetches that do not overlap an inclusive date range."""

    def filter_overlapping(responses: DataFrame) -> DataFrame:
        if start is not None and LAST_DAY in responses.columns:
            responses = responses.filter(
                F.isnull(LAST_DAY) | (F.col(LAST_DAY) >= start)
            )
        if end is not None and FIRST_DAY in responses.columns:
            responses = responses.filter(
                F.isnull(FIRST_DAY) | (F.col(FIRST_DAY) <= end)
            )
        return responses

    return {
        vendor: filter_overlapping(responses) for vendor, responses in extracts.items()
    }


def _materialize_invalid_rows(validated: DataFrame) -> DataFrame:
    """Checkpoint invalid rows to avoid repeating validation, the costly part of extraction."""
    return materialize(
        validated.filter(violates_contract()).select(*REJECTED_FETCH_SCHEMA)
    )


def _filter_to_fetches(extracts: Extracts, fetches: DataFrame) -> Extracts:
    """Return the unvalidated response rows for the materialized fetch keys in ``fetches``.

    Fetch IDs are roughly chronological, so filtering on their range enables file skipping.
    """
    id_ranges = (
        fetches.groupBy("source").agg(F.min("fetch_id"), F.max("fetch_id")).collect()
    )
    range_filters = {
        source: F.col("fetch_id").between(*bounds) for source, *bounds in id_ranges
    }
    fetch_keys = broadcast_if_small(fetches)

    def filter_responses(responses: DataFrame, source: str) -> DataFrame:
        fetch_ids = fetch_keys.filter(F.col("source") == source).select("fetch_id")
        candidates = responses.filter(range_filters.get(source, F.lit(False)))
        return candidates.join(fetch_ids, "fetch_id", "left_semi")

    return {
        vendor: filter_responses(responses, vendor.source)
        for vendor, responses in extracts.items()
    }


def _require_vendor_columns(responses: DataFrame, vendor: Vendor) -> None:
    require_columns(responses, vendor.extract_schema, f"{vendor.source} extract")


def _validate_vendor_rows(responses: DataFrame, vendor: Vendor) -> DataFrame:
    _require_vendor_columns(responses, vendor)
    mapped = responses.select(
        *FETCH_ROW_SCHEMA,
        F.lit(vendor.source).alias("source"),
        "symbol",
        F.col(vendor.day_column).alias("date"),
        *OHLCV_COLUMNS,
    )
    original = F.struct(
        *(F.col(name).cast("string").alias(name) for name in VALIDATED_COLUMNS)
    )
    return apply_contract(mapped.withColumn("original", original))


def _validate_matching_rows(
    extracts: Extracts, predicate: Callable[[Vendor], Column]
) -> DataFrame:
    """Run ``validate_rows`` on the rows that match a predicate on the raw vendor columns."""
    for vendor, responses in extracts.items():
        _require_vendor_columns(responses, vendor)
    return validate_rows(
        {v: rows.filter(predicate(v)) for v, rows in extracts.items()}
    ).drop("original")


def _validate_candidate_rows(
    extracts: Extracts, start: date | None, end: date | None
) -> DataFrame:
    """Validate the rows whose raw date or fetch time falls within an inclusive date range.

    Other rows are not parsed but are still scanned: Spark cannot skip row groups using a
    ``timestamp_ntz`` predicate, or an OR that contains one.
    """
    return _validate_matching_rows(
        extracts, lambda vendor: _may_be_in_range(vendor, start, end)
    )


def _may_be_in_range(vendor: Vendor, start: date | None, end: date | None) -> Column:
    date_in_range = _is_in_range(vendor.day_column, "string", start, end)
    return date_in_range | _is_in_range("fetched_at", "timestamp_ntz", start, end)


def _is_in_range(
    column: str, kind: str, start: date | None, end: date | None
) -> Column:
    """Check whether a column, cast to the type ``kind``, falls within an inclusive date range."""
    value = F.col(column).cast(kind)
    on_or_after_start = (
        F.lit(True) if start is None else value >= F.lit(str(start)).cast(kind)
    )
    if end in (None, date.max):
        return on_or_after_start
    return on_or_after_start & (value < F.lit(str(end + timedelta(days=1))).cast(kind))


def _is_dated_in_range(start: date | None, end: date | None) -> Column:
    day = reporting_date()
    on_or_after_start = F.lit(True) if start is None else day >= start
    return on_or_after_start if end is None else on_or_after_start & (day <= end)
