"""Tests that only fetches matching a request are validated, using synthetic responses."""

from marketbars.sources import extracts
from marketbars.vendors import INTL, VN
from tests.builders import make_extracts, response, collect_tuples, make_weekdays


def test_interleaved_fetches_for_other_days_are_not_validated(spark, monkeypatch):
    day, *other_days = make_weekdays(20)
    rows = [
        response(VN, 2 + i, "A", other_day) for i, other_day in enumerate(other_days)
    ]
    rows += [response(VN, 1, "A", day), response(VN, 99, "B", day)]
    rows += [response(VN, 99, "B", other_days[0], row_no=2, close="?")]
    responses = make_extracts(
        spark, {VN: rows, INTL: [response(INTL, 1, "C", other_days[0])]}
    )
    validated_fetches = set()
    original_apply_contract = extracts.apply_contract

    def spy_apply_contract(mapped_df):
        validated_fetches.update(collect_tuples(mapped_df, *extracts.FETCH_KEY))
        return original_apply_contract(mapped_df)

    monkeypatch.setattr(extracts, "apply_contract", spy_apply_contract)
    result = extracts.extract(responses, start=day, end=day)
    assert collect_tuples(result.records, "fetch_id", "symbol") == [(1, "A")]
    assert collect_tuples(result.rejected, "fetch_id", "row_no") == [(99, 2)]
    assert validated_fetches == {(VN.source, 1), (VN.source, 99)}
