"""Tests for matching landed objects to their loads, using synthetic data."""

from datetime import datetime, time

from marketbars.runtime import create_literal_df
from marketbars.schemas import LANDED_SCHEMA, PATH_KEY, RAW_SCHEMA
from marketbars.streaming.load_waits import LoadWaits
from marketbars.vendors import VN
from tests.builders import bar, collect_tuples, make_weekdays
from tests.work import shuffle_totals


def test_loads_for_dates_without_landed_objects_are_only_logged(spark, warehouse):
    days = make_weekdays(20)
    loads = [bar(f"S{i}", day, 1) for i in range(50) for day in days]
    path_key = dict(zip(PATH_KEY, (VN.source, "S1", days[-1])))
    landed = [path_key | {"written_at": datetime.combine(days[-1], time(16))}]
    job = LoadWaits(
        warehouse,
        create_literal_df(spark, landed, LANDED_SCHEMA),
        create_literal_df(spark, loads, RAW_SCHEMA),
    )
    with shuffle_totals(spark) as metrics:
        job.process(job.stream, 0)
    assert collect_tuples(job.result(), "path_symbol", "wait_seconds") == [("S1", 3600)]
    assert metrics["rows"] < 2 * len(loads)
