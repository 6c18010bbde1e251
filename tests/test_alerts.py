"""Tests for volume alerts on synthetic loads, including shuffle cost per micro-batch."""

from marketbars.runtime import create_literal_df
from marketbars.schemas import RAW_SCHEMA
from marketbars.streaming.alerts import VolumeAlerts
from tests.builders import bar, collect_tuples, make_weekdays
from tests.work import shuffle_totals


def test_correction_applies_to_later_bars_with_bounded_shuffle(spark, warehouse):
    days = make_weekdays(40)
    rows = [bar(f"S{n}", day, 5, 1000) for n in range(50) for day in days[:-1]]
    rows += [bar(f"S{n}", days[-1], 5, 1950) for n in range(50)]
    rows.append(
        bar("S7", days[30], 4, 0) | {"loaded_at": bar("S7", days[35], 5)["loaded_at"]}
    )
    batch_df = create_literal_df(spark, rows, RAW_SCHEMA)
    job = VolumeAlerts(warehouse, batch_df)
    with shuffle_totals(spark) as shuffle_metrics:
        job.process(batch_df, 0)
    assert collect_tuples(job.result(), "symbol", "date", "avg_volume_20d_prior") == [
        ("S7", days[-1], 950)
    ]
    assert shuffle_metrics["rows"] < 9 * len(rows)
