"""Tests on physical plans, to catch performance regressions that small inputs would hide."""

import re
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from marketbars.analytics.risk import max_drawdown
from marketbars.marts.catalog import publish_bucketed_bars
from marketbars.marts.facts import with_indicators
from marketbars.operators import joins
from marketbars.queries import discover_queries
from marketbars.runtime import get_shared_dir, make_unique_name
from marketbars.schemas import OHLCV_COLUMNS
from marketbars.sources.extracts import validate_rows_in_range
from marketbars.sources.inputs import Inputs
from marketbars.storage.warehouse import Warehouse
from marketbars.vendors import VN
from tests.comparison import assert_same_rows

QUERIES = discover_queries()


def get_query_plan(frame, capsys):
    frame.explain("formatted")
    return capsys.readouterr().out


def count_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "daily_returns",
        "moving_averages",
        "volatility",
        "volume_anomaly",
        "ma_crossovers",
        "anomaly_episodes",
        "stale_price_runs",
        "price_jump_suspects",
        "period_bars",
        "max_drawdown",
        "value_at_risk",
        "exponential_indicators",
        "clipped_volatility",
        "garch_volatility",
    ],
)
def test_series_query_shuffles_once_for_staging_and_once_by_symbol(
    spark, awkward_dir, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir), capsys)
    assert count_nodes(plan, "Scan") == 1
    assert count_nodes(plan, "Exchange") == 2
    assert count_nodes(plan, "ArrowEvalPython") <= 1
    assert "partial_min" in plan and "BatchEvalPython" not in plan


def test_bucketed_bars_avoid_shuffle(spark, awkward_dir, capsys):
    inputs = Inputs(spark, awkward_dir)
    warehouse = Warehouse.in_work_folder(spark, "bucketed", inputs.raw_table())
    bucketed_df = publish_bucketed_bars(
        warehouse, make_unique_name("bucketed"), buckets=4
    )
    for transform in (with_indicators, max_drawdown):
        assert (
            count_nodes(get_query_plan(transform(bucketed_df), capsys), "Exchange") == 0
        )
        assert_same_rows(transform(bucketed_df), transform(inputs.bars()))


def test_close_based_marts_prune_columns_and_push_down_filters(
    spark, awkward_dir, capsys
):
    plan = get_query_plan(QUERIES["volatility"](spark, awkward_dir), capsys)
    assert (
        "ReadSchema: struct<source:string,symbol:string,date:date,close:double>" in plan
    )
    assert "PushedFilters: [In(source" in plan


def test_date_and_symbol_filters_are_pushed_down(spark, awkward_dir, capsys):
    day = date(2024, 12, 2)
    plan = get_query_plan(
        validate_rows_in_range(Inputs(spark, awkward_dir).extracts(), day, day), capsys
    )
    for column in ("time", "date"):
        assert (
            f"GreaterThanOrEqual({column},2024-12-02), LessThan({column},2024-12-03)"
            in plan
        )
    series_df = QUERIES["symbol_series"](spark, awkward_dir, [" zqix0"])
    assert "EqualTo(symbol,ZQIX0)" in get_query_plan(series_df, capsys)


def test_single_day_filter_reads_one_row_group(spark, tmp_path):
    # Synthetic responses: one fetch and one row group per day, each starting with a null date.
    days_df = spark.range(90).selectExpr(
        "id", "date'2024-01-01' + int(id div 3) AS day"
    )
    responses_df = days_df.selectExpr(
        "id div 3 AS fetch_id",
        "int(id % 3 + 1) AS row_no",
        "CAST(day AS timestamp_ntz) AS fetched_at",
        "'A' AS symbol",
        "IF(id % 3 = 0, NULL, string(day)) AS time",
        *(f"'1' AS {name}" for name in OHLCV_COLUMNS),
    )
    pq.write_table(
        responses_df.toArrow(), tmp_path / "vn_extract.parquet", row_group_size=3
    )
    day = date(2024, 1, 15)
    validated_df = validate_rows_in_range(
        Inputs(spark, str(tmp_path)).extracts([VN]), day, day
    )
    assert [(row.fetch_id, row.row_no) for row in validated_df.collect()] == [
        (14, 2),
        (14, 3),
    ]
    scan = validated_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 3


def test_backfill_plan_scans_only_raw_and_watch_list(spark, awkward_dir, capsys):
    plan = get_query_plan(QUERIES["backfill_plan"](spark, awkward_dir), capsys)
    assert count_nodes(plan, "Scan parquet") == 2


def test_latest_snapshot_has_same_sort_count_as_single_mart(spark, awkward_dir, capsys):
    snapshot_sorts, mart_sorts = (
        count_nodes(get_query_plan(QUERIES[name](spark, awkward_dir), capsys), "Sort")
        for name in ("latest_snapshot", "volume_anomaly")
    )
    assert snapshot_sorts == mart_sorts


@pytest.mark.parametrize("name", ["top_movers", "contract_report"])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, capsys, name):
    assert "row_number(), 10, Partial" in get_query_plan(
        QUERIES[name](spark, awkward_dir), capsys
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__.startswith("marketbars.quality")
    ],
)
def test_quality_queries_avoid_calendar_cross_joins(spark, awkward_dir, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir), capsys)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.fixture
def tiny_limits(spark):
    """Disable automatic broadcast joins and lower the AQE skew thresholds to suit test data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "skew=true")]
)
def test_skewed_key_uses_broadcast_or_skew_join(
    spark, tiny_limits, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    skewed_df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "least(id, 99) AS key"
    )
    joined_df = skewed_df.join(
        joins.broadcast_if_small(skewed_df.groupBy("key").count()), "key"
    )
    assert len(joined_df.collect()) == 50_000
    assert join in get_query_plan(joined_df, capsys)


def test_salted_join_distributes_skewed_key_across_tasks(
    spark, tiny_limits, many_partitions
):
    # AQE cannot split a skewed partition that was written by a single map task.
    skewed_df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "id", "nullif(least(id, 9), 0) AS key"
    )
    lookup_df = spark.range(4, 24).selectExpr("id div 2 AS key", "id AS value")
    joined_df = joins.salted_join(skewed_df, lookup_df, "key", spread_by=["id"])
    result = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row[:-1] for row in result) == sorted(
        map(tuple, skewed_df.join(lookup_df, "key").collect())
    )
    assert max(Counter(row.task for row in result).values()) < len(result) / 2


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
