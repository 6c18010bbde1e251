"""Query entry points that run staging, the marts and their refreshes on a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.marts import catalog, lookback, refresh
from marketbars.marts.adjustments import adjust_bars
from marketbars.marts.facts import (
    MARTS,
    MOVING_AVERAGES,
    RETURNS,
    VOLATILITY,
    VOLUME_ANOMALY,
    Mart,
    join_marts,
)
from marketbars.marts.restatement import AdjustedMarts
from marketbars.marts.staging import stage_bars, stage_closes, stage_vendor
from marketbars.runtime import new_work_dir, make_unique_name
from marketbars.sources.inputs import Inputs
from marketbars.storage.raw import filter_loaded_before
from marketbars.storage.warehouse import Warehouse
from marketbars.vendors import INTL, VN

FIRST_BUILD_DAY = date(2024, 11, 9)


def stg_ohlcv_vn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return VN market bars, deduplicated by symbol and date."""
    return stage_vendor(Inputs(spark, data_dir).raw(), VN)


def stg_ohlcv_intl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return international market bars, deduplicated by symbol and date."""
    return stage_vendor(Inputs(spark, data_dir).raw(), INTL)


def union_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars of all markets, with one row per market, symbol and date."""
    return Inputs(spark, data_dir).bars()


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return relative to the previous close, as a fraction."""
    return RETURNS.build(Inputs(spark, data_dir).closes())


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20- and 50-bar moving averages of the close, starting at each series' 51st bar."""
    return MOVING_AVERAGES.build(Inputs(spark, data_dir).closes())


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the last 20 returns, both daily and annualized."""
    return VOLATILITY.build(daily_returns(spark, data_dir))


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars whose volume is more than twice the average of the previous 20 bars."""
    return VOLUME_ANOMALY.build(Inputs(spark, data_dir).bars())


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Rebuild and publish all layers, then return the bars joined to the published marts.

    If ``namespace`` is omitted, a unique one is generated. Pass a ``root`` directory to keep the marts.
    """
    namespace = namespace or make_unique_name("bars")
    warehouse = Warehouse.of_namespace(
        spark, namespace, root, Inputs(spark, data_dir).raw_table()
    )
    catalog.claim_namespace(warehouse, namespace)
    refresh.full_refresh(warehouse)
    catalog.publish(warehouse, namespace)
    marts = {mart: spark.table(f"{namespace}.{mart.relation}") for mart in MARTS}
    return join_marts(
        stage_bars(spark.table(f"{namespace}.{catalog.RAW_RELATION}")), marts
    )


def incremental_daily_returns(
    spark: SparkSession, data_dir: str, built_on: date = FIRST_BUILD_DAY
) -> DataFrame:
    """Build the returns mart from data loaded before ``built_on``, then run one lookback refresh."""
    return _build_then_refresh(Inputs(spark, data_dir), [RETURNS], built_on)[RETURNS]


def incremental_moving_averages(
    spark: SparkSession, data_dir: str, built_on: date = FIRST_BUILD_DAY
) -> DataFrame:
    """Return the moving averages mart after one lookback refresh, including any gaps it leaves."""
    stored_marts = _build_then_refresh(
        Inputs(spark, data_dir), [MOVING_AVERAGES], built_on
    )
    return stored_marts[MOVING_AVERAGES]


def incremental_volatility(
    spark: SparkSession, data_dir: str, built_on: date = FIRST_BUILD_DAY
) -> DataFrame:
    """Return the volatility mart after one lookback refresh from the refreshed returns mart."""
    return _build_then_refresh(
        Inputs(spark, data_dir), [RETURNS, VOLATILITY], built_on
    )[VOLATILITY]


def incremental_volume_anomaly(
    spark: SparkSession, data_dir: str, built_on: date = FIRST_BUILD_DAY
) -> DataFrame:
    """Return the volume anomaly mart after one lookback refresh."""
    return _build_then_refresh(Inputs(spark, data_dir), [VOLUME_ANOMALY], built_on)[
        VOLUME_ANOMALY
    ]


def lookback_drift_audit(
    spark: SparkSession, data_dir: str, built_on: date = FIRST_BUILD_DAY
) -> DataFrame:
    """Report symbols with missing or stale mart rows after a lookback refresh."""
    inputs = Inputs(spark, data_dir)
    stored_marts = _build_then_refresh(inputs, MARTS, built_on)
    return lookback.audit_drift(inputs.bars(), stored_marts)


def adjust_for_corporate_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back-adjust bars for declared splits and dividends, then write and return them."""
    inputs = Inputs(spark, data_dir)
    adjustment = adjust_bars(inputs.bars(), inputs.corporate_actions())
    return adjustment.store(output_dir or new_work_dir(spark, "adjusted"))


def restate_adjusted_marts(
    spark: SparkSession, data_dir: str, built_on: date = FIRST_BUILD_DAY
) -> DataFrame:
    """Build the adjusted-price marts as of ``built_on``, then update them with the latest data."""
    inputs = Inputs(spark, data_dir)
    raw = inputs.raw()
    actions = inputs.corporate_actions()
    marts = AdjustedMarts(spark, new_work_dir(spark, "warehouse"))
    announced_before_build = F.col("announced_at") < F.lit(built_on).cast(
        "timestamp_ntz"
    )
    marts.update(
        filter_loaded_before(raw, built_on), actions.filter(announced_before_build)
    )
    marts.update(raw, actions)
    return marts.read()


def _build_then_refresh(
    inputs: Inputs, marts: Sequence[Mart], built_on: date
) -> dict[Mart, DataFrame]:
    warehouse = Warehouse.in_work_folder(inputs.spark, "lookback")
    stage = stage_bars if VOLUME_ANOMALY in marts else stage_closes
    for raw in (filter_loaded_before(inputs.raw(), built_on), inputs.raw()):
        lookback.refresh_with_lookback(
            warehouse, stage(raw).drop("open", "high", "low"), marts
        )
    return {mart: refresh.get_mart_table(warehouse, mart).read() for mart in marts}
