"""Point-in-time volume alerts, evaluated when a bar is first loaded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.dates import from_micros, to_micros
from marketbars.marts.context import SeriesIndex
from marketbars.marts.facts import SHORT_WINDOW_BARS, is_anomalous_volume
from marketbars.marts.staging import (
    preferred_row_agg,
    dedup_sort_key,
    map_source_to_market,
)
from marketbars.operators.joins import broadcast_if_small, allow_skew_split
from marketbars.runtime import cached, materialize
from marketbars.schemas import BAR_KEY, LISTING_KEY, RAW_KEY, symbol_first
from marketbars.storage.warehouse import Warehouse
from marketbars.streaming.job import StreamJob
from marketbars.streaming.marts import get_bar_table
from marketbars.vendors import SOURCES

ALERT_SCHEMA = {
    "market": "string",
    "symbol": "string",
    "date": "date",
    "alerted_at": "timestamp_ntz",
    "volume": "bigint",
    "avg_volume_20d_prior": "double",
}

_BAR_KEY = symbol_first(BAR_KEY)
_LISTING_KEY = symbol_first(LISTING_KEY)
_NEARBY_VERSIONS = SHORT_WINDOW_BARS + 5

# Sentinel timestamps, in microseconds, for "before this micro-batch" and "open-ended".
_MIN_MICROS = -(2**63)
_MAX_MICROS = 2**63 - 1


class VolumeAlerts(StreamJob):
    """Evaluates each bar once, on first load, against the 20 prior bars known at that time.

    Later rows never change a past result but do affect subsequent evaluations. Each load in a
    micro-batch is evaluated as of its own timestamp, so results do not depend on batch boundaries.
    The stream must be ordered by ``loaded_at``, with equal timestamps in the same micro-batch.
    """

    name = "volume_alerts"

    def __init__(self, warehouse: Warehouse, raw_stream: DataFrame):
        super().__init__(warehouse, raw_stream.filter(F.col("source").isin(SOURCES)))
        self.judged_bars = get_bar_table(warehouse, "judged_bars")
        self.index = SeriesIndex(
            self.judged_bars,
            warehouse.root,
            "judged_series",
            _LISTING_KEY,
            ["volume"],
            SHORT_WINDOW_BARS,
        )
        self.alerts = self.batch_log("volume_alerts", ALERT_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the micro-batch's alerts, then update the stored bars and the series index.

        Alerts are written first and only once, because a retried batch may find its own bars
        already stored.
        """
        with cached(batch_df) as loads_df:
            self.judged_bars.recover()
            bars_df = self._summarize(loads_df)
            if not self.alerts.has_whole_partition(batch_id):
                self._raise_alerts(
                    map_source_to_market(loads_df),
                    map_source_to_market(bars_df),
                    batch_id,
                )
            changed_df = bars_df.filter("stored IS NULL OR best < stored").select(
                *RAW_KEY, "best.*"
            )
            self.judged_bars.upsert(changed_df, RAW_KEY)
            if lookup := self.index.look_up(
                _compute_changed_ranges(map_source_to_market(bars_df))
            ):
                self.index.learn(lookup)

    def result(self) -> DataFrame:
        return self.alerts.read().select(*ALERT_SCHEMA)

    def _summarize(self, loads_df: DataFrame) -> DataFrame:
        """Return one row per bar with its ``earliest``, ``best`` and ``stored`` versions."""
        key_columns = symbol_first(RAW_KEY)
        incoming_df = loads_df.groupBy(key_columns).agg(
            F.min(F.struct(*_version_columns())).alias("earliest"),
            preferred_row_agg().alias("best"),
        )
        evaluated_df = self.judged_bars.read(self.judged_bars.periods_of(loads_df))
        stored_df = evaluated_df.select(*key_columns, dedup_sort_key().alias("stored"))
        return materialize(incoming_df.join(stored_df, key_columns, "left"))

    def _raise_alerts(
        self, loads_df: DataFrame, bars_df: DataFrame, batch_id: int
    ) -> None:
        new_bars_df = bars_df.filter("stored IS NULL").select(
            *_BAR_KEY, "earliest.since", "earliest.bar.volume"
        )
        if lookup := self.index.look_up(_compute_changed_ranges(new_bars_df)):
            lookback_df = lookup.around(before=SHORT_WINDOW_BARS, after=0)
            history_df = lookback_df.select(*_BAR_KEY, F.lit(_MIN_MICROS), "volume")
            versions_df = _build_volume_versions(
                history_df, new_bars_df, _find_corrections(loads_df, bars_df)
            )
            self.alerts.overwrite_partition(batch_id, _detect_alerts(versions_df))


def _version_columns() -> list[Column]:
    return [to_micros(F.col("loaded_at")).alias("since"), dedup_sort_key().alias("bar")]


def _find_corrections(loads_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Return the loads that rank ahead of their bar's initial version in deduplication order."""
    first_bar = F.coalesce("stored", "earliest.bar")
    corrected_df = bars_df.filter(F.col("best") < first_bar).select(
        *_BAR_KEY, first_bar.alias("first_bar")
    )
    versions_df = loads_df.select(*_BAR_KEY, *_version_columns())
    return versions_df.join(broadcast_if_small(corrected_df), _BAR_KEY).filter(
        "bar < first_bar"
    )


def _compute_changed_ranges(df: DataFrame) -> DataFrame:
    return df.groupBy(_LISTING_KEY).agg(
        F.min("date").alias("first_changed"), F.max("date").alias("last_changed")
    )


def _build_volume_versions(
    history_df: DataFrame, new_bars_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Build each bar's volume history, with validity intervals from ``since`` to ``until``.

    A correction has no effect until the listing's next new bar arrives, so it is aligned to that
    time. This caps a bar's versions at the listing's number of days, however often it is reloaded.
    """
    initial_versions_df = new_bars_df.union(history_df)
    arrival_times_df = new_bars_df.groupBy(*LISTING_KEY).agg(
        F.collect_set("since").alias("times")
    )
    next_arrival = F.array_min(F.filter("times", lambda time: time >= F.col("since")))
    aligned_corrections_df = (
        corrections_df.join(allow_skew_split(arrival_times_df), LISTING_KEY)
        .groupBy(*BAR_KEY, F.coalesce(next_arrival, F.lit(_MAX_MICROS)).alias("since"))
        .agg(F.min("bar").alias("bar"), F.lit(False).alias("is_arrival"))
    )
    version_window = Window.partitionBy(_BAR_KEY).orderBy("since")
    return (
        initial_versions_df.withColumn("is_arrival", F.col("since") > _MIN_MICROS)
        .unionByName(aligned_corrections_df, allowMissingColumns=True)
        .repartition(*LISTING_KEY)
        .select(
            *BAR_KEY,
            "since",
            F.lead("since", 1, _MAX_MICROS).over(version_window).alias("until"),
            F.coalesce(F.min("bar").over(version_window)["volume"], "volume").alias(
                "volume"
            ),
            "is_arrival",
        )
    )


def _detect_alerts(versions_df: DataFrame) -> DataFrame:
    """Return the new bars whose volume is anomalous as of their arrival time.

    Each listing's versions are collected into one array, sorted by date descending. The prior bars
    almost always follow a new bar closely, so the full array is scanned only as a fallback.
    """

    def get_prior_volumes(bar: Column, candidates: Column) -> Column:
        as_of_versions = F.filter(
            candidates,
            lambda v: (v.date < bar.date)
            & (v.since <= bar.since)
            & (bar.since < v.until),
        )
        return F.slice(as_of_versions, 1, SHORT_WINDOW_BARS)["volume"]

    def scan_nearby_versions(bar: Column, index: Column) -> Column:
        nearby_versions = F.slice("versions", index + 2, _NEARBY_VERSIONS)
        return bar.withField(
            "prior", F.when(bar.is_arrival, get_prior_volumes(bar, nearby_versions))
        )

    def fall_back_to_full_scan(bar: Column) -> Column:
        rescanned_bar = bar.withField(
            "prior", get_prior_volumes(bar, F.col("versions"))
        )
        return F.when(
            F.array_size(bar.prior) < SHORT_WINDOW_BARS, rescanned_bar
        ).otherwise(bar)

    version = F.struct("date", "since", "until", "volume", "is_arrival")
    bars_with_prior = F.transform(
        F.transform("versions", scan_nearby_versions), fall_back_to_full_scan
    )
    total_volume = F.aggregate("prior", F.lit(0.0), lambda acc, volume: acc + volume)
    return (
        versions_df.groupBy(symbol_first(LISTING_KEY))
        .agg(F.sort_array(F.collect_list(version), asc=False).alias("versions"))
        .select(*LISTING_KEY, F.inline(bars_with_prior))
        .filter(F.size("prior") == SHORT_WINDOW_BARS)
        .withColumns(
            {
                "alerted_at": from_micros(F.col("since")),
                "avg_volume_20d_prior": total_volume / SHORT_WINDOW_BARS,
            }
        )
        .filter(is_anomalous_volume(F.col("volume"), F.col("avg_volume_20d_prior")))
    )
