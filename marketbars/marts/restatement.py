"""The four marts on adjusted prices, restated when a symbol's adjustment factors change.

The adjusted bars serve as the raw table of a separate warehouse, so the standard exact refresh
maintains its marts. This module adds change detection for the adjusted bars.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.marts.adjustments import (
    REASON_NOT_YET_EFFECTIVE,
    adjust_bars,
    normalize_corporate_actions,
)
from marketbars.marts.facts import ANOMALY_FACTOR, MARTS, VOLUME_ANOMALY
from marketbars.marts.refresh import join_bars_with_marts, refresh_changes
from marketbars.marts.staging import stage_bars
from marketbars.operators.joins import broadcast_if_small
from marketbars.runtime import materialize
from marketbars.schemas import BAR_SCHEMA, RAW_KEY, OHLCV_COLUMNS
from marketbars.storage.raw import compute_changed_ranges, make_range_joiner
from marketbars.storage.table import Table
from marketbars.storage.warehouse import Warehouse
from marketbars.vendors import source_of_market

# Adjusted volumes carry rounding error, so an anomaly must exceed its threshold by this fraction.
_ROUNDING_TOLERANCE = 1e-12

_PROGRESS_SCHEMA = {"loaded_at": "timestamp_ntz", "announced_at": "timestamp_ntz"}
_VERDICT_SCHEMA = {
    "action_id": "bigint",
    "symbol": "string",
    "ex_date": "date",
    "reason": "string",
}
_RESTATED_SCHEMA = {
    "symbol": "string",
    "restated_from": "date",
    "as_of": "timestamp_ntz",
}


def _add_anomaly_flags_with_tolerance(bars: DataFrame) -> DataFrame:
    excess = F.col("volume") - ANOMALY_FACTOR * F.col("avg_volume_20d_prior")
    with_measures = VOLUME_ANOMALY.add_measures(bars)
    return with_measures.withColumn(
        "is_volume_anomaly", excess > _ROUNDING_TOLERANCE * F.abs("volume")
    )


_ADJUSTED_VOLUME_MART = replace(
    VOLUME_ANOMALY,
    schema={**VOLUME_ANOMALY.schema, "volume": "double"},
    add_measures=_add_anomaly_flags_with_tolerance,
)
ADJUSTED_MARTS = tuple(
    _ADJUSTED_VOLUME_MART if mart is VOLUME_ANOMALY else mart for mart in MARTS
)


class AdjustedMarts:
    """The adjusted marts, stored in the ``adjusted`` directory under a warehouse root.

    ``restated_symbols`` records the symbols whose stored history was changed by each update.
    """

    def __init__(self, spark: SparkSession, root: str):
        adjusted_dir = f"{root.rstrip('/')}/adjusted"
        self.bars = Table(
            spark,
            adjusted_dir,
            "bars",
            {**BAR_SCHEMA, "volume": "double"},
            by_month="date",
            sorted_by=["symbol", "date"],
            balanced=False,
            unique_by=RAW_KEY,
        )
        self.warehouse = Warehouse(spark, adjusted_dir, raw=self.bars)
        self.verdicts = self.warehouse.table("notice_verdicts", _VERDICT_SCHEMA)
        self.restated_symbols = self.warehouse.table(
            "restated_symbols", _RESTATED_SCHEMA
        )
        self.progress = self.warehouse.table("progress", _PROGRESS_SCHEMA)

    def update(self, raw: DataFrame, actions: DataFrame) -> None:
        """Process the rows loaded and the corporate actions announced since the last update.

        Both inputs must be append-only, in order of those timestamps. The first update is a full
        build. Watermarks are saved last, so an interrupted update can be rerun.
        """
        notices = normalize_corporate_actions(actions)
        watermarks = self.progress.read().first() or dict.fromkeys(_PROGRESS_SCHEMA)
        new_rows = raw.filter(_is_at_or_after("loaded_at", watermarks["loaded_at"]))
        new_notices = notices.filter(
            _is_at_or_after("announced_at", watermarks["announced_at"])
        )
        new_watermarks = {
            name: rows.agg(F.max(name)).first()[0]
            for name, rows in zip(_PROGRESS_SCHEMA, (new_rows, new_notices))
        }

        scope = broadcast_if_small(materialize(self._scope(new_rows, new_notices)))
        bars = stage_bars(_filter_to_scope(raw, scope))
        adjustment = adjust_bars(bars, notices.join(scope, "symbol").filter("reopened"))
        as_of = max(filter(None, new_watermarks.values()), default=None)
        self._store_changes(adjustment.bars, scope, as_of)
        refresh_changes(self.warehouse, ADJUSTED_MARTS)
        self.verdicts.upsert(adjustment.verdicts, ["symbol"])
        self.progress.overwrite_with([new_watermarks])

    def read(self) -> DataFrame:
        """Return all adjusted bars joined with their stored mart values."""
        return join_bars_with_marts(self.warehouse, marts=ADJUSTED_MARTS)

    def _scope(self, new_rows: DataFrame, new_notices: DataFrame) -> DataFrame:
        """Return the symbols to recompute: from ``first_changed`` on, or in full if ``reopened``.

        Factors can change through a new notice, a bar that makes a notice effective, or a bar
        before an ex-date, which may set its reference price. Any other new bar comes after all
        applied notices.
        """
        changed_ranges = compute_changed_ranges(new_rows)
        self.verdicts.recover()
        is_affected = F.when(
            F.col("reason") == REASON_NOT_YET_EFFECTIVE,
            F.col("ex_date") <= F.col("last_changed"),
        ).otherwise(F.col("ex_date") > F.col("first_changed"))
        affected = (
            self.verdicts.read().join(changed_ranges, "symbol").filter(is_affected)
        )
        reopened = (
            affected.select("symbol").union(new_notices.select("symbol")).distinct()
        )
        flagged = reopened.withColumn("reopened", F.lit(True))
        return changed_ranges.drop("last_changed").join(flagged, "symbol", "full")

    def _store_changes(
        self, adjusted: DataFrame, scope: DataFrame, as_of: datetime | None
    ) -> None:
        """Record, then overwrite, each symbol's date range that differs from the stored bars."""
        incoming = adjusted.withColumns(
            {"source": source_of_market(), "close": F.col("adj_close")}
        )
        self.bars.recover()
        stored = _filter_to_scope(self.bars.read(self.bars.periods_of(incoming)), scope)
        compared = materialize(
            incoming.select(*BAR_SCHEMA)
            .join(
                stored.select(*RAW_KEY, F.struct(OHLCV_COLUMNS).alias("old")),
                RAW_KEY,
                "left",
            )
            .select(
                *BAR_SCHEMA,
                F.isnotnull("old").alias("was_stored"),
                (~F.col("old").eqNullSafe(F.struct(OHLCV_COLUMNS))).alias("differs"),
            )
        )
        restated = (
            compared.groupBy("symbol")
            .agg(
                F.min(F.when(F.col("differs"), F.col("date"))).alias("restated_from"),
                F.max(F.when(F.col("was_stored"), F.col("date"))).alias("last_stored"),
            )
            .filter("restated_from <= last_stored")
            .withColumn("as_of", _timestamp_literal(as_of))
        )
        reported = self.restated_symbols.read()
        self.restated_symbols.append(
            restated.join(reported, ["symbol", "as_of"], "left_anti")
        )
        changed_ranges = materialize(compute_changed_ranges(compared.filter("differs")))
        self.warehouse.pending_changes.append(changed_ranges)
        join_ranges = make_range_joiner(changed_ranges)
        changed = join_ranges(compared, "left_semi")
        self.bars.replace_matching(join_ranges, changed, self.bars.periods_of(changed))


def _filter_to_scope(rows: DataFrame, scope: DataFrame) -> DataFrame:
    return rows.join(scope, "symbol").filter("reopened OR date >= first_changed")


def _is_at_or_after(column: str, moment: datetime | None) -> Column:
    return (
        F.lit(True) if moment is None else F.col(column) >= _timestamp_literal(moment)
    )


def _timestamp_literal(moment: datetime | None) -> Column:
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")
