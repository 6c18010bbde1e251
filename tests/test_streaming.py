"""Tests that streaming results are unaffected by crashes and out-of-order input."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from marketbars.equivalent_sql import expand_placeholders, load_statement
from marketbars.functions.dates import from_micros
from marketbars.marts.refresh import join_bars_with_marts
from marketbars.schemas import LANDED_SCHEMA, RAW_SCHEMA
from marketbars.sources.inputs import Inputs
from marketbars.storage import table
from marketbars.streaming import queries
from marketbars.streaming.bursts import FetchBursts
from marketbars.streaming.ingest import FetchIngest
from marketbars.streaming.job import StreamJob
from marketbars.streaming.load_waits import LoadWaits
from marketbars.streaming.monitors import FeedHealth, GateReadiness, SymbolFreshness
from marketbars.streaming.replay import Replay
from tests.builders import crashing
from tests.comparison import assert_same_rows, run_sql

pytestmark = pytest.mark.slow


class RandomSplitDeliveries(Replay):
    """Replay that splits each input table pseudo-randomly across two deliveries."""

    def __init__(self, spark, data_dir):
        super().__init__(spark, deliveries=2)
        self.inputs = Inputs(spark, data_dir)

    def scatter(self, df, schema, *hash_columns):
        arrival_time = from_micros(F.hash(*(hash_columns or schema)))
        return self.stream(df.withColumn("arrival", arrival_time), schema, "arrival")

    def raw(self):
        return self.scatter(self.inputs.raw(), RAW_SCHEMA)

    def landed(self):
        return self.scatter(self.inputs.landed(), LANDED_SCHEMA)

    def extracts(self):
        tables = self.inputs.extracts()
        return {
            vendor: self.scatter(df, vendor.extract_schema, "fetch_id")
            for vendor, df in tables.items()
        }

    def check(self, job, name):
        assert_same_rows(
            self.run(job), run_sql(self.inputs.folder, load_statement(name))
        )


@pytest.fixture
def shuffled(spark, awkward_dir):
    return RandomSplitDeliveries(spark, awkward_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_marts,
        queries.stream_volume_alerts,
        queries.stream_feed_health,
        queries.stream_fetch_bursts,
    ],
)
def test_crash_in_every_batch_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, monkeypatch, query
):
    catch_up = StreamJob.catch_up

    def crash_then_resume(job):
        """Crash between a batch's first two writes and again after its last write, then resume."""
        write_counter, process = count(), job.process
        with crashing(table, "_save", when=lambda *_: next(write_counter) > 0):
            catch_up(job)
        with crashing(
            job, "process", when=lambda *batch_args: process(*batch_args) is None
        ):
            catch_up(job)
        catch_up(job)

    monkeypatch.setattr(StreamJob, "catch_up", crash_then_resume)
    result_df = query(spark, awkward_dir, deliveries=2)
    assert_same_rows(result_df, run_sql(awkward_dir, load_statement(query.__name__)))


def test_marts_match_full_refresh_after_out_of_order_ingest(
    shuffled, warehouse, awkward_dir
):
    inputs = shuffled.inputs
    job = FetchIngest(
        warehouse, shuffled.extracts(), inputs.watched(), inputs.holidays()
    )
    shuffled.check(job, "ingest_new_fetches")
    rebuild_sql = """WITH loaded AS MATERIALIZED {{ingest_new_fetches}}
                 FROM (WITH raw_ohlcv AS (FROM loaded) FROM {{full_refresh}})"""
    assert_same_rows(
        join_bars_with_marts(warehouse),
        run_sql(awkward_dir, expand_placeholders(rebuild_sql)),
    )
    assert job.rejected.read().count() == len(
        run_sql(awkward_dir, load_statement("check_contract"))
    )


def test_freshness_handles_out_of_order_input(shuffled, warehouse):
    shuffled.check(
        SymbolFreshness(warehouse, shuffled.raw()), "stream_symbol_freshness"
    )


def test_readiness_handles_out_of_order_input(shuffled, warehouse):
    job = GateReadiness(warehouse, shuffled.landed(), shuffled.inputs.watched())
    shuffled.check(job, "stream_gate_readiness")


def test_feed_health_counts_rows_arriving_months_late(shuffled, warehouse):
    shuffled.check(FeedHealth(warehouse, shuffled.extracts()), "stream_feed_health")


def test_late_fetches_are_merged_into_bursts(shuffled, warehouse):
    shuffled.check(FetchBursts(warehouse, shuffled.extracts()), "stream_fetch_bursts")


def test_load_can_arrive_before_its_landed_object(shuffled, warehouse):
    job = LoadWaits(warehouse, shuffled.landed(), shuffled.raw())
    shuffled.check(job, "stream_landing_to_load")
