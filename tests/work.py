"""Measure the shuffle volume of a block of code using the session's stage metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from marketbars.runtime import make_unique_name


@contextmanager
def shuffle_totals(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with metrics for the jobs run in the block.

    ``rows`` and ``bytes`` are shuffle write totals; ``read`` and ``written`` count the rows
    read from and written to files. Automatic broadcast joins are disabled inside the block,
    so joins are planned as they would be for large tables.
    """
    sc = spark.sparkContext
    job_group = make_unique_name("counted")
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield totals
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        metrics = status_store.lastStageAttempt(stage_id)
        totals.update(
            rows=metrics.shuffleWriteRecords(), bytes=metrics.shuffleWriteBytes()
        )
        totals.update(read=metrics.inputRecords(), written=metrics.outputRecords())
