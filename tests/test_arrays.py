"""Tests for kernels applied to array columns."""

import weakref

from marketbars.operators.arrays import map_arrays


def test_map_arrays_bounds_results_held_in_worker_memory(spark):
    result_refs = []

    def double(values):
        doubled = 2 * values
        result_refs.append(weakref.ref(doubled))
        return doubled, sum(ref() is not None for ref in result_refs)

    df = spark.range(0, 1000, numPartitions=1).selectExpr(
        "id", "array(double(id)) AS values"
    )
    result_col = map_arrays(
        double, ["values"], {"doubled": "array<double>", "held": "int"}
    )
    rows = df.withColumn("result", result_col).select("id", "result.*").collect()
    assert [(row.id, row.doubled) for row in rows] == [
        (n, [2 * n]) for n in range(1000)
    ]
    assert max(row.held for row in rows) < 200
