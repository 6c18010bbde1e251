"""Tests that a merge publishes by moving staged files into the table, using synthetic rows."""

from datetime import date
from pathlib import Path

import pytest

from marketbars.storage.folders import Folder
from tests.builders import SimulatedCrash, collect_tuples
from tests.work import shuffle_totals

JANUARY = date(2024, 1, 1)
PARTITION_LAYOUTS = [
    ({}, None),
    ({"by_month": "date"}, None),
    (
        {"by_month": "date", "then_by": ["kind"]},
        [JANUARY.replace(month=m) for m in (1, 2, 3)],
    ),
]


def make_sequential_df(spark, start_id):
    return spark.range(start_id, start_id + 720, numPartitions=4).selectExpr(
        "id",
        "date'2024-01-01' + int(id % 90) AS date",
        "IF(id % 2 = 0, '', 'a b/50%') AS kind",
    )


@pytest.mark.parametrize(("layout", "periods"), PARTITION_LAYOUTS)
def test_merge_has_low_write_amplification(spark, warehouse, layout, periods):
    old_df = make_sequential_df(spark, 0)
    new_df = make_sequential_df(spark, 9000)
    table = warehouse.table("rows", dict(old_df.dtypes), balanced=False, **layout)
    table.overwrite(old_df)
    with shuffle_totals(spark) as metrics:
        table.merge(lambda _: new_df, periods)
    assert collect_tuples(table.read(), "*") == collect_tuples(new_df, "*")
    assert metrics["written"] <= 1.25 * new_df.count()


@pytest.mark.parametrize(("layout", "periods"), PARTITION_LAYOUTS)
def test_recover_completes_merge_interrupted_between_file_moves(
    spark, warehouse, layout, periods
):
    old_df = make_sequential_df(spark, 0)
    new_df = make_sequential_df(spark, 9000)
    table = warehouse.table("rows", dict(old_df.dtypes), balanced=False, **layout)
    table.overwrite(old_df)
    original_move_files = Folder.move_files

    def move_first_file_then_crash(folder, files, target):
        original_move_files(folder, files[:1], target)
        assert Path(target.path, files[0]).exists()
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move_files", move_first_file_then_crash)
        table.merge(lambda _: new_df, periods)
    table.recover()
    assert collect_tuples(table.read(), "*") == collect_tuples(new_df, "*")
