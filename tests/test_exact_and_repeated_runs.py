"""Exact inventory sums, repeated runs, periods with the same end and line breaks in exports. All rows are made up."""

import pytest

from deskrecon.operators import breaks, inventory
from deskrecon.plans import jobs
from deskrecon.sources import files

RFQS = "base_asset string, side string, quantity double, quote_quantity double"


def test_amounts_that_cancel_are_flat(spark):
    rows = [("X", "BUY", 0.1, 0.1), ("X", "BUY", 0.2, 0.2), ("X", "SELL", 0.3, 0.3)]
    assert [tuple(r) for r in inventory.open_inventory(spark.createDataFrame(rows, RFQS)).collect()] == [("X", 0.0, 0.0)]


def test_rerun_without_rows_clears_its_run_only(spark, tmp_path):
    rows = spark.createDataFrame([("X", "BUY", 1.0, 1.0)], RFQS)
    for run, df in (("1", rows), ("2", rows), ("1", rows.limit(0))):
        files.append_run(df, str(tmp_path / "runs"), run)
    assert files.read_table_at(spark, str(tmp_path / "runs"), "side string").count() == 1


def test_line_breaks_survive_csv(spark, tmp_path):
    rows = [(1, "a\nb~n~~\r"), (2, ""), (3, None), (4, "~\n")]
    files.write_csv(spark.createDataFrame(rows, "n int, x string"), str(tmp_path / "csv"))
    assert sorted(map(tuple, files.read_csv(spark, str(tmp_path / "csv"), "n int, x string").collect())) == rows


def test_run_into_a_named_folder_needs_its_time(spark, tmp_path):
    for job in (jobs.inventory_monitor, jobs.inventory_append, jobs.alerts_sink):
        with pytest.raises(ValueError, match="as_of"):
            job(spark, str(tmp_path), out=str(tmp_path / "out"))


def test_periods_with_the_same_end_stay_apart(spark):
    moves = spark.createDataFrame(
        [(3, 1, "X", 9.0, 0.0, True), (3, 2, "X", 5.0, 0.0, True), (3, 2, "Y", 7.0, 0.0, True), (4, 3, "X", 8.0, 0.0, True)],
        "epoch_t bigint, epoch_t_1 bigint, asset string, breaks_nominal double, position_t double, is_break boolean",
    )
    ranks = sorted((r.epoch_t, r.rank, r.asset, r.breaks_nominal) for r in breaks.ranked_breaks(moves).collect())
    assert ranks == [(3, 1, "X", 9.0), (3, 1, "Y", 7.0), (3, 2, "X", 5.0), (4, 1, "X", 8.0)]
    streaks = breaks.break_streaks(breaks.break_watchlist(moves), moves.select("epoch_t", "epoch_t_1").distinct())
    assert sorted(map(tuple, streaks.collect())) == [(3, "X", 1, 3), (3, "Y", 1, 3), (4, "X", 2, 3)]
