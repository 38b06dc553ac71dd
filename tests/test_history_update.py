"""A history kept up to date in small steps. Small rows are made up."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from deskrecon.plans import jobs, kept_history
from deskrecon.sources.tables import Tables
from tests import oracle


def _rows(df):
    return sorted((r.asset or "", r.snapshot_date, repr(r.diff_native)) for r in df.collect())


def _held(epoch, day, asset, quantity):
    return dict(recon_id=epoch, epoch=epoch, ts=datetime(2024, 1, day, 12), account="SI", asset=asset, price=1.0,
                current_quantity=quantity, desired_quantity=0.0, global_desired_quantity=0.0)


def _corrected(number, epoch, asset, quantity):
    return dict(correction_id=number, epoch=epoch, asset=asset, difference_native=quantity, created_at=datetime(2024, 2, 1))


def test_new_snapshots_and_late_corrections_are_applied(spark, tables_at, tmp_path):
    out = str(tmp_path / "out")
    snapshots = [_held(1, 1, "BTC", 5.0), _held(2, 2, "BTC", 6.0)]
    jobs.history_update(spark, tables_at({
        "recon_positions": snapshots, "diff_history": [dict(asset="ETH", snapshot_date=date(2023, 12, 31), diff_native=1.0)],
    }), out)
    later = tables_at({
        "recon_positions": [*snapshots, _held(3, 2, "BTC", 7.0), _held(4, 3, "SOL", 2.0)],
        # Snapshot 3 is the later one of its day, so the correction of snapshot 2 does not show.
        "recon_corrections": [_corrected(1, 1, "BTC", 50.0), _corrected(2, 2, "BTC", 60.0)],
    })
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3)]
    values = {"BTC": [None, 50.0, 7.0, None], "ETH": [1.0, None, None, None], "SOL": [None, None, None, 2.0]}
    expected = [(asset, day, repr(value)) for asset, row in values.items() for day, value in zip(days, row)]
    assert _rows(jobs.history_update(spark, later, out)) == expected
    files = sorted((tmp_path / "out").rglob("*.parquet"))
    assert _rows(jobs.history_update(spark, later, out)) == expected
    assert sorted((tmp_path / "out").rglob("*.parquet")) == files


def test_only_dates_of_new_snapshots_are_written(spark, tables_at, tmp_path):
    out = tmp_path / "out"
    snapshots = [_held(1, 1, "BTC", 5.0), _held(2, 2, "BTC", 6.0)]
    jobs.history_update(spark, tables_at({"recon_positions": snapshots}), str(out))
    before = {f for f in (out / "history").rglob("*.parquet")}
    # SOL comes with the second snapshot of a stored day, which makes no asset known.
    later = [*snapshots, _held(3, 2, "SOL", 1.0), _held(4, 3, "BTC", 8.0)]
    got = _rows(jobs.history_update(spark, tables_at({"recon_positions": later}), str(out)))
    assert got == [("BTC", date(2024, 1, day), repr(value)) for day, value in ((1, 5.0), (2, 6.0), (3, 8.0))]
    kept = before & {f for f in (out / "history").rglob("*.parquet")}
    assert {f.parent.name for f in kept} == {"snapshot_date=2024-01-01"}
    # Now it opens a day, so it gets a row at every date.
    last = [*later, _held(5, 4, "SOL", 3.0)]
    got = _rows(jobs.history_update(spark, tables_at({"recon_positions": last}), str(out)))
    assert len(got) == 8 and ("SOL", date(2024, 1, 2), "None") in got


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_steps_equal_a_rebuild(spark, scale, tmp_path):
    root, out = oracle.data_root(scale), str(tmp_path / "out")
    t = Tables(spark, root)
    epochs = sorted(r.epoch for r in t.positions.select("epoch").distinct().collect())
    ids = sorted(r.correction_id for r in t.corrections.collect())
    for epoch, correction in ((epochs[len(epochs) // 3], ids[0]), (epochs[-2], ids[len(ids) // 2]), (epochs[-1], ids[-1])):
        got = kept_history.update(
            t.positions.where(f"epoch <= {epoch}"), t.corrections.where(f"correction_id <= {correction}"), t.history, out
        )
    assert _rows(got) == _rows(jobs.history_rebuild(spark, root))


def test_no_snapshots_at_all(spark, tables_at, tmp_path):
    for _ in range(2):
        assert jobs.history_update(spark, tables_at({}), str(tmp_path / "out")).count() == 0
