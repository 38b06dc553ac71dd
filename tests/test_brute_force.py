"""Reports checked against brute-force Python replays of their definitions."""

from __future__ import annotations

import pytest

from deskrecon.plans.desk import Desk
from deskrecon.sources.tables import Tables
from tests import oracle


def replay(store_rows, snapshot_rows):
    """Brute force: apply snapshots in epoch order, exactly as the daily job does."""
    grid = {}
    for asset, day, value in store_rows:
        if (asset, day) not in grid or grid[(asset, day)] is None:
            grid[(asset, day)] = value
    assets = {a for a, _ in grid}
    dates = {d for _, d in grid}
    by_epoch = {}
    for epoch, asset, day, value in snapshot_rows:
        by_epoch.setdefault(epoch, []).append((asset, day, value))
    for epoch in sorted(by_epoch):
        rows = by_epoch[epoch]
        day = rows[0][1]
        if day not in dates:
            dates.add(day)
            assets |= {a for a, _, _ in rows}
            for asset, _, value in rows:
                grid[(asset, day)] = value
        else:
            for asset, _, value in rows:
                if asset in assets and value is not None:
                    grid[(asset, day)] = value
    return {(a, d): grid.get((a, d)) for a in assets for d in dates}


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_rebuild_equals_replay(spark, scale):
    desk = Desk(Tables(spark, oracle.data_root(scale)))
    store = [tuple(r) for r in desk.tables.history.collect()]
    values = [(r.epoch, r.asset, r.snapshot_date, r.diff_native) for r in desk.snapshot_values.collect()]
    expected = replay(store, values)
    got = {(r.asset, r.snapshot_date): r.diff_native for r in desk.history_rebuild().collect()}
    assert got.keys() == expected.keys()
    diff = [k for k in got if not oracle._close(got[k], expected[k], 1e-12)]
    assert not diff, diff[:5]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_trailing_history_is_the_last_points_of_flagged_assets(spark, scale):
    from deskrecon.plans import jobs

    root = oracle.data_root(scale)
    desk = Desk(Tables(spark, root))
    store = {(r.asset, r.snapshot_date): r.diff_native for r in desk.history_rebuild().collect()}
    latest = max(r.epoch_t for r in desk.periods.collect())
    flagged = {r.asset for r in desk.watchlist.collect() if r.epoch_t == latest}
    last_dates = sorted({d for _, d in store}, reverse=True)[:20]
    expected = {(a, d): store[(a, d)] for (a, d) in store if a in flagged and d in last_dates}
    got = {(r.asset, r.snapshot_date): r.diff_native for r in jobs.trailing_history(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_break_streaks_count_consecutive_flagged_periods(spark, scale):
    from deskrecon.plans import jobs

    root = oracle.data_root(scale)
    desk = Desk(Tables(spark, root))
    order = sorted(r.epoch_t for r in desk.periods.collect())
    flagged = {(r.epoch_t, r.asset) for r in desk.watchlist.collect()}
    expected = {}
    for asset in {a for _, a in flagged}:
        streak, since = 0, None
        for epoch in order:
            if (epoch, asset) in flagged:
                since = epoch if streak == 0 else since
                streak += 1
                expected[(epoch, asset)] = (streak, since)
            else:
                streak = 0
    got = {(r.epoch_t, r.asset): (r.streak, r.since_epoch_t) for r in jobs.break_streaks(spark, root).collect()}
    assert got == expected
