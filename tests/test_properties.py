"""Identities the reports must satisfy on real data sets."""

from __future__ import annotations

import pytest

from deskrecon.operators import history, snapshots
from deskrecon.plans import jobs
from deskrecon.plans.desk import Desk
from deskrecon.sources.tables import Tables
from tests import oracle

SCALES = ["odd", "sf0.01"]


def _close(a, b):
    return a is None and b is None or (a is not None and b is not None and abs(a - b) <= 1e-6 * max(1, abs(a), abs(b)))


@pytest.mark.parametrize("scale", SCALES)
def test_attribution_identities(spark, scale):
    desk = Desk(Tables(spark, oracle.data_root(scale)))
    for r in desk.metrics.collect():
        if r.equity_t is None or r.equity_t_1 is None:
            continue
        assert _close(r.delta_price_diff + r.delta_pos_diff + r.delta_fx_diff, r.delta_equity)
        assert _close(r.long_equity + r.short_equity, r.equity_t)
        assert _close(r.delta_market_diff, r.equity_lag - r.equity_t_1)


@pytest.mark.parametrize("scale", SCALES)
def test_stable_bucket_is_usd_plus_eur(spark, scale):
    m = Desk(Tables(spark, oracle.data_root(scale))).metrics
    by = {(r.epoch_t, r.bucket): r.equity_t for r in m.collect()}
    for (epoch, bucket), value in by.items():
        if bucket == "stable" and value is not None:
            assert _close(value, by[(epoch, "usd_stable")] + by[(epoch, "eur_stable")])


@pytest.mark.parametrize("scale", SCALES)
def test_corrections_are_idempotent(spark, scale):
    desk = Desk(Tables(spark, oracle.data_root(scale)))
    once = snapshots.apply_corrections(desk.net, desk.corrections)
    twice = snapshots.apply_corrections(
        once.withColumnRenamed("correction_id", "_c").drop("comments", "created_at").drop("_c"), desk.corrections
    )
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


@pytest.mark.parametrize("scale", SCALES)
def test_watchlist_is_a_subset_of_large_moves(spark, scale):
    root = oracle.data_root(scale)
    moves = {(r.epoch_t, r.asset) for r in jobs.large_moves(spark, root).collect()}
    watch = {(r.epoch_t, r.asset) for r in jobs.break_watchlist(spark, root).collect()}
    assert watch <= moves


@pytest.mark.parametrize("scale", SCALES)
def test_wide_and_long_history_round_trip(spark, scale):
    stored = Tables(spark, oracle.data_root(scale)).history
    back = history.history_long(history.history_wide(stored))
    dense = history.densify(stored)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, dense.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_all_period_run_equals_single_period_runs(spark, scale, tmp_path):
    root = oracle.data_root(scale)
    whole = sorted(map(tuple, jobs.bucket_overview(spark, root).collect()), key=repr)
    pairs = [(r.epoch_t_1, r.epoch_t) for r in jobs.consecutive_periods(spark, root).collect()]
    parts = []
    for pair in pairs:
        parts += [tuple(r) for r in jobs.reconciliation_run(spark, root, pairs=[pair], out=str(tmp_path / f"{pair}")).collect()]
    assert whole == sorted(parts, key=repr)


def test_overview_does_not_depend_on_partitioning(spark):
    root = oracle.data_root("odd")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = sorted(map(tuple, jobs.bucket_overview(spark, root).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    many = sorted(map(tuple, jobs.bucket_overview(spark, root).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert one == many


@pytest.mark.parametrize("scale", SCALES)
def test_non_adjacent_period(spark, scale):
    root = oracle.data_root(scale)
    epochs = sorted(r.epoch for r in Tables(spark, root).positions.select("epoch").distinct().collect())
    pair = (epochs[0], epochs[-1])
    rows = jobs.bucket_overview(spark, root, pairs=[pair]).collect()
    assert len(rows) == 4 and {(r.epoch_t_1, r.epoch_t) for r in rows} == {pair}


def test_results_do_not_depend_on_the_broadcast_bound(spark):
    from dataclasses import replace

    from deskrecon.config import DEFAULT_CONFIG
    from deskrecon.operators import periods as period_ops

    root = oracle.data_root("odd")
    no_broadcast = replace(DEFAULT_CONFIG, max_broadcast_rows=0)
    small, large = Desk(Tables(spark, root)), Desk(Tables(spark, root), no_broadcast)
    for name in ("overview", "breaks_report", "expected_flows"):
        a = sorted(map(tuple, getattr(small, name).collect()), key=repr)
        b = sorted(map(tuple, getattr(large, name).collect()), key=repr)
        assert a == b, name
    t = small.tables
    ev_a = period_ops.events_in_periods(small.periods, t.rfqs, t.ledger, t.reward_flows)
    ev_b = period_ops.events_in_periods(large.periods, t.rfqs, t.ledger, t.reward_flows, no_broadcast)
    assert sorted(map(tuple, ev_a.collect())) == sorted(map(tuple, ev_b.collect()))
    cut = snapshots.daily_cutoffs(spark, "2024-01-01", "2025-12-31")
    as_a = snapshots.snapshot_as_of(t.positions, cut)
    as_b = snapshots.snapshot_as_of(t.positions, cut, no_broadcast)
    assert as_a.count() == as_b.count() and as_a.exceptAll(as_b).isEmpty()


@pytest.mark.parametrize("name", ["income_statement", "breaks_report", "events_in_periods", "asset_appearances"])
def test_explicit_consecutive_pairs_equal_the_default_run(spark, name):
    root = oracle.data_root("sf0.01")
    pairs = [(r.epoch_t_1, r.epoch_t) for r in jobs.consecutive_periods(spark, root).collect()]
    job = getattr(jobs, name)
    default = sorted(map(tuple, job(spark, root).collect()), key=repr)
    explicit = sorted(map(tuple, job(spark, root, pairs=pairs).collect()), key=repr)
    assert default == explicit
