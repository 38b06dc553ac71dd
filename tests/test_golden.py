"""Small hand-checked cases, built row by row, with their expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from deskrecon.operators import breaks, history, income, inventory, snapshots
from deskrecon.plans import jobs
from deskrecon.plans.desk import Desk
from deskrecon.sources.tables import Tables

T1 = datetime(2024, 1, 1, 22, 0)
T2 = datetime(2024, 1, 2, 22, 0)


def _pos(rid, epoch, account, asset, price, cur, des, gdes, nd, pend):
    return dict(recon_id=rid, epoch=epoch, ts=T1 if epoch == 1 else T2, account=account, asset=asset, price=price,
                current_quantity=cur, desired_quantity=des, global_desired_quantity=gdes, nominal_difference=nd,
                nominal_pending=pend)


POSITIONS = [
    _pos(1, 1, "BANK", "EUR", 1.25, 10000.0, 0.0, 0.0, 12500.0, 0.0),
    _pos(2, 1, "CLIENT", "EUR", 1.25, 0.0, 8000.0, 8000.0, -10000.0, 0.0),
    _pos(3, 1, "SI", "USDT", 1.0, 5000.0, 4000.0, 4000.0, 1000.0, 50.0),
    _pos(4, 1, "YIELD_FARM", "USDT", 1.0, 3000.0, 2500.0, 2500.0, 500.0, 0.0),
    _pos(5, 1, "SI", "BTC", 40000.0, 2.0, 1.5, 1.5, 20000.0, 0.0),
    _pos(6, 1, "SI", "ETH", 2000.0, 10.0, 12.0, 12.0, -4000.0, 0.0),
    _pos(7, 1, "SI", "OLD", 10.0, 500.0, 0.0, None, 5000.0, 0.0),
    _pos(8, 2, "BANK", "EUR", 1.125, 11000.0, 0.0, 0.0, 12375.0, 0.0),
    _pos(9, 2, "CLIENT_CUSTODY", "EUR", 1.125, 0.0, 8500.0, 8500.0, -9562.5, 0.0),
    _pos(10, 2, "SI", "USDT", 1.0, 5600.0, 4000.0, 4000.0, 1600.0, 80.0),
    _pos(11, 2, "YIELD_FARM", "USDT", 1.0, 3100.0, 2500.0, 2500.0, 600.0, 0.0),
    _pos(12, 2, "SI", "BTC", 44000.0, 2.25, 1.5, 1.5, 33000.0, 0.0),
    _pos(13, 2, "SI", "ETH", 2500.0, 13.0, 12.0, 12.0, 2500.0, 0.0),
    _pos(14, 2, "SI", "NEW", 4.0, 500.0, 0.0, 0.0, 2000.0, 0.0),
]
CORRECTIONS = [
    dict(correction_id=1, epoch=2, asset="ETH", difference_native=5.0, comments="first", created_at=T2),
    dict(correction_id=2, epoch=2, asset="ETH", difference_native=-0.5, comments=None, created_at=T2),
    dict(correction_id=3, epoch=2, asset="XYZ", difference_native=9.0, comments="unmatched", created_at=T2),
]
FLOWS = [
    dict(flow_id=1, flow_date=date(2024, 1, 1), asset="ETH", program="p", manual_earn_in_native=100.0,
         manual_stake_in_native=0.0, bonus_earn_out_native=0.0, bonus_stake_out_native=0.0, loaded_at=T2),
    dict(flow_id=2, flow_date=date(2024, 1, 2), asset="ETH", program="p", manual_earn_in_native=1.0,
         manual_stake_in_native=0.5, bonus_earn_out_native=0.0, bonus_stake_out_native=0.0, loaded_at=T2),
    dict(flow_id=3, flow_date=date(2024, 1, 3), asset="ETH", program="p", manual_earn_in_native=0.0,
         manual_stake_in_native=0.0, bonus_earn_out_native=0.25, bonus_stake_out_native=0.0, loaded_at=T2),
    dict(flow_id=4, flow_date=date(2024, 1, 2), asset="BTC", program="p", manual_earn_in_native=0.25,
         manual_stake_in_native=None, bonus_earn_out_native=0.0, bonus_stake_out_native=0.0, loaded_at=T2),
]

OVERVIEW = {
    "crypto": (30000, 16800, 31111, -1111, 15111, 13200, -3555, 14888, 1866, -1688),
    "stable": (4455, 3200, 4455, 0, 3333, 1255, -222, 1122, 355, 133),
    "usd_stable": (1955, 1200, 1955, 0, 1333, 755, 0, 622, 133, 133),
    "eur_stable": (2500, 2000, 2500, 0, 2000, 500, -222, 500, 222, 0),
}


@pytest.fixture
def recon(tables_at):
    return tables_at({"recon_positions": POSITIONS, "recon_corrections": CORRECTIONS, "reward_flows": FLOWS})


def test_overview_of_two_snapshots(spark, recon):
    rows = jobs.bucket_overview(spark, recon).collect()
    got = {r.bucket: tuple(r[m] for m in ("equity_t", "equity_t_1", "long_equity", "short_equity", "equity_lag",
                                           "delta_equity", "delta_price_diff", "delta_pos_diff", "delta_fx_diff",
                                           "delta_market_diff")) for r in rows}
    assert got == OVERVIEW


def test_corrections_are_latest_non_null_and_stale_nominal(spark, recon):
    eth = jobs.corrected_snapshots(spark, recon).where("epoch = 2 AND asset = 'ETH'").collect()
    assert len(eth) == 1
    assert eth[0].diff_native == -0.5 and eth[0].comments == "first" and eth[0].diff_nominal == 2500.0
    assert eth[0].correction_id == 2
    assert jobs.corrected_snapshots(spark, recon).where("asset = 'XYZ'").count() == 0
    unmatched = jobs.unmatched_corrections(spark, recon).collect()
    assert [(r.correction_id, r.reason) for r in unmatched] == [(3, "no_asset")]


def test_breaks_net_moves_against_flows(spark, recon):
    rows = jobs.breaks_report(spark, recon).collect()
    got = {r.asset: (r.delta_native, r.delta_nominal, r.in_out_flow, r.breaks_native, r.breaks_nominal, r.is_break)
           for r in rows}
    assert got == {
        "BTC": (0.25, 11000.0, 0.0, 0.25, 11000.0, True),
        "ETH": (1.5, 3750.0, 1.25, 0.25, 625.0, False),
    }
    assert [r.asset for r in rows] == ["BTC", "ETH"]
    assert [(r.epoch_t, r.asset) for r in jobs.break_watchlist(spark, recon).collect()] == [(2, "BTC")]


def test_null_safe_flows_explain_the_move(spark, recon):
    flows = breaks.daily_net_flows(breaks.reward_flows_scan(Tables(spark, recon).reward_flows), null_safe=True)
    btc = flows.where("asset = 'BTC'").collect()[0]
    assert btc.flow_native == 0.25


def test_account_income(spark, recon):
    statement = jobs.income_statement(spark, recon).collect()[0]
    assert statement.si_pnl == 17100.0 and statement.yf_pnl == 100.0 and statement.si_usdt_pnl == 680.0
    assert (statement.si_stable_t_1, statement.yf_stable_t_1) == (1000.0, 500.0)
    assert (statement.si_stable_t, statement.yf_stable_t) == (1600.0, 600.0)
    assert statement.bank_surplus_t_1 == 2000.0 and statement.bank_surplus_t == 2500.0
    assert statement.bank_surplus_t_over_fx == pytest.approx(2500.0 / 1.125)
    d = Desk(Tables(spark, recon))
    symmetric = income.settlement_asset_pnl(d.figures, d.periods, symmetric_pending=True).collect()[0]
    assert symmetric.si_usdt_pnl == 630.0
    custody = jobs.bank_surplus(spark, recon).where("epoch = 2").collect()[0]
    assert custody.client_account == "CLIENT_CUSTODY"


def test_as_of_snapshots(spark, recon):
    cutoffs = spark.createDataFrame(
        [(datetime(2024, 1, 1, 21, 59),), (datetime(2024, 1, 2, 21, 59),), (datetime(2024, 1, 2, 22, 0),)],
        "cutoff timestamp_ntz",
    )
    rows = snapshots.snapshot_as_of(Tables(spark, recon).positions, cutoffs).collect()
    by_cutoff = {}
    for r in rows:
        by_cutoff.setdefault(r.cutoff, set()).add(r.epoch)
    assert by_cutoff == {datetime(2024, 1, 2, 21, 59): {1}, datetime(2024, 1, 2, 22, 0): {2}}


def test_daily_overview_matches_the_period_overview(spark, recon):
    daily = jobs.daily_bucket_overview(spark, recon).collect()
    assert {r.day for r in daily} == {date(2024, 1, 2)}
    got = {r.bucket: r.equity_t for r in daily}
    assert got == {b: v[0] for b, v in OVERVIEW.items()}


RFQS = [("AAA", "BUY", 10.0, 1000.0), ("AAA", "SELL", 4.0, 440.0), ("BBB", "BUY", 5.0, 50.0),
        ("CCC", "SELL", 10.0, 200.0), ("DDD", "BUY", 10.0, 100.0), ("EEE", "BUY", 1.0, 10.0),
        ("EEE", "SELL", 1.0, 10.0), ("FFF", "BUY", 2.0, 20.0)]
PRICES = {"AAA": 90.0, "BBB": 9.0, "CCC": 19.0, "DDD": 5.0, "EEE": 10.0}


@pytest.fixture
def monitor_tables(tables_at):
    rfqs = [dict(rfq_id=i, client_ref="c", base_asset=a, quote_asset="EUR", side=s, quantity=q, quote_quantity=v,
                 created_at=T1, accepted_at=T1, executed_at=None) for i, (a, s, q, v) in enumerate(RFQS)]
    # Odd rows: a lower-case side and a null quote quantity are ignored, an
    # executed RFQ is not open, and an older late tick must not win.
    rfqs.append(dict(rfq_id=100, client_ref="c", base_asset="AAA", quote_asset="EUR", side="buy", quantity=1.0,
                     quote_quantity=5.0, created_at=T1, accepted_at=T1, executed_at=None))
    rfqs.append(dict(rfq_id=101, client_ref="c", base_asset="BBB", quote_asset="EUR", side="BUY", quantity=0.0,
                     quote_quantity=None, created_at=T1, accepted_at=T1, executed_at=None))
    rfqs.append(dict(rfq_id=102, client_ref="c", base_asset="CCC", quote_asset="EUR", side="BUY", quantity=9.0,
                     quote_quantity=99.0, created_at=T1, accepted_at=T1, executed_at=T2))
    ticks = [dict(tick_id=i, pair=f"{a}/EUR", price=p, ts=T2, received_at=T2, source="s")
             for i, (a, p) in enumerate(PRICES.items())]
    ticks.append(dict(tick_id=50, pair="AAA/EUR", price=1.0, ts=T1, received_at=datetime(2024, 1, 3), source="s"))
    ticks.append(dict(tick_id=51, pair="BBB/EUR", price=None, ts=datetime(2024, 1, 5), received_at=T2, source="s"))
    return tables_at({"quote_requests": rfqs, "price_ticks": ticks})


def test_inventory_monitor(spark, monitor_tables):
    rows = {r.asset: r for r in jobs.inventory_monitor(spark, monitor_tables).collect()}
    expected = {"AAA": (560.0, -3.57, "PNL AND DELTA"), "BBB": (50.0, -10.0, "PNL"), "CCC": (-200.0, 5.0, "DELTA"),
                "DDD": (100.0, -50.0, None), "EEE": (0.0, None, None), "FFF": (20.0, -100.0, "PNL")}
    assert {a: (r.current_delta, r.current_pnl, r.alert) for a, r in rows.items()} == expected
    assert rows["EEE"].status == "flat" and rows["FFF"].price_missing


def test_alert_messages(spark, monitor_tables):
    rows = {r.asset: r for r in jobs.alert_messages(spark, monitor_tables).collect()}
    assert rows["AAA"].title == "SIM Alert - AAA - PNL AND DELTA"
    assert rows["AAA"].message == "Asset AAA: PnL Position -3.57. Value Position 560.00."
    assert rows["CCC"].message == "Asset CCC: PnL Position 5.00. Value Position -200.00."
    assert {r.priority for r in rows.values()} == {1}


def test_monitor_sinks_skip_flat_assets(spark, monitor_tables, tmp_path):
    out = str(tmp_path / "sinks")
    jobs.inventory_monitor(spark, monitor_tables, as_of="2026-01-01 00:00:00", out=out).collect()
    jobs.inventory_monitor(spark, monitor_tables, as_of="2026-01-02 00:00:00", out=out).collect()
    jobs.inventory_monitor(spark, monitor_tables, as_of="2026-01-02 00:00:00", out=out).collect()
    recorded = spark.read.parquet(f"{out}/open_inventory")
    assert recorded.where("asset = 'EEE'").count() == 0
    assert recorded.count() == 2 * 5
    assert dict(recorded.dtypes)["as_of"] == "timestamp_ntz"
    assert spark.read.parquet(f"{out}/alerts").count() == 2 * 4


def _store(spark, rows):
    return spark.createDataFrame(rows, "asset string, snapshot_date date, diff_native double")


D1, D2 = date(2024, 1, 1), date(2024, 1, 2)


def _grid(df):
    return {(r.asset, r.snapshot_date): r.diff_native for r in df.collect()}


def test_history_append_restate_and_trailing(spark):
    store = _store(spark, [("BTC", D1, 0.5), ("OLD", D1, 500.0)])
    appended = history.history_append(store, _store(spark, [("BTC", D2, 0.75), ("NEW", D2, 500.0)]))
    assert _grid(appended) == {("BTC", D1): 0.5, ("BTC", D2): 0.75, ("OLD", D1): 500.0, ("OLD", D2): None,
                               ("NEW", D1): None, ("NEW", D2): 500.0}
    restated = history.history_restate(
        appended, _store(spark, [("BTC", D2, 1.0), ("NEW", D2, None), ("OLD", D2, 3.0), ("ZZZ", D2, 7.0)])
    )
    assert _grid(restated) == {("BTC", D1): 0.5, ("BTC", D2): 1.0, ("OLD", D1): 500.0, ("OLD", D2): 3.0,
                               ("NEW", D1): None, ("NEW", D2): 500.0}
    watch = spark.createDataFrame([("OLD",)], "asset string")
    assert _grid(history.trailing_history(appended, watch, 1)) == {("OLD", D2): None}
    same = history.history_append(appended, _store(spark, [("BTC", D2, 9.0)]))
    assert _grid(same) == _grid(appended)


def test_running_balance_masks_null_amounts(spark):
    rows = spark.createDataFrame(
        [(1, None, 10.0), (2, None, None), (3, None, -4.0), (4, None, 6.0)], "seq bigint, ts timestamp_ntz, amount double"
    )
    got = [r.balance for r in history.running_balance(rows).orderBy("seq").collect()]
    assert got == [10.0, None, 6.0, 12.0]


def test_opt_in_fixes(spark, recon, monitor_tables):
    from deskrecon.operators import periods as period_ops

    t = Tables(spark, recon)
    revalued = snapshots.corrected_snapshots(t.positions, t.corrections, revalue=True)
    eth = revalued.where("epoch = 2 AND asset = 'ETH'").collect()[0]
    assert eth.diff_nominal == -1250.0
    d = Desk(t)
    carried = period_ops.align_snapshots(d.corrected, d.periods, carry_price=True)
    moves = {r.asset: r.delta_nominal for r in breaks.large_moves(carried).collect()}
    assert moves["OLD"] == -5000.0 and "OLD" not in {r.asset for r in breaks.large_moves(d.aligned).collect()}
    m = Desk(Tables(spark, monitor_tables))
    strict = {r.asset: r.alert for r in m.monitor().collect()}
    inclusive = {r.asset: r.alert for r in inventory.inventory_monitor(
        m.open_inventory, m.latest_prices, m.tables.limits, inclusive=True).collect()}
    assert strict["DDD"] is None and inclusive["DDD"] == "PNL AND DELTA"
