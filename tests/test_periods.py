"""Events beside and on the bounds of periods, with a snapshot every ten minutes. All rows are made up."""

from datetime import date, datetime, timedelta

import pytest

from deskrecon.operators import periods
from deskrecon.plans import jobs
from deskrecon.plans.desk import Desk

DAY = datetime(2024, 3, 1)
ONE = DAY + timedelta(hours=1)  # the time of snapshot 6
INSIDE = ONE + timedelta(minutes=5)


@pytest.fixture
def busy_day(tables_at):
    """Snapshot k is taken 10 k minutes after midnight; the last one is number 144."""
    return tables_at({
        "recon_positions": [
            dict(recon_id=k, epoch=k, ts=DAY + timedelta(minutes=10 * k), account="SI", asset="EUR", price=1.0,
                 nominal_difference=float(k * k))
            for k in range(145)
        ],
        "quote_requests": [
            dict(rfq_id=1, accepted_at=DAY, executed_at=ONE, quote_quantity=10.0),
            dict(rfq_id=2, accepted_at=DAY, executed_at=INSIDE, quote_quantity=5.0),
            dict(rfq_id=3, accepted_at=None, executed_at=INSIDE, quote_quantity=90.0),
        ],
        "ledger_mutations": [
            dict(mutation_id=i, ts=ts, asset="USDT", sub_type="FUNDING_FEE", quantity=quantity)
            for i, ts, quantity in [
                (1, ONE, 100.0), (2, INSIDE, 2.0), (3, ONE - timedelta(microseconds=1), 3.0),
                (4, ONE + timedelta(microseconds=1), 4.0),
            ]
        ],
        "reward_flows": [
            dict(flow_id=1, flow_date=date(2024, 3, 1), asset="ETH"),
            dict(flow_id=2, flow_date=date(2024, 3, 2), asset="ETH"),
            dict(flow_id=3, flow_date=date(2024, 3, 4), asset="ETH"),
        ],
    })


def test_events_on_and_beside_the_bounds(spark, busy_day):
    got = sorted(map(tuple, jobs.events_in_periods(spark, busy_day).collect()))
    rfqs = [(6, "rfq", 1), (7, "rfq", 1), (7, "rfq", 2)]  # both bounds count
    fees = [(6, "fee", 3), (7, "fee", 2), (7, "fee", 4)]  # neither bound counts
    flows = [(1, "flow", 1)] + [(k, "flow", 2) for k in range(1, 145)]  # up to a day after the later snapshot
    assert got == sorted(rfqs + fees + flows)


def test_volume_and_funding_of_each_period(spark, busy_day):
    volume = {r.epoch_t: r.volume for r in jobs.traded_volume(spark, busy_day).collect()}
    assert volume == {k: {6: 10.0, 7: 15.0}.get(k, 0.0) for k in range(1, 145)}
    funding = {r.epoch_t: r.funding_income for r in jobs.funding_income(spark, busy_day).collect()}
    assert funding == {k: {6: 3.0, 7: 6.0}.get(k, 0.0) for k in range(1, 145)}


def test_an_event_meets_few_periods(spark, busy_day):
    slots = periods.period_slots(Desk.at(spark, busy_day).periods, "ts_t_1", "ts_t")
    assert max(r["count"] for r in slots.groupBy("slot").count().collect()) == 7


def test_chosen_pairs_read_their_snapshots_only(spark, busy_day):
    desk = Desk.at(spark, busy_day, pairs=[(6, 9)])
    for frame in (desk.corrected, desk.times, desk.net):
        assert "In(epoch, [6,9])" in frame._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in jobs.trading_account_pnl(spark, busy_day, pairs=[(6, 9)]).collect()] == [(9, 45.0)]
    assert desk.history_rebuild().count() == Desk.at(spark, busy_day).history_rebuild().count() == 2  # days


def test_income_figures_come_from_one_pass(spark, busy_day):
    plan = Desk.at(spark, busy_day).income_statement()._jdf.queryExecution().executedPlan().toString()
    assert "recon_positions" not in plan


def test_income_of_each_month(spark, tables_at):
    """Three months with snapshots; what happens at the very time of a month's last snapshot counts there, and once."""
    ends = {1: datetime(2024, 1, 5), 2: datetime(2024, 1, 31), 3: datetime(2024, 2, 20), 4: datetime(2024, 4, 2)}
    root = tables_at({
        "recon_positions": [
            dict(recon_id=e, epoch=e, ts=ts, account="SI", asset="EUR", price=2.0, current_quantity=1.0,
                 nominal_difference=10.0 ** e)
            for e, ts in ends.items()
        ],
        "quote_requests": [
            dict(rfq_id=i, accepted_at=DAY, executed_at=ts, quote_quantity=10.0 ** i) for i, ts in ends.items()
        ],
        "ledger_mutations": [
            dict(mutation_id=i, ts=ts, asset="USDT", sub_type="FUNDING_FEE", quantity=10.0 ** i) for i, ts in ends.items()
        ],
        "reward_flows": [
            dict(flow_id=i, flow_date=ts.date(), asset="ETH", manual_earn_in_fiat=10.0 ** i, manual_stake_in_fiat=0.0,
                 bonus_earn_out_fiat=0.0, bonus_stake_out_fiat=0.0)
            for i, ts in ends.items()
        ],
    })
    got = sorted(
        (r.month, r.epoch_t_1, r.epoch_t, r.si_pnl, r.funding_income, r.volume, r.net_income_fiat, r.si_stable, r.si_stable_over_fx)
        for r in jobs.income_by_month(spark, root).collect()
    )
    assert got == [
        (date(2024, 1, 1), 1, 2, 90.0, 100.0, 100.0, 100.0, 100.0, 50.0),
        (date(2024, 2, 1), 2, 3, 900.0, 1000.0, 1000.0, 1000.0, 1000.0, 500.0),
        (date(2024, 4, 1), 3, 4, 9000.0, 10000.0, 10000.0, 10000.0, 10000.0, 5000.0),
    ]


def test_balances_against_the_ledger(spark, tables_at):
    """A move at the earlier snapshot's time is already in its balance; one at the later's counts."""
    start, end = DAY, DAY + timedelta(hours=3)
    held = [(1, start, "BTC", 100.0, 5.0), (1, start, "OLD", 9.0, 300.0), (2, end, "BTC", 200.0, 18.0)]
    root = tables_at({
        "recon_positions": [
            dict(recon_id=i, epoch=e, ts=ts, account="SI", asset=asset, price=price, current_quantity=quantity)
            for i, (e, ts, asset, price, quantity) in enumerate(held)
        ],
        "ledger_mutations": [
            dict(mutation_id=i, ts=ts, account="SI", asset=asset, quantity=quantity)
            for i, (ts, asset, quantity) in enumerate([(start, "BTC", 50.0), (end, "BTC", 3.0), (INSIDE, "NEW", 1.0)])
        ],
    })
    assert sorted(tuple(r)[3:] for r in jobs.ledger_reconciliation(spark, root).collect()) == [
        ("BTC", 5.0, 18.0, 3.0, 10.0, 200.0, 2000.0, False),
        ("NEW", 0.0, 0.0, 1.0, -1.0, None, None, False),
        ("OLD", 300.0, 0.0, 0.0, -300.0, 9.0, -2700.0, True),
    ]
