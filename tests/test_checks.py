"""Alert changes and limit calibration against a replay of every single check."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from deskrecon.operators import checks
from deskrecon.sources.tables import ddl
from deskrecon.streaming import alert_changes

START, STEP = datetime(2025, 3, 30, 1, 0), timedelta(minutes=5)
LIMITS = [("BTC", -2.0, 30.0, START), ("ETH", None, None, START)]


def _moment(rng):
    return START + timedelta(seconds=rng.choice([rng.randint(0, 7200), 300 * rng.randint(0, 24)]))


def _tables(rng):
    rfqs, events, ticks = [], [], []
    for i in range(60):
        accepted, executed = rng.choice([_moment(rng), None]), rng.choice([_moment(rng), None, None])
        rfqs.append((i, "c", rng.choice(["BTC", "ETH", "XRP"]), "EUR", rng.choice(["BUY", "SELL", "BUY", None]),
                     rng.choice([1.0, 2.0, 0.5]), rng.choice([10.0, 20.0, 19.0, None]), START, accepted, executed))
        for state, ts in (("CREATED", START), ("ACCEPTED", accepted), ("EXECUTED", executed)):
            if ts:
                events.append((len(events), i, state, ts, ts + timedelta(seconds=rng.choice([0, 1, 900]))))
    events.append((len(events), 999, "ACCEPTED", START, START))  # of an unknown RFQ
    for i in range(80):
        ts = _moment(rng)
        ticks.append((i, rng.choice(["BTC/EUR", "ETH/EUR", "ETH/USDT"]), rng.choice([9.0, 11.0, 20.0, None]), ts, ts + timedelta(seconds=rng.choice([0, 2, 1200])), "s"))
    return rfqs, events, ticks


def _replayed(at, open_rfqs, ticks):
    """The monitor's measures of every asset with open RFQs, from the RFQs and ticks known at a check."""
    out = {}
    for asset in {r[2] for r in open_rfqs}:
        sign = {"BUY": 1, "SELL": -1}
        mine = [r for r in open_rfqs if r[2] == asset]
        delta, quantity = (sum(sign.get(r[4], 0) * (r[i] or 0) for r in mine) for i in (6, 5))
        price = max(((t[3], t[0], t[2]) for t in ticks if t[1] == f"{asset}/EUR" and t[2] is not None), default=(0, 0, 0.0))[2]
        pnl_limit, delta_limit = {"BTC": (-2.0, 30.0)}.get(asset, (-1.0, 100.0))
        if not delta or not quantity:
            out[asset] = (delta, None, None, "flat")
            continue
        vwap = delta / quantity
        pnl = round((price - vwap) / vwap * (1 if delta > 0 else -1) * 100 * 100) / 100
        hits = [n for n, hit in (("PNL", pnl < pnl_limit), ("DELTA", abs(delta) > delta_limit)) if hit]
        at_limit = pnl == pnl_limit or abs(delta) == delta_limit
        out[asset] = (delta, pnl, None if at_limit else " AND ".join(hits) or None, "ok")
    return out


def _expected_changes(rfqs, events, ticks):
    rows, before = set(), {}
    at = START
    while at <= START + timedelta(hours=4):
        known = {(e[1], e[2]) for e in events if e[4] <= at}
        opened = [r for r in rfqs if (r[0], "ACCEPTED") in known and (r[0], "EXECUTED") not in known]
        now = _replayed(at, opened, [t for t in ticks if t[4] <= at])
        for asset in {*now, *before}:
            delta, pnl, alert, _ = now.get(asset, (None,) * 4)
            if alert != before.get(asset, (None,) * 4)[2]:
                rows.add((asset, at, before.get(asset, (None,) * 4)[2], alert, delta, pnl))
        before, at = now, at + STEP
    return rows


@pytest.mark.parametrize("seed, batches", [(1, 1), (1, 4), (2, 3)])
def test_alert_changes_equal_a_replay_however_the_input_is_cut(spark, tmp_path, seed, batches):
    rng = random.Random(seed)
    rfqs, events, ticks = _tables(rng)
    expected = _expected_changes(rfqs, events, ticks)
    rfq_table, limits = spark.createDataFrame(rfqs, ddl("quote_requests")), spark.createDataFrame(LIMITS, ddl("asset_limits"))
    sink = str(tmp_path / "sink")
    for name, rows in (("rfq_events", events), ("price_ticks", ticks)):
        rows.sort(key=lambda r: r[4])
        rows += rows[:7]  # delivered twice
    for k in range(batches):
        for name, rows in (("rfq_events", events), ("price_ticks", ticks)):
            part = rows[len(rows) * k // batches:len(rows) * (k + 1) // batches]
            spark.createDataFrame(part, ddl(name)).write.parquet(str(tmp_path / name / str(k)))
        # Every delivery is read by a restarted stream.
        alert_changes.start_alert_changes_stream(
            spark, str(tmp_path / "rfq_events"), str(tmp_path / "price_ticks"), lambda: rfq_table, lambda: limits, sink,
            str(tmp_path / "checkpoint"), trigger={"availableNow": True},
        ).awaitTermination()
        if k == 0 and batches > 1:  # closed too early: the next batch replaces what was written
            alert_changes.close_alert_changes(spark, rfq_table, limits, sink)
    alert_changes.close_alert_changes(spark, rfq_table, limits, sink)
    got = [tuple(r) for r in alert_changes.alert_changes(spark, sink).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 5
    messages = spark.read.parquet(f"{sink}/alerts")
    assert messages.count() == sum(r[3] is not None for r in got)
    assert {"title", "message", "priority"} <= set(messages.columns)


def test_calibration_equals_a_replay(spark):
    rfqs, _, ticks = _tables(random.Random(4))
    end = max(t[3] for t in ticks)
    seen, at = {}, START
    while at <= end:
        opened = [r for r in rfqs if r[8] and r[8] <= at and (r[9] is None or r[9] > at)]
        for asset, state in _replayed(at, opened, [t for t in ticks if t[3] <= at]).items():
            seen.setdefault(asset, []).append(state)
        at += STEP
    got = checks.limit_calibration(
        spark.createDataFrame(rfqs, ddl("quote_requests")), spark.createDataFrame(ticks + ticks[:5], ddl("price_ticks")),
        spark.createDataFrame(LIMITS, ddl("asset_limits")),
    ).collect()
    assert {r.asset for r in got} == set(seen)
    for r in got:
        states = seen[r.asset]
        ok = [s for s in states if s[3] == "ok"]
        alerts = [sum(s[2] == kind for s in states) for kind in ("PNL", "DELTA", "PNL AND DELTA")]
        pnl = next((x for x in sorted(s[1] for s in ok) if sum(s[1] <= x for s in ok) * 100 >= len(ok)), None)
        delta = next((x for x in sorted(abs(s[0]) for s in ok) if sum(abs(s[0]) <= x for s in ok) * 100 >= 99 * len(ok)), None)
        assert tuple(r) == (r.asset, len(states), len(states) - len(ok), *alerts, pnl, delta)
