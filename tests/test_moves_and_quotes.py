"""Unusual moves, restated overviews, transfers, quote paths and outages against plain searches."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from deskrecon.operators import attribution, moves, quotes, transfers
from deskrecon.plans.desk import Desk
from deskrecon.sources.tables import ddl

START = datetime(2025, 1, 1)


def test_moves_as_large_are_counted_exactly(spark):
    rng = random.Random(1)
    rows = [(a, e, rng.choice([None, float("nan"), *map(float, range(9))]), 2.0) for a in ("A", "B", "EUR") for e in range(1, 150)]
    got = moves.unusual_moves(spark.createDataFrame(rows, "asset string, epoch bigint, position double, price double"))
    expected = {}
    for asset in ("A", "B"):
        series, past = [r for r in rows if r[0] == asset], []
        for before, row in zip(series, series[1:]):
            if None in (before[2], row[2]) or before[2] != before[2] or row[2] != row[2]:
                continue
            move = (row[2] - before[2]) * 2.0
            large = sum(abs(m) >= abs(move) for m in past)
            expected[row[1], asset] = (move, len(past), large, len(past) >= 20 and large * 100 <= len(past))
            past.append(move)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == expected and len(expected) > 100


def test_overviews_as_known_on_each_day(spark, tables_at):
    def position(i, epoch, quantity):
        ts = START + timedelta(days=epoch)
        return {"recon_id": i, "epoch": epoch, "ts": ts, "account": "SI", "asset": "BTC" if i % 2 else "EUR", "price": 100.0 if i % 2 else 1.0,
                "current_quantity": quantity, "desired_quantity": 0.0}

    def correction(i, epoch, day, value):
        return {"correction_id": i, "epoch": epoch, "asset": "BTC", "difference_native": value, "created_at": datetime(2025, 1, day, 23, 59, 59)}

    root = tables_at({
        "recon_positions": [position(2 * e + k, e, 10.0) for e in (1, 2, 3) for k in (0, 1)],
        # Epoch 2 lies on 3 January: known at once, changed on the 5th, the same again on the 6th, and changed back on the 8th.
        "recon_corrections": [correction(1, 2, 3, 11.0), correction(2, 2, 5, 12.0), correction(3, 2, 6, 12.0), correction(4, 2, 8, 11.0)],
    })
    desk = Desk.at(spark, root)
    got = moves.overview_restatements(desk.net, desk.tables.corrections, desk.periods).where("bucket = 'crypto'")
    rows = sorted((r.epoch_t, r.known_on, r.equity_t, r.equity_t_1) for r in got.collect())
    assert rows == [
        (2, date(2025, 1, 3), 1100, 1000), (2, date(2025, 1, 5), 1200, 1000), (2, date(2025, 1, 8), 1100, 1000),
        (3, date(2025, 1, 4), 1000, 1100), (3, date(2025, 1, 5), 1000, 1200), (3, date(2025, 1, 8), 1000, 1100),
    ]


def test_last_restatement_is_the_overview(spark, data_dir):
    desk = Desk.at(spark, f"{data_dir}/odd")
    got = moves.overview_restatements(desk.net, desk.tables.corrections, desk.periods).collect()
    last = {(r.epoch_t, r.bucket): r for r in sorted(got, key=lambda r: r.known_on)}
    overview = desk.overview.collect()
    assert len(overview) == len(last)
    for r in overview:
        assert [r[m] for m in attribution.OVERVIEW_METRICS] == [last[r.epoch_t, r.bucket][m] for m in attribution.OVERVIEW_METRICS]


@pytest.mark.parametrize("seed", range(2))
def test_transfers_are_paired_one_by_one(spark, seed):
    rng = random.Random(seed)
    legs = [
        (i, START + timedelta(hours=rng.randint(0, 90)), START, rng.choice("ABC"), rng.choice(["USDT", "BTC"]), "CREDIT",
         rng.choice(["TRANSFER"] * 5 + ["transfer", None]), rng.choice([-1, 1]) * rng.choice([100.0, 100.9, 99.2, 5.0, 0.0, float("nan")]), "w", None)
        for i in range(150)
    ]
    times = [(e, START + timedelta(hours=7 * e)) for e in range(14)]
    got = transfers.transfer_pairs(spark.createDataFrame(legs, ddl("ledger_mutations")), spark.createDataFrame(times, "epoch bigint, ts timestamp_ntz"))
    valid = {x[0]: x for x in legs if x[6] == "TRANSFER" and x[7] and x[7] == x[7]}
    possible = sorted(
        (abs(o[1] - i[1]), o[0], i[0]) for o in valid.values() for i in valid.values()
        if o[7] < 0 < i[7] and o[4] == i[4] and o[3] != i[3] and abs(o[1] - i[1]) <= timedelta(hours=24) and abs(i[7] + o[7]) <= -o[7] * 0.01
    )
    partner = {}
    for _, o, i in possible:
        if o not in partner and i not in partner:
            partner[o], partner[i] = i, o
    expected = set()
    for k, x in valid.items():
        other = valid.get(partner.get(k))
        split = other and min((e for e, ts in times if min(x[1], other[1]) <= ts < max(x[1], other[1])), default=None)
        expected.add((k, x[4], x[3], x[1], x[7], other and other[0], other and other[3], split))
    assert set(map(tuple, got.collect())) == expected and len(partner) > 20


def test_quote_paths_equal_a_replay(spark):
    rng = random.Random(3)
    events = [
        (i, rng.randint(0, 60), rng.choice(["CREATED", "ACCEPTED", "EXECUTED", "ABORTED"]), START + timedelta(hours=rng.randint(0, 9), milliseconds=rng.choice([0, 1, 500])), START)
        for i in range(150)
    ]
    rfqs = spark.createDataFrame([(i, rng.choice(["BTC", "ETH"])) for i in range(55)], "rfq_id bigint, base_asset string")
    asset = dict(map(tuple, rfqs.collect()))
    first = {}
    for _, rfq, state, ts, _ in events:
        first[rfq, state] = min(ts, first.get((rfq, state), ts))
    steps = defaultdict(list)
    order = ["CREATED", "ACCEPTED", "EXECUTED", "ABORTED"]
    for (rfq, state), ts in first.items():
        steps[rfq].append((ts, order.index(state), state))
    spans = defaultdict(list)
    for rfq, s in steps.items():
        s.sort()
        spans[date(2025, 1, 1), asset.get(rfq), ">".join(x[2] for x in s)].append((s[-1][0] - s[0][0]).total_seconds())
    got = quotes.quote_paths(spark.createDataFrame(events + events[:20], ddl("rfq_events")), rfqs)
    result = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    assert result == {k: (len(v), pytest.approx(statistics.median(v))) for k, v in spans.items()}
