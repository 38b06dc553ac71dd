"""Breaks explained by ledger mutations, against a search through all sets."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations

from deskrecon.operators.explanations import break_explanations
from deskrecon.sources.tables import ddl

START = datetime(2025, 1, 1)
PERIODS = [(0, 1, START, START + timedelta(days=1)), (1, 2, START + timedelta(days=1), START + timedelta(days=2))]
MOVES = "epoch_t_1 bigint, epoch_t bigint, asset string, breaks_native double, breaks_nominal double, is_break boolean"


def _mutation(i, hours, asset, quantity):
    return (i, START + timedelta(hours=hours), START, "SI", asset, "CREDIT", "TRADE", quantity, "w", None)


def _result(spark, moves, ledger, **kw):
    periods = spark.createDataFrame(PERIODS, "epoch_t_1 bigint, epoch_t bigint, ts_t_1 timestamp_ntz, ts_t timestamp_ntz")
    got = break_explanations(spark.createDataFrame(moves, MOVES), spark.createDataFrame(ledger, ddl("ledger_mutations")), periods, **kw)
    return {(r.epoch_t, r.asset): r for r in got.collect()}


def test_smallest_sets_equal_a_search_through_all(spark):
    rng = random.Random(4)
    assets = [f"A{i}" for i in range(14)]
    ledger = [
        _mutation(i, rng.randint(0, 48), rng.choice(assets), rng.choice([float(rng.randint(-900, 900)), float(rng.randint(-900, 900)), 0.0, float("nan")]))
        for i in range(330)
    ]
    within = {
        (p[1], a): [(x[0], x[7]) for x in ledger if x[4] == a and p[2] < x[1] <= p[3] and x[7] == x[7] and x[7]]
        for p in PERIODS for a in assets
    }
    moves = []
    for (epoch, asset), legs in within.items():
        some = rng.sample(legs, min(len(legs), rng.randint(0, 5)))
        residual = sum(q for _, q in some) + rng.choice([0.0, 0.0, 0.5]) or 5000.5
        moves.append((epoch - 1, epoch, asset, residual, residual * 7.0, rng.random() < 0.9))
    result = _result(spark, moves, ledger)
    assert result.keys() == {(m[1], m[2]) for m in moves if m[5]}
    sizes = set()
    for m in moves:
        if not m[5]:
            continue
        sets = []
        for n in range(1, 5):
            sets = sets or [sorted(i for i, _ in s) for s in combinations(within[m[1], m[2]], n) if abs(sum(q for _, q in s) - m[3]) < 1e-6]
        row = result[m[1], m[2]]
        assert row.movements == len(within[m[1], m[2]])
        assert (row.status, row.ways, row.mutation_ids) == (("explained", len(sets), min(sets)) if sets else ("unexplained", 0, None))
        sizes.add(len(sets[0]) if sets else 0)
    assert sizes >= {0, 1, 2, 3}


def test_busy_assets_stay_open_unless_two_mutations_explain_them(spark):
    ledger = [_mutation(i, 5, "BTC", 2.0 ** i) for i in range(12)] + [_mutation(20 + i, 30, "BTC", 2.0 ** i) for i in range(12)]
    moves = [(0, 1, "BTC", 7.0, 9000.0, True), (1, 2, "BTC", 6.0, 9000.0, True), (1, 2, "ETH", 6.0, 9000.0, True)]
    result = _result(spark, moves, ledger, max_movements=11)
    assert (result[1, "BTC"].status, result[2, "BTC"].status, result[2, "ETH"].status) == ("open", "explained", "unexplained")
    assert result[2, "BTC"].mutation_ids == [21, 22]
    assert _result(spark, moves, ledger)[1, "BTC"].mutation_ids == [0, 1, 2]


def test_no_breaks(spark):
    assert _result(spark, [], []) == {}
