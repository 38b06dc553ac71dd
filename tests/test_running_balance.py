"""The two-phase running balance equals a sequential running sum, across many buckets."""

from __future__ import annotations

from dataclasses import replace

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deskrecon.config import DEFAULT_CONFIG
from deskrecon.operators.history import running_balance

amounts = st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000).map(float))
rows = st.lists(st.tuples(st.integers(min_value=1, max_value=5), amounts), min_size=1, max_size=40)


def sequential(series):
    total, out = 0.0, []
    for _, amount in series:
        if amount is None:
            out.append(None)
        else:
            total += amount
            out.append(total)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows, width=st.sampled_from([1, 2, 3, 7]))
def test_two_phase_balance_matches_sequential_sum(spark, rows, width):
    seq, data = 0, []
    for gap, amount in rows:
        seq += gap
        data.append((seq, None, amount))
    df = spark.createDataFrame(data, "seq bigint, ts timestamp_ntz, amount double")
    cfg = replace(DEFAULT_CONFIG, balance_bucket_width=width)
    got = [r.balance for r in running_balance(df, cfg).orderBy("seq").collect()]
    assert got == sequential([(s, a) for s, _, a in data])
