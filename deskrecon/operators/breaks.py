"""Large position moves and the breaks that expected reward flows do not explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskrecon.config import DEFAULT_CONFIG, DeskConfig
from deskrecon.functions.columns import midnight
from deskrecon.operators.periods import flows_in_periods

# Short names of the eight reward-flow legs, from the warehouse column names.
LEG_NAMES = {
    "manual_earn_in_native": "earn_in",
    "manual_stake_in_native": "stake_in",
    "bonus_earn_out_native": "earn_out",
    "bonus_stake_out_native": "stake_out",
    "manual_earn_in_fiat": "earn_in_fiat",
    "manual_stake_in_fiat": "stake_in_fiat",
    "bonus_earn_out_fiat": "earn_out_fiat",
    "bonus_stake_out_fiat": "stake_out_fiat",
}


def _moves(aligned: DataFrame) -> DataFrame:
    delta = F.col("diff_native_t") - F.col("diff_native_t_1")
    return aligned.withColumn("delta_native", delta).withColumn("delta_nominal", delta * F.col("price_t"))


def large_move_rows(aligned: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG, threshold: float | None = None) -> DataFrame:
    """Unordered large crypto moves, still carrying ``epoch_t_1`` for later joins."""
    limit = cfg.break_threshold if threshold is None else threshold
    crypto = aligned.where(~F.col("asset").isin(list(cfg.stables)))
    moves = _moves(crypto).where(F.abs("delta_nominal") > F.lit(limit))
    return moves.select(
        "epoch_t", "epoch_t_1", "asset", "diff_native_t", "diff_native_t_1", "delta_native", "price_t",
        "delta_nominal", "ts_t",
    )


def large_moves(aligned: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG, threshold: float | None = None) -> DataFrame:
    """Crypto positions whose change, valued at the later price, exceeds the threshold.

    The comparison is strict; a vanished asset has ``price_t = 0`` and is never
    kept. Rows are ordered per period by absolute size, then asset.
    """
    return large_move_rows(aligned, cfg, threshold).drop("epoch_t_1").orderBy(
        "epoch_t", F.abs("delta_nominal").desc(), "asset"
    )


def threshold_breaks(aligned: DataFrame, threshold: float = DEFAULT_CONFIG.break_threshold) -> DataFrame:
    """All aligned rows (stables too) whose valued change exceeds ``threshold``, as break_* columns."""
    delta = F.col("diff_native_t") - F.col("diff_native_t_1")
    nominal = delta * F.col("price_t")
    out = aligned.select(
        "epoch_t", "asset", "diff_native_t", "diff_native_t_1",
        (F.abs(nominal) > F.lit(threshold)).alias("breaks"),
        delta.alias("break_native"), nominal.alias("break_nominal"), "ts_t",
    )
    return out.where("breaks").orderBy("epoch_t", F.abs("break_nominal").desc(), "asset")


def reward_flows_scan(flows: DataFrame, start=None, end=None) -> DataFrame:
    """Reward flows with short leg names, optionally cut to ``start <= midnight(flow_date) <= end``."""
    out = flows.withColumnsRenamed(LEG_NAMES)
    if start is not None:
        out = out.where(midnight("flow_date") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        out = out.where(midnight("flow_date") <= F.lit(end).cast("timestamp_ntz"))
    return out.select(
        "flow_id", "flow_date", "asset", "program", *LEG_NAMES.values(), "loaded_at",
    )


def daily_net_flows(scanned: DataFrame, null_safe: bool = False) -> DataFrame:
    """Net flow of each flow row: incoming legs minus outgoing legs, native and fiat.

    The two legs of a side are added before nulls are filled, so one null leg
    makes that side 0; ``null_safe=True`` fills each leg instead.
    """
    def side(a: str, b: str) -> F.Column:
        if null_safe:
            return F.coalesce(F.col(a), F.lit(0.0)) + F.coalesce(F.col(b), F.lit(0.0))
        return F.coalesce(F.col(a) + F.col(b), F.lit(0.0))

    return scanned.select(
        "flow_id", "flow_date", "asset",
        (side("earn_in", "stake_in") - side("earn_out", "stake_out")).alias("flow_native"),
        (side("earn_in_fiat", "stake_in_fiat") - side("earn_out_fiat", "stake_out_fiat")).alias("flow_fiat"),
    )


def _daily_totals(net_flows: DataFrame) -> DataFrame:
    # Pre-aggregate to one row per day and asset before the range join, so the
    # join input shrinks to the number of (day, asset) pairs.
    return net_flows.groupBy("flow_date", "asset").agg(
        F.sum("flow_native").alias("flow_native"), F.sum("flow_fiat").alias("flow_fiat")
    )


def expected_flows(net_flows: DataFrame, periods: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Net expected flow per period and asset over ``[ts_t_1, ts_t + 1 day]``."""
    joined = flows_in_periods(_daily_totals(net_flows), periods, cfg)
    return joined.groupBy("epoch_t", "epoch_t_1", "asset").agg(
        F.sum("flow_native").alias("flow_native"), F.sum("flow_fiat").alias("flow_fiat")
    )


def net_reward_income(
    net_flows: DataFrame, periods: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG, once: bool = False,
) -> DataFrame:
    """Total net fiat reward income of each period's window; 0 when it has no flow."""
    daily = net_flows.groupBy("flow_date").agg(F.sum("flow_fiat").alias("flow_fiat"))
    joined = flows_in_periods(daily, periods, cfg, once)
    totals = joined.groupBy("epoch_t", "epoch_t_1").agg(F.sum("flow_fiat").alias("net_income_fiat"))
    return periods.select("epoch_t", "epoch_t_1").join(totals, ["epoch_t", "epoch_t_1"], "left").select(
        "epoch_t", "epoch_t_1", F.coalesce("net_income_fiat", F.lit(0.0)).alias("net_income_fiat")
    )


def explained_moves(moves: DataFrame, flows: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Net every large move (``large_move_rows``) against the period's expected flow of its asset.

    Only large moves are netted, so an expected flow that never arrived is not
    reported. ``is_break`` flags residuals above the threshold (strict). Rows are
    unordered and carry ``epoch_t_1``, which keeps periods with the same end apart.
    """
    joined = moves.join(flows.select("epoch_t", "epoch_t_1", "asset", "flow_native"),
                        ["epoch_t", "epoch_t_1", "asset"], "left")
    in_out = F.coalesce(F.col("flow_native"), F.lit(0.0))
    residual = F.col("delta_native") - in_out
    nominal = residual * F.col("price_t")
    return joined.select(
        "epoch_t", "epoch_t_1", "asset", F.col("diff_native_t").alias("position_t"),
        F.col("diff_native_t_1").alias("position_t_1"), "delta_native", "delta_nominal",
        in_out.alias("in_out_flow"), residual.alias("breaks_native"), nominal.alias("breaks_nominal"),
        "ts_t", (F.abs(nominal) > F.lit(cfg.break_threshold)).alias("is_break"),
    )


def breaks_report(explained: DataFrame) -> DataFrame:
    """The explained moves in report order: per period by unexplained size, then asset."""
    return explained.drop("epoch_t_1").orderBy("epoch_t", F.abs("breaks_nominal").desc(), "asset")


def break_watchlist(report: DataFrame) -> DataFrame:
    """Distinct (period, asset) with at least one break."""
    return report.where("is_break").select("epoch_t", "asset").distinct()


def ranked_breaks(explained: DataFrame) -> DataFrame:
    """Rank each period's explained moves by unexplained size, then asset, then position."""
    order = Window.partitionBy("epoch_t", "epoch_t_1").orderBy(F.abs("breaks_nominal").desc(), "asset", "position_t")
    return explained.select(
        "epoch_t", F.row_number().over(order).cast("int").alias("rank"), "asset", "breaks_nominal", "is_break"
    )


def break_streaks(watchlist: DataFrame, periods: DataFrame) -> DataFrame:
    """How long each flagged asset has been a break: consecutive flagged periods up to each one.

    Periods are numbered in ``epoch_t`` order (one row per snapshot, so the
    numbering runs over a small table); periods that share ``epoch_t`` count as
    one. Within an asset, flagged periods with
    consecutive numbers form one run ("gaps and islands": the period number
    minus the asset's own flag count is constant along a run). ``streak`` is
    the position in the run and ``since_epoch_t`` the period that opened it.
    """
    numbered = periods.select("epoch_t").distinct().select(
        "epoch_t", F.row_number().over(Window.orderBy("epoch_t")).cast("bigint").alias("period_no")
    )
    flagged = watchlist.select("epoch_t", "asset").distinct().join(numbered, "epoch_t")
    per_asset = Window.partitionBy("asset").orderBy("period_no")
    runs = flagged.withColumn("run", F.col("period_no") - F.row_number().over(per_asset))
    in_run = Window.partitionBy("asset", "run").orderBy("period_no")
    return runs.select(
        "epoch_t", "asset",
        F.row_number().over(in_run).cast("bigint").alias("streak"),
        F.first("epoch_t").over(in_run.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("since_epoch_t"),
    )

# Checking SQL (DuckDB) for moves, flows and breaks; builds on the period CTEs.
NET_FLOWS_CTE = """
net_flows AS (
  SELECT flow_id, flow_date, asset,
         coalesce(manual_earn_in_native + manual_stake_in_native, 0)
           - coalesce(bonus_earn_out_native + bonus_stake_out_native, 0) AS flow_native,
         coalesce(manual_earn_in_fiat + manual_stake_in_fiat, 0)
           - coalesce(bonus_earn_out_fiat + bonus_stake_out_fiat, 0) AS flow_fiat
  FROM reward_flows)
"""
FLOW_CTES = NET_FLOWS_CTE + """,
windowed_flows AS (
  SELECT p.epoch_t, p.epoch_t_1, f.* FROM periods p JOIN net_flows f
    ON CAST(f.flow_date AS TIMESTAMP) >= p.ts_t_1 AND CAST(f.flow_date AS TIMESTAMP) <= p.ts_t + INTERVAL 1 DAY),
expected AS (
  SELECT epoch_t, epoch_t_1, asset, sum(flow_native) AS flow_native, sum(flow_fiat) AS flow_fiat
  FROM windowed_flows GROUP BY epoch_t, epoch_t_1, asset),
moves AS (
  SELECT epoch_t, epoch_t_1, asset, diff_native_t, diff_native_t_1, diff_native_t - diff_native_t_1 AS delta_native,
         price_t, (diff_native_t - diff_native_t_1) * price_t AS delta_nominal, ts_t
  FROM aligned
  WHERE asset NOT IN ('EUR', 'FDUSD', 'USD', 'USDC', 'USDT')
    AND abs((diff_native_t - diff_native_t_1) * price_t) > 2000),
report AS (
  SELECT m.epoch_t, m.asset, m.diff_native_t AS position_t, m.diff_native_t_1 AS position_t_1, m.delta_native,
         m.delta_nominal, coalesce(e.flow_native, 0) AS in_out_flow,
         m.delta_native - coalesce(e.flow_native, 0) AS breaks_native,
         (m.delta_native - coalesce(e.flow_native, 0)) * m.price_t AS breaks_nominal, m.ts_t,
         abs((m.delta_native - coalesce(e.flow_native, 0)) * m.price_t) > 2000 AS is_break
  FROM moves m LEFT JOIN expected e
    ON e.epoch_t = m.epoch_t AND e.epoch_t_1 = m.epoch_t_1 AND e.asset = m.asset)
"""
LARGE_MOVES_SELECT = """
SELECT epoch_t, asset, diff_native_t, diff_native_t_1, delta_native, price_t, delta_nominal, ts_t FROM moves"""
THRESHOLD_BREAKS_SELECT = """
SELECT epoch_t, asset, diff_native_t, diff_native_t_1, true AS breaks,
       diff_native_t - diff_native_t_1 AS break_native, (diff_native_t - diff_native_t_1) * price_t AS break_nominal, ts_t
FROM aligned WHERE abs((diff_native_t - diff_native_t_1) * price_t) > 2000"""
DAILY_NET_FLOWS_SQL = f"WITH {NET_FLOWS_CTE} SELECT * FROM net_flows"
EXPECTED_FLOWS_SELECT = "SELECT epoch_t, asset, flow_native, flow_fiat FROM expected"
NET_REWARD_INCOME_SELECT = """
SELECT p.epoch_t, coalesce(sum(w.flow_fiat), 0) AS net_income_fiat
FROM periods p LEFT JOIN windowed_flows w ON w.epoch_t = p.epoch_t AND w.epoch_t_1 = p.epoch_t_1
GROUP BY p.epoch_t, p.epoch_t_1"""
BREAKS_REPORT_SELECT = "SELECT * FROM report"
BREAK_WATCHLIST_SELECT = "SELECT DISTINCT epoch_t, asset FROM report WHERE is_break"
RANKED_BREAKS_SELECT = """
SELECT epoch_t, CAST(row_number() OVER (PARTITION BY epoch_t ORDER BY abs(breaks_nominal) DESC, asset, position_t)
       AS INTEGER) AS rank, asset, breaks_nominal, is_break FROM report"""
REWARD_FLOWS_WINDOW_SQL = """
SELECT flow_id, flow_date, asset, program,
       manual_earn_in_native AS earn_in, manual_stake_in_native AS stake_in,
       bonus_earn_out_native AS earn_out, bonus_stake_out_native AS stake_out,
       manual_earn_in_fiat AS earn_in_fiat, manual_stake_in_fiat AS stake_in_fiat,
       bonus_earn_out_fiat AS earn_out_fiat, bonus_stake_out_fiat AS stake_out_fiat, loaded_at
FROM reward_flows
WHERE CAST(flow_date AS TIMESTAMP) BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-04-01 00:00:00'"""


def _flow_sql(select: str) -> str:
    from deskrecon.operators.periods import PERIOD_CTES
    from deskrecon.operators.snapshots import SNAPSHOT_CTES

    return f"WITH {SNAPSHOT_CTES}, {PERIOD_CTES}, {FLOW_CTES} {select}"


LARGE_MOVES_SQL = _flow_sql(LARGE_MOVES_SELECT)
THRESHOLD_BREAKS_SQL = _flow_sql(THRESHOLD_BREAKS_SELECT)
EXPECTED_FLOWS_SQL = _flow_sql(EXPECTED_FLOWS_SELECT)
NET_REWARD_INCOME_SQL = _flow_sql(NET_REWARD_INCOME_SELECT)
BREAKS_REPORT_SQL = _flow_sql(BREAKS_REPORT_SELECT)
BREAK_WATCHLIST_SQL = _flow_sql(BREAK_WATCHLIST_SELECT)
RANKED_BREAKS_SQL = _flow_sql(RANKED_BREAKS_SELECT)
BREAK_STREAKS_SQL = _flow_sql("""
, numbered AS (SELECT epoch_t, row_number() OVER (ORDER BY epoch_t) AS n FROM periods),
flagged AS (
  SELECT w.epoch_t, w.asset, p.n, p.n - row_number() OVER (PARTITION BY w.asset ORDER BY p.n) AS run
  FROM (SELECT DISTINCT epoch_t, asset FROM report WHERE is_break) w JOIN numbered p ON p.epoch_t = w.epoch_t)
SELECT epoch_t, asset, row_number() OVER (PARTITION BY asset, run ORDER BY n) AS streak,
       first_value(epoch_t) OVER (PARTITION BY asset, run ORDER BY n) AS since_epoch_t
FROM flagged""")
