"""Income of the trading and yield accounts and the desk's stable balances.

Account profits read the raw, uncorrected snapshot rows: a per-epoch sum is
aggregated once (partial aggregation before the shuffle, one row per epoch
after it) and then looked up at both ends of every period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskrecon.config import DEFAULT_CONFIG, DeskConfig
from deskrecon.functions.columns import divide, nan_to_null, zero_if_missing
from deskrecon.operators.periods import executed_rfqs_in_periods, funding_fees_in_periods


def epoch_figures(positions: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every per-snapshot figure the income reports need, from one pass over the raw rows.

    One row per distinct epoch. Sums treat null and NaN values as 0 but are
    null when the epoch has no matching row at all; the EUR rows of the bank,
    client and custody accounts are counted and their value kept, so the
    bank surplus can tell a missing or doubled row from a value.
    """
    acct, asset = F.col("account"), F.col("asset")
    nd, pend = zero_if_missing("nominal_difference"), zero_if_missing("nominal_pending")
    si, yf = acct == F.lit(cfg.trading_account), acct == F.lit(cfg.yield_account)
    settle = asset == F.lit(cfg.settlement_asset)
    stable = asset.isin(list(cfg.stables))
    eur = asset == F.lit(cfg.base_currency)

    def eur_stats(account: str, value: str, prefix: str) -> list[Column]:
        hit = eur & (acct == F.lit(account))
        return [
            F.count_if(hit).alias(f"{prefix}_rows"),
            F.max(F.when(hit, nan_to_null(value))).alias(f"{prefix}_value"),
        ]

    return positions.groupBy("epoch").agg(
        F.sum(F.when(si, nd)).alias("si_nd"),
        F.sum(F.when(yf, nd)).alias("yf_nd"),
        F.sum(F.when(si & settle, nd)).alias("si_settle_nd"),
        F.sum(F.when(si & settle, pend)).alias("si_settle_pend"),
        F.sum(F.when(si & stable, nd)).alias("si_stable"),
        F.sum(F.when(yf & stable, nd)).alias("yf_stable"),
        *eur_stats(cfg.bank_account, "current_quantity", "bank"),
        *eur_stats(cfg.client_account, "desired_quantity", "client"),
        *eur_stats(cfg.custody_account, "desired_quantity", "custody"),
    )


def _at_both_ends(periods: DataFrame, figures: DataFrame, cols: list[str]) -> DataFrame:
    """Each period with the figures of its later (``_t``) and earlier (``_t_1``) snapshot; missing sums are 0."""
    later = figures.select(F.col("epoch").alias("epoch_t"), *[F.col(c).alias(f"{c}_t") for c in cols])
    earlier = figures.select(F.col("epoch").alias("epoch_t_1"), *[F.col(c).alias(f"{c}_t_1") for c in cols])
    out = periods.select("epoch_t", "epoch_t_1").join(later, "epoch_t", "left").join(earlier, "epoch_t_1", "left")
    return out.fillna(0.0, subset=[f"{c}{e}" for c in cols for e in ("_t", "_t_1")])


def account_pnl(figures: DataFrame, periods: DataFrame, column: str, name: str) -> DataFrame:
    """Change of an account's summed ``nominal_difference`` over each period (all assets)."""
    both = _at_both_ends(periods, figures, [column])
    return both.select("epoch_t", "epoch_t_1", (F.col(f"{column}_t") - F.col(f"{column}_t_1")).alias(name))


def trading_account_pnl(figures: DataFrame, periods: DataFrame) -> DataFrame:
    """Profit of the trading account: change of its summed nominal difference."""
    return account_pnl(figures, periods, "si_nd", "si_pnl")


def yield_account_pnl(figures: DataFrame, periods: DataFrame) -> DataFrame:
    """Profit of the yield account: change of its summed nominal difference."""
    return account_pnl(figures, periods, "yf_nd", "yf_pnl")


def settlement_asset_pnl(figures: DataFrame, periods: DataFrame, symmetric_pending: bool = False) -> DataFrame:
    """Change of the trading account's settlement-asset balance over each period.

    Pending amounts count at the later end only; ``symmetric_pending=True``
    counts them at both ends.
    """
    both = _at_both_ends(periods, figures, ["si_settle_nd", "si_settle_pend"])
    earlier = F.col("si_settle_nd_t_1") + (F.col("si_settle_pend_t_1") if symmetric_pending else F.lit(0.0))
    later = F.col("si_settle_nd_t") + F.col("si_settle_pend_t")
    return both.select("epoch_t", "epoch_t_1", (later - earlier).alias("si_usdt_pnl"))


def _per_period_total(periods: DataFrame, assigned: DataFrame, value: str, name: str) -> DataFrame:
    totals = assigned.groupBy("epoch_t", "epoch_t_1").agg(F.sum(value).alias(name))
    return periods.select("epoch_t", "epoch_t_1").join(totals, ["epoch_t", "epoch_t_1"], "left").select(
        "epoch_t", "epoch_t_1", F.coalesce(F.col(name), F.lit(0.0)).alias(name)
    )


def traded_volume(
    rfqs: DataFrame, periods: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG, once: bool = False,
) -> DataFrame:
    """Quote volume of accepted RFQs executed in ``[ts_t_1, ts_t]``; both sides count positive."""
    assigned = executed_rfqs_in_periods(rfqs.select("accepted_at", "executed_at", "quote_quantity"), periods, cfg, once)
    return _per_period_total(periods, assigned, "quote_quantity", "volume")


def volume_profit_band(volume: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """A rough profit band of 0.8% to 1.0% of executed quote volume."""
    v = F.col("volume")
    return volume.select(
        "epoch_t", "epoch_t_1", "volume",
        (v * F.lit(cfg.profit_band_low) * F.lit(0.01)).alias("profit_low"),
        (v * F.lit(cfg.profit_band_high) * F.lit(0.01)).alias("profit_high"),
    )


def funding_income(
    ledger: DataFrame, periods: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG, once: bool = False,
) -> DataFrame:
    """Sum of settlement-asset funding fees strictly inside each period."""
    assigned = funding_fees_in_periods(ledger.select("ts", "asset", "sub_type", "quantity"), periods, cfg, once)
    return _per_period_total(periods, assigned, "quantity", "funding_income")


def stable_balances(figures: DataFrame, fx: DataFrame) -> DataFrame:
    """Stable-asset ``nominal_difference`` of the trading and yield accounts per snapshot.

    Null or NaN values count 0, but a balance is null when the epoch has no
    such row at all. The ``_over_fx`` columns divide by the snapshot's FX rate.
    """
    out = figures.join(fx.select("epoch", "fx"), "epoch", "left")
    return out.select(
        "epoch", "si_stable", "yf_stable",
        divide("si_stable", "fx").alias("si_stable_over_fx"), divide("yf_stable", "fx").alias("yf_stable_over_fx"),
    )


def bank_surplus(figures: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """EUR held at the bank minus what the client account is owed, per snapshot.

    The client account is ``CLIENT`` when the epoch has such an EUR row, else
    the custody account. The figure is null when either row is missing, when
    an account has more than one EUR row, or when a used value is null or NaN.
    """
    chosen, surplus = bank_surplus_columns(cfg)
    return figures.select("epoch", chosen.alias("client_account"), surplus.alias("bank_surplus"))


def bank_surplus_columns(cfg: DeskConfig = DEFAULT_CONFIG) -> tuple[Column, Column]:
    """The client account used and the bank surplus, as expressions over ``epoch_figures`` columns."""
    use_client = F.col("client_rows") > 0
    use_custody = F.col("custody_rows") > 0
    chosen = F.when(use_client, F.lit(cfg.client_account)).when(use_custody, F.lit(cfg.custody_account))
    rows = F.when(use_client, F.col("client_rows")).otherwise(F.col("custody_rows"))
    owed = F.when(use_client, F.col("client_value")).otherwise(F.col("custody_value"))
    return chosen, F.when((F.col("bank_rows") == 1) & (rows == 1), F.col("bank_value") - owed)


def funding_fees_scan(ledger: DataFrame, t_1, t, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Settlement-asset funding fees with ``t_1 < ts < t`` (both ends open), all columns.

    Asset and sub type match exactly, so ``funding_fee`` is left out; the
    booking time does not matter.
    """
    lo, hi = F.lit(t_1).cast("timestamp_ntz"), F.lit(t).cast("timestamp_ntz")
    return ledger.where(
        (F.col("asset") == F.lit(cfg.settlement_asset)) & (F.col("sub_type") == F.lit(cfg.fee_sub_type))
        & (F.col("ts") > lo) & (F.col("ts") < hi)
    )


# Checking SQL (DuckDB) for the income reports; builds on the period CTEs.
ACCOUNT_PNL_SELECT = """
SELECT p.epoch_t, coalesce(a.s, 0) - coalesce(b.s, 0) AS {name}
FROM periods p
LEFT JOIN (SELECT epoch, sum(CASE WHEN (CAST(nominal_difference AS VARCHAR) LIKE '%nan') THEN 0 ELSE coalesce(nominal_difference, 0) END) AS s
           FROM recon_positions WHERE account = '{account}' GROUP BY epoch) a ON a.epoch = p.epoch_t
LEFT JOIN (SELECT epoch, sum(CASE WHEN (CAST(nominal_difference AS VARCHAR) LIKE '%nan') THEN 0 ELSE coalesce(nominal_difference, 0) END) AS s
           FROM recon_positions WHERE account = '{account}' GROUP BY epoch) b ON b.epoch = p.epoch_t_1"""
TRADING_PNL_SELECT = ACCOUNT_PNL_SELECT.format(name="si_pnl", account="SI")
YIELD_PNL_SELECT = ACCOUNT_PNL_SELECT.format(name="yf_pnl", account="YIELD_FARM")
SETTLEMENT_PNL_SELECT = """
SELECT p.epoch_t, (coalesce(a.nd, 0) + coalesce(a.pend, 0)) - coalesce(b.nd, 0) AS si_usdt_pnl
FROM periods p
LEFT JOIN usdt_sums a ON a.epoch = p.epoch_t LEFT JOIN usdt_sums b ON b.epoch = p.epoch_t_1"""
USDT_SUMS_CTE = """
usdt_sums AS (
  SELECT epoch,
         sum(CASE WHEN (CAST(nominal_difference AS VARCHAR) LIKE '%nan') THEN 0 ELSE coalesce(nominal_difference, 0) END) AS nd,
         sum(CASE WHEN (CAST(nominal_pending AS VARCHAR) LIKE '%nan') THEN 0 ELSE coalesce(nominal_pending, 0) END) AS pend
  FROM recon_positions WHERE account = 'SI' AND asset = 'USDT' GROUP BY epoch)
"""
TRADED_VOLUME_SELECT = """
SELECT p.epoch_t, coalesce(sum(q.quote_quantity), 0) AS volume
FROM periods p LEFT JOIN quote_requests q
  ON q.accepted_at IS NOT NULL AND q.executed_at >= p.ts_t_1 AND q.executed_at <= p.ts_t
GROUP BY p.epoch_t, p.epoch_t_1"""
VOLUME_PROFIT_BAND_SELECT = f"""
SELECT epoch_t, volume, volume * 0.8 * 0.01 AS profit_low, volume * 1.0 * 0.01 AS profit_high
FROM ({TRADED_VOLUME_SELECT}) v"""
FUNDING_INCOME_SELECT = """
SELECT p.epoch_t, coalesce(sum(m.quantity), 0) AS funding_income
FROM periods p LEFT JOIN ledger_mutations m
  ON m.asset = 'USDT' AND m.sub_type = 'FUNDING_FEE' AND m.ts > p.ts_t_1 AND m.ts < p.ts_t
GROUP BY p.epoch_t, p.epoch_t_1"""
STABLE_CTES = """
stable_sums AS (
  SELECT e.epoch,
         sum(CASE WHEN (CAST(r.nominal_difference AS VARCHAR) LIKE '%nan') THEN 0 ELSE coalesce(r.nominal_difference, 0) END)
           FILTER (WHERE r.account = 'SI') AS si_stable,
         sum(CASE WHEN (CAST(r.nominal_difference AS VARCHAR) LIKE '%nan') THEN 0 ELSE coalesce(r.nominal_difference, 0) END)
           FILTER (WHERE r.account = 'YIELD_FARM') AS yf_stable
  FROM epochs e LEFT JOIN recon_positions r
    ON r.epoch = e.epoch AND r.asset IN ('EUR', 'FDUSD', 'USD', 'USDC', 'USDT')
  GROUP BY e.epoch),
stables AS (
  SELECT s.epoch, s.si_stable, s.yf_stable, s.si_stable / nullif(f.fx, 0) AS si_stable_over_fx,
         s.yf_stable / nullif(f.fx, 0) AS yf_stable_over_fx
  FROM stable_sums s LEFT JOIN fx f ON f.epoch = s.epoch),
eur_stats AS (
  SELECT epoch,
         count(*) FILTER (WHERE account = 'BANK') AS bank_rows,
         max(CASE WHEN (CAST(current_quantity AS VARCHAR) LIKE '%nan') THEN NULL ELSE current_quantity END) FILTER (WHERE account = 'BANK') AS bank_value,
         count(*) FILTER (WHERE account = 'CLIENT') AS client_rows,
         max(CASE WHEN (CAST(desired_quantity AS VARCHAR) LIKE '%nan') THEN NULL ELSE desired_quantity END) FILTER (WHERE account = 'CLIENT') AS client_value,
         count(*) FILTER (WHERE account = 'CLIENT_CUSTODY') AS custody_rows,
         max(CASE WHEN (CAST(desired_quantity AS VARCHAR) LIKE '%nan') THEN NULL ELSE desired_quantity END) FILTER (WHERE account = 'CLIENT_CUSTODY') AS custody_value
  FROM recon_positions WHERE asset = 'EUR' GROUP BY epoch),
bank AS (
  SELECT e.epoch,
         CASE WHEN s.client_rows > 0 THEN 'CLIENT' WHEN s.custody_rows > 0 THEN 'CLIENT_CUSTODY' END AS client_account,
         CASE WHEN s.bank_rows = 1 AND s.client_rows > 0 AND s.client_rows = 1 THEN s.bank_value - s.client_value
              WHEN s.bank_rows = 1 AND NOT s.client_rows > 0 AND s.custody_rows = 1 THEN s.bank_value - s.custody_value
         END AS bank_surplus
  FROM epochs e LEFT JOIN eur_stats s ON s.epoch = e.epoch)
"""
STABLE_BALANCES_SELECT = "SELECT * FROM stables"
BANK_SURPLUS_SELECT = "SELECT * FROM bank"
INCOME_STATEMENT_SELECT = f"""
SELECT p.epoch_t_1, p.epoch_t, p.ts_t_1, p.ts_t, si.si_pnl, su.si_usdt_pnl, yf.yf_pnl, fi.funding_income, tv.volume,
       ni.net_income_fiat,
       s1.si_stable AS si_stable_t, s1.yf_stable AS yf_stable_t, b1.bank_surplus AS bank_surplus_t,
       s0.si_stable AS si_stable_t_1, s0.yf_stable AS yf_stable_t_1, b0.bank_surplus AS bank_surplus_t_1,
       s1.si_stable / nullif(p.fx_t, 0) AS si_stable_t_over_fx, s1.yf_stable / nullif(p.fx_t, 0) AS yf_stable_t_over_fx,
       b1.bank_surplus / nullif(p.fx_t, 0) AS bank_surplus_t_over_fx,
       s0.si_stable / nullif(p.fx_t_1, 0) AS si_stable_t_1_over_fx, s0.yf_stable / nullif(p.fx_t_1, 0) AS yf_stable_t_1_over_fx,
       b0.bank_surplus / nullif(p.fx_t_1, 0) AS bank_surplus_t_1_over_fx
FROM periods p
LEFT JOIN ({TRADING_PNL_SELECT}) si ON si.epoch_t = p.epoch_t
LEFT JOIN ({SETTLEMENT_PNL_SELECT}) su ON su.epoch_t = p.epoch_t
LEFT JOIN ({YIELD_PNL_SELECT}) yf ON yf.epoch_t = p.epoch_t
LEFT JOIN ({FUNDING_INCOME_SELECT}) fi ON fi.epoch_t = p.epoch_t
LEFT JOIN ({TRADED_VOLUME_SELECT}) tv ON tv.epoch_t = p.epoch_t
LEFT JOIN (SELECT p.epoch_t, coalesce(sum(w.flow_fiat), 0) AS net_income_fiat
           FROM periods p LEFT JOIN windowed_flows w ON w.epoch_t = p.epoch_t AND w.epoch_t_1 = p.epoch_t_1
           GROUP BY p.epoch_t, p.epoch_t_1) ni ON ni.epoch_t = p.epoch_t
LEFT JOIN stables s1 ON s1.epoch = p.epoch_t LEFT JOIN stables s0 ON s0.epoch = p.epoch_t_1
LEFT JOIN bank b1 ON b1.epoch = p.epoch_t LEFT JOIN bank b0 ON b0.epoch = p.epoch_t_1"""
FUNDING_FEES_WINDOW_SQL = """
SELECT * FROM ledger_mutations
WHERE asset = 'USDT' AND sub_type = 'FUNDING_FEE'
  AND ts > TIMESTAMP '2025-01-01 00:00:00' AND ts < TIMESTAMP '2025-04-01 00:00:00'"""


def _income_sql(select: str) -> str:
    from deskrecon.operators.breaks import FLOW_CTES
    from deskrecon.operators.periods import PERIOD_CTES
    from deskrecon.operators.snapshots import SNAPSHOT_CTES

    return f"WITH {SNAPSHOT_CTES}, {PERIOD_CTES}, {FLOW_CTES}, {USDT_SUMS_CTE}, {STABLE_CTES} {select}"


TRADING_ACCOUNT_PNL_SQL = _income_sql(TRADING_PNL_SELECT)
YIELD_ACCOUNT_PNL_SQL = _income_sql(YIELD_PNL_SELECT)
SETTLEMENT_ASSET_PNL_SQL = _income_sql(SETTLEMENT_PNL_SELECT)
TRADED_VOLUME_SQL = _income_sql(TRADED_VOLUME_SELECT)
VOLUME_PROFIT_BAND_SQL = _income_sql(VOLUME_PROFIT_BAND_SELECT)
FUNDING_INCOME_SQL = _income_sql(FUNDING_INCOME_SELECT)
STABLE_BALANCES_SQL = _income_sql(STABLE_BALANCES_SELECT)
BANK_SURPLUS_SQL = _income_sql(BANK_SURPLUS_SELECT)
INCOME_STATEMENT_SQL = _income_sql(INCOME_STATEMENT_SELECT)
