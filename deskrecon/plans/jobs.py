"""Runnable jobs: each takes a session and the folder of input tables.

Every function here reads the tables below ``root``, runs one report of the
desk and returns its DataFrame, shaped as the report's consumers expect.
Parameters that the desk normally fixes (windows, cut-offs, run time) are
keyword arguments with the desk's defaults. Period reports run over every
pair of consecutive snapshots unless ``pairs`` names the
``(epoch_t_1, epoch_t)`` pairs to reconcile; those need not be adjacent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskrecon.config import DEFAULT_CONFIG, DeskConfig
from deskrecon.functions.joins import written_once
from deskrecon.operators import (
    attribution, audit, breaks, checks, explanations, history, income, inventory, moves, periods, quotes, snapshots,
    trades, transfers,
)
from deskrecon.plans import kept_history
from deskrecon.plans.desk import Desk, daily_bucket_overview as _daily_overview
from deskrecon.session import checkpoint_dir, run_folder
from deskrecon.sources import files
from deskrecon.sources.tables import Tables, ddl

# Reporting span of the desk's daily cut-offs and the default scan windows.
SPAN_START, SPAN_END = "2024-01-01", "2025-12-31"
WINDOW_START, WINDOW_END = "2025-01-01 00:00:00", "2025-04-01 00:00:00"
# Run time stamped on the rows of a monitor run into a fresh folder when the caller gives none.
DEFAULT_AS_OF = "2026-01-01 00:00:00"


def _desk(spark: SparkSession, root: str, cfg: DeskConfig = DEFAULT_CONFIG, **kw) -> Desk:
    return Desk.at(spark, root, cfg, **kw)


def _period_cols(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("epoch_t", *cols)


# --- snapshots -----------------------------------------------------------------
def snapshot_audit(spark, root):
    """Snapshot rows that would distort a reconciliation, with the fault of each."""
    return audit.snapshot_faults(Tables(spark, root).positions)


def normalize_positions(spark, root):
    """Snapshot rows reduced to the twelve columns the reconciliation uses, NaN measures as null."""
    return _desk(spark, root).normalized


def held_vs_required(spark, root):
    """Summed held and required quantity per snapshot asset group, side by side."""
    return snapshots.held_vs_required(_desk(spark, root).normalized)


def value_positions(spark, root):
    """Netted positions with the own position in units and at the snapshot price."""
    return snapshots.value_positions(snapshots.held_vs_required(_desk(spark, root).normalized))


def net_positions(spark, root):
    """Every asset netted over all accounts per snapshot, with the number of price/time groups."""
    return _desk(spark, root).net


def corrections_scan(spark, root):
    """All manual corrections, with the native difference named ``diff_native``."""
    return _desk(spark, root).corrections


def apply_corrections(spark, root):
    """Netted snapshot rows overwritten by their latest non-null manual corrections."""
    d = _desk(spark, root)
    return snapshots.apply_corrections(d.net, d.corrections)


def corrected_snapshots(spark, root):
    """The reconciliation's base table: cleaned, netted, valued and corrected snapshots."""
    return _desk(spark, root).corrected


def unmatched_corrections(spark, root):
    """Manual corrections that change nothing, with the reason (unknown epoch or asset)."""
    d = _desk(spark, root)
    return snapshots.unmatched_corrections(d.corrections, d.net)


def snapshot_times(spark, root):
    """The time of each snapshot, from its first row in asset order."""
    return _desk(spark, root).times


def snapshot_fx(spark, root):
    """The EUR/USD rate of each snapshot, null when its EUR row is missing or ambiguous."""
    return _desk(spark, root).fx


def _greatest_epochs(positions: DataFrame, n: int) -> list[int]:
    rows = positions.select("epoch").distinct().orderBy(F.col("epoch").desc()).limit(n).collect()
    return [r[0] for r in rows]


def snapshot_by_epoch(spark, root, epochs: list[int] | None = None):
    """Rows of the given epochs; by default the two latest snapshots."""
    positions = Tables(spark, root).positions
    wanted = _greatest_epochs(positions, 2) if epochs is None else epochs
    return snapshots.snapshot_by_epoch(positions, wanted)


def snapshot_sorted(spark, root, epoch: int | None = None):
    """One snapshot in asset order; by default the latest."""
    positions = Tables(spark, root).positions
    chosen = _greatest_epochs(positions, 1)[0] if epoch is None else epoch
    return snapshots.snapshot_sorted(positions, chosen)


def snapshot_as_of(spark, root, start: str = SPAN_START, end: str = SPAN_END, hour: int = DEFAULT_CONFIG.cutoff_hour):
    """The snapshot in force at ``hour``:00 of every day from ``start`` to ``end``."""
    positions = Tables(spark, root).positions
    return snapshots.snapshot_as_of(positions, snapshots.daily_cutoffs(spark, start, end, hour))


# --- periods and attribution ---------------------------------------------------
def consecutive_periods(spark, root):
    """Every snapshot paired with the one before it, with both times and FX rates."""
    return _desk(spark, root).periods


def align_snapshots(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Each asset's corrected position at both ends of every period (missing end as zero)."""
    return _desk(spark, root, pairs=pairs).aligned


def asset_appearances(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Assets that appear or vanish between the two ends of every period."""
    return periods.asset_appearances(_desk(spark, root, pairs=pairs).aligned)


def period_corrections(spark, root, pairs: list[tuple[int, int]] | None = None):
    """The manual corrections that touch either end of every period."""
    d = _desk(spark, root, pairs=pairs)
    return periods.period_corrections(d.periods, d.corrections, d.cfg)


def events_in_periods(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Executed RFQs, funding fees and reward flows assigned to every period they fall in."""
    d = _desk(spark, root, pairs=pairs)
    t = d.tables
    return periods.events_in_periods(d.periods, t.rfqs, t.ledger, t.reward_flows, d.cfg)


def asset_buckets(spark, root):
    """Corrected snapshot rows tagged with their overlapping asset buckets."""
    return attribution.asset_buckets(_desk(spark, root).corrected)


def equity(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Own equity per bucket at both ends of every period, the lagged equity and the change."""
    return attribution.equity(_desk(spark, root, pairs=pairs).metrics)


def long_short_exposure(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Long and short own exposure per bucket at the later end of every period."""
    return attribution.long_short_exposure(_desk(spark, root, pairs=pairs).metrics)


def equity_attribution(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Each bucket's equity change split into price, position, FX and market effects."""
    return attribution.equity_attribution(_desk(spark, root, pairs=pairs).metrics)


def aum(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Gross holdings value per bucket at both ends of every period and its change."""
    return attribution.aum(_desk(spark, root, pairs=pairs).metrics)


def bucket_overview(spark, root, pairs: list[tuple[int, int]] | None = None):
    """The ten whole-number equity metrics per bucket, for every period (or the given pairs)."""
    return _desk(spark, root, pairs=pairs).overview


def daily_bucket_overview(spark, root, start: str | None = None, end: str | None = None):
    """The equity overview day by day, on the snapshots in force at the daily cut-off."""
    return _daily_overview(_desk(spark, root), start, end)


def overview_restatements(spark, root):
    """The equity overview of every period as it was known on each day that changed it."""
    d = _desk(spark, root)
    return moves.overview_restatements(d.net, d.tables.corrections, d.periods, d.cfg)


# --- breaks ----------------------------------------------------------------
def large_moves(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Crypto position changes worth more than the break threshold, per period."""
    d = _desk(spark, root, pairs=pairs)
    return breaks.large_moves(d.aligned, d.cfg)


def threshold_breaks(spark, root, threshold: float = DEFAULT_CONFIG.break_threshold,
                     pairs: list[tuple[int, int]] | None = None):
    """Aligned positions (all assets) whose valued change exceeds ``threshold``."""
    return breaks.threshold_breaks(_desk(spark, root, pairs=pairs).aligned, threshold)


def reward_flows_scan(spark, root, start: str = WINDOW_START, end: str = WINDOW_END):
    """Reward flows cut to the closed date window, with short leg names."""
    return breaks.reward_flows_scan(Tables(spark, root).reward_flows, start, end)


def daily_net_flows(spark, root):
    """Net expected native and fiat flow of every reward-flow row."""
    return _desk(spark, root).net_flows


def expected_flows(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Net expected reward flow per asset over each period's window."""
    return _desk(spark, root, pairs=pairs).expected_flows.select("epoch_t", "asset", "flow_native", "flow_fiat")


def net_reward_income(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Total net fiat reward income over each period's window."""
    d = _desk(spark, root, pairs=pairs)
    return _period_cols(breaks.net_reward_income(d.net_flows, d.periods, d.cfg), "net_income_fiat")


def breaks_report(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Large crypto moves netted against expected flows, flagged when still above the threshold."""
    return _desk(spark, root, pairs=pairs).breaks_report


def break_watchlist(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Assets that remain breaks after expected flows, per period."""
    return _desk(spark, root, pairs=pairs).watchlist


def break_streaks(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Consecutive periods each flagged asset has been a break, for every flagged period."""
    d = _desk(spark, root, pairs=pairs)
    return breaks.break_streaks(d.watchlist, d.periods)


def ranked_breaks(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Each period's large moves ranked by their unexplained residual."""
    return breaks.ranked_breaks(_desk(spark, root, pairs=pairs).explained_moves)


def break_explanations(spark, root, pairs: list[tuple[int, int]] | None = None):
    """The fewest ledger mutations that add up to what every break leaves unexplained."""
    d = _desk(spark, root, pairs=pairs)
    return explanations.break_explanations(d.explained_moves, d.tables.ledger, d.periods, d.cfg)


def unusual_moves(spark, root):
    """Every crypto position move, with how rare its size is among the asset's earlier moves."""
    return moves.unusual_moves(position_series(spark, root))


# --- income ----------------------------------------------------------------
def trading_account_pnl(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Profit of the trading account over each period."""
    d = _desk(spark, root, pairs=pairs)
    return _period_cols(income.trading_account_pnl(d.figures, d.periods), "si_pnl")


def yield_account_pnl(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Profit of the yield account over each period."""
    d = _desk(spark, root, pairs=pairs)
    return _period_cols(income.yield_account_pnl(d.figures, d.periods), "yf_pnl")


def settlement_asset_pnl(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Move of the trading account's settlement-asset balance over each period."""
    d = _desk(spark, root, pairs=pairs)
    return _period_cols(income.settlement_asset_pnl(d.figures, d.periods), "si_usdt_pnl")


def traded_volume(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Quote volume of the RFQs executed within each period."""
    return _period_cols(_desk(spark, root, pairs=pairs).volume, "volume")


def volume_profit_band(spark, root, pairs: list[tuple[int, int]] | None = None):
    """A rough trading-profit band per period from executed quote volume."""
    d = _desk(spark, root, pairs=pairs)
    return _period_cols(income.volume_profit_band(d.volume, d.cfg), "volume", "profit_low", "profit_high")


def funding_income(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Funding fees booked strictly inside each period."""
    d = _desk(spark, root, pairs=pairs)
    return _period_cols(income.funding_income(d.tables.ledger, d.periods, d.cfg), "funding_income")


def stable_balances(spark, root):
    """Stable balances of the trading and yield accounts per snapshot, raw and over FX."""
    return _desk(spark, root).stable_balances


def bank_surplus(spark, root):
    """EUR held at the bank beyond what clients are owed, per snapshot."""
    return _desk(spark, root).bank_surplus


def income_statement(spark, root, pairs: list[tuple[int, int]] | None = None):
    """One income row per period: profits, funding and reward income, volume and balances."""
    return _desk(spark, root, pairs=pairs).income_statement()


def income_by_month(spark, root):
    """What each calendar month earned, and the stable balances at its end."""
    return _desk(spark, root).income_by_month()


def ledger_reconciliation(spark, root, pairs: list[tuple[int, int]] | None = None):
    """Balance changes of every account that the booked mutations do not explain."""
    d = _desk(spark, root, pairs=pairs)
    return audit.ledger_reconciliation(d.positions, d.tables.ledger, d.periods, d.cfg)


def transfer_pairs(spark, root):
    """Both legs of every transfer between own accounts, and the snapshot that fell between them."""
    d = _desk(spark, root)
    return transfers.transfer_pairs(d.tables.ledger, d.times)


def quote_spreads(spark, root):
    """How far executed client quotes lay from the market price of their moment."""
    t = Tables(spark, root)
    return trades.quote_spreads(t.rfqs, t.price_ticks)


def realized_profit(spark, root):
    """What executed quotes earned, with sales matched to purchases first in, first out."""
    return trades.realized_profit(Tables(spark, root).rfqs)


def quote_paths(spark, root):
    """How far client quotes get and how fast, by month and asset."""
    t = Tables(spark, root)
    return quotes.quote_paths(t.rfq_events, t.rfqs)


def funding_fees_scan(spark, root, t_1: str = WINDOW_START, t: str = WINDOW_END):
    """Settlement-asset funding fees booked strictly inside the window."""
    return income.funding_fees_scan(Tables(spark, root).ledger, t_1, t)


# --- inventory ---------------------------------------------------------------
def open_rfqs_scan(spark, root):
    """Every open RFQ: accepted and not yet executed."""
    return _desk(spark, root).open_rfqs


def executed_rfqs_scan(spark, root, start: str = WINDOW_START, end: str = WINDOW_END):
    """Accepted RFQs executed within the closed window."""
    return inventory.executed_rfqs_scan(Tables(spark, root).rfqs, start, end)


def one_rfq_per_asset(spark, root):
    """One representative open RFQ per asset (smallest id)."""
    return inventory.one_rfq_per_asset(_desk(spark, root).open_rfqs)


def asset_baskets(spark, root):
    """Open RFQs grouped into one basket per asset."""
    return inventory.asset_baskets(_desk(spark, root).open_rfqs)


def latest_prices(spark, root):
    """The current price of every trading pair from the price feed."""
    return _desk(spark, root).latest_prices


def net_open_delta(spark, root):
    """Net open quote value per asset: BUY minus SELL."""
    return inventory.net_open_delta(_desk(spark, root).open_inventory)


def net_vwap(spark, root):
    """Net volume-weighted price of each asset's open inventory."""
    return inventory.net_vwap(_desk(spark, root).open_inventory)


def mark_prices(spark, root):
    """Each open asset's latest EUR price, 0 when it has none."""
    d = _desk(spark, root)
    return inventory.mark_prices(d.open_inventory, d.latest_prices, d.cfg)


def resolve_limits(spark, root):
    """Each open asset's PnL and delta limits, with the desk defaults."""
    d = _desk(spark, root)
    return inventory.resolve_limits(d.open_inventory, d.tables.limits, d.cfg)


def unrealized_pnl(spark, root):
    """Unrealized P&L in percent of each asset's open inventory, or flat."""
    return _desk(spark, root).monitor().select("asset", "current_pnl", "status")


def classify_alerts(spark, root):
    """Each open asset's alert class against its limits."""
    return _desk(spark, root).monitor().select("asset", "alert")


def alert_messages(spark, root):
    """Title, message and priority of every limit breach."""
    return inventory.alert_messages(_desk(spark, root).monitor())


def limit_calibration(spark, root):
    """How often the present limits would have alerted at all past checks, and limits that would alert rarely."""
    t = Tables(spark, root)
    return checks.limit_calibration(t.rfqs, t.price_ticks, t.limits)


def inventory_monitor(spark, root, as_of: str | datetime | None = None, out: str | None = None):
    """One monitor run: measure, mark and classify every asset, then record it.

    Non-flat assets are appended to ``<out>/open_inventory`` with the run time
    and alerts to ``<out>/alerts``; flat assets go to neither. ``out``
    defaults to a fresh folder under the session's checkpoint folder. A run
    into a named folder needs its own ``as_of``.
    """
    as_of = _run_time(as_of, out)
    target = out or run_folder(spark, "inventory_monitor")
    monitor = _desk(spark, root).monitor()
    checkpoint_dir(spark)
    monitor = monitor.checkpoint()  # one row per asset, written and returned alike
    run = _run_key(as_of)
    files.append_run(inventory.inventory_rows(monitor, as_of), f"{target}/open_inventory", run)
    files.append_run(inventory.alert_rows(monitor, as_of), f"{target}/alerts", run)
    return monitor


def _run_time(as_of, out: str | None):
    # The run time names a run in its table, so two runs that share a default would replace each other.
    if as_of is None and out is not None:
        raise ValueError("a run into a named folder needs its run time: pass as_of")
    return DEFAULT_AS_OF if as_of is None else as_of


def _run_key(as_of) -> str:
    moment = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))
    return moment.strftime("%Y%m%dT%H%M%S%f")


INVENTORY_TABLE = (
    "asset string, as_of timestamp_ntz, current_delta double, vwap double, current_pnl double, "
    "pnl_limit double, delta_limit double"
)
ALERTS_TABLE = "title string, message string, priority int, as_of timestamp_ntz"


def inventory_append(spark, root, as_of: str | datetime | None = None, out: str | None = None):
    """Append one run's inventory rows to a durable table and read the table back.

    Earlier runs in the table are kept; running the same run again replaces its own rows.
    """
    as_of = _run_time(as_of, out)
    target = f"{out or run_folder(spark, 'inventory_append')}/open_inventory"
    monitor = _desk(spark, root).monitor()
    files.append_run(inventory.inventory_rows(monitor, as_of), target, _run_key(as_of))
    return files.read_table_at(spark, target, INVENTORY_TABLE)


def alerts_sink(spark, root, as_of: str | datetime | None = None, out: str | None = None):
    """Append one run's alerts to an alerts table and read the table back."""
    as_of = _run_time(as_of, out)
    target = f"{out or run_folder(spark, 'alerts_sink')}/alerts"
    monitor = _desk(spark, root).monitor()
    files.append_run(inventory.alert_rows(monitor, as_of), target, _run_key(as_of))
    return files.read_table_at(spark, target, ALERTS_TABLE)


def open_rfqs_export(spark, root, out: str | None = None):
    """Export all open RFQs as CSV with a header, replacing an earlier export; read it back."""
    target = f"{out or run_folder(spark, 'open_rfqs_export')}/open_rfqs"
    files.write_csv(_desk(spark, root).open_rfqs, target)
    return files.read_csv(spark, target, ddl("quote_requests"))


def basket_export(spark, root, out: str | None = None, asset: str = DEFAULT_CONFIG.settlement_asset):
    """Export the open RFQs of one asset as their own CSV basket, only when there are any."""
    target = f"{out or run_folder(spark, 'basket_export')}/{asset.lower()}_basket"
    basket = _desk(spark, root).open_rfqs.where(F.col("base_asset") == F.lit(asset))
    if not files.write_csv_if_any(basket, target):
        return spark.createDataFrame([], ddl("quote_requests"))
    return files.read_csv(spark, target, ddl("quote_requests"))


# --- history -----------------------------------------------------------------
def history_wide(spark, root):
    """The stored history as one row per asset with one column per date."""
    return history.history_wide(Tables(spark, root).history)


def history_long(spark, root):
    """A wide history turned back into dated rows (the full asset x date grid)."""
    return history.history_long(history.history_wide(Tables(spark, root).history))


def _epoch_values(d: Desk, rank: int, label=None) -> DataFrame:
    """History values of the ``rank``-th greatest epoch (1 = latest), optionally relabelled."""
    epochs = _greatest_epochs(d.tables.positions, rank)
    if len(epochs) < rank:
        return d.spark.createDataFrame([], "asset string, snapshot_date date, diff_native double")
    values = d.snapshot_values.where(F.col("epoch") == F.lit(epochs[-1]))
    date = F.col("snapshot_date") if label is None else label
    return values.select("asset", date.alias("snapshot_date"), "diff_native")


def history_append(spark, root):
    """Add the latest snapshot's date to the stored history."""
    d = _desk(spark, root)
    return history.history_append(d.tables.history, _epoch_values(d, 1))


def history_restate(spark, root):
    """Restate the newest stored date from the second-latest snapshot."""
    d = _desk(spark, root)
    store = history.history_append(d.tables.history, _epoch_values(d, 1))
    newest = store.select(F.max("snapshot_date")).scalar()
    return history.history_restate(store, _epoch_values(d, 2, label=newest))


def history_rebuild(spark, root):
    """The history store rebuilt by applying every snapshot in epoch order."""
    return _desk(spark, root).history_rebuild()


def position_series(spark, root):
    """Every asset's corrected net position and its value at every snapshot."""
    d = _desk(spark, root)
    return history.position_series(d.corrected, d.times)


def history_update(spark, root, out: str):
    """Bring the history kept below ``out`` up to date with the tables, and return it."""
    tables = Tables(spark, root)
    return kept_history.update(tables.positions, tables.corrections, tables.history, out)


def trailing_history(spark, root, points: int = DEFAULT_CONFIG.trailing_points,
                     pairs: list[tuple[int, int]] | None = None):
    """The last points of the history for every asset flagged in the latest period."""
    d = _desk(spark, root, pairs=pairs)
    flagged = history.latest_watchlist(d.watchlist, d.periods).select("asset")
    stored, values = d.tables.history, d.snapshot_values
    last_dates = history.history_dates(stored, values).orderBy(F.col("snapshot_date").desc()).limit(points)
    return history.history_rebuild(stored, values, written_once(flagged), written_once(last_dates))


def history_export(spark, root, out: str | None = None):
    """Persist the stored history partitioned by date and read it back."""
    target = f"{out or run_folder(spark, 'history_export')}/diff_history"
    files.write_history_store(Tables(spark, root).history, target)
    return files.read_history_store(spark, target)


def movements_csv_scan(spark, root):
    """Exported USDT movements with parsed times, in file order."""
    return files.movements_scan(Tables(spark, root).movements)


def running_balance(spark, root):
    """Running USDT balance over the exported movements in file order."""
    return history.running_balance(files.movements_scan(Tables(spark, root).movements))


# --- the daily reconciliation ------------------------------------------------------
def reconciliation_run(spark, root, pairs: list[tuple[int, int]] | None = None, out: str | None = None,
                       cfg: DeskConfig = DEFAULT_CONFIG):
    """The daily reconciliation job, writing every report and returning the overview.

    Writes, below ``out`` (a fresh folder under the checkpoint folder by
    default): ``corrected_snapshots``, ``periods``, ``income_statement``,
    ``breaks_report``, ``break_watchlist``, the rebuilt history store
    (partitioned by date) and ``trailing_history``; returns the bucket
    overview. The corrected snapshots and periods are written first and read
    back, which cuts the lineage every report shares. Every table is
    overwritten, so a rerun with the same inputs leaves the same content.
    """
    target = out or run_folder(spark, "reconciliation_run")
    tables = Tables(spark, root)
    Desk(tables, cfg).corrected.write.mode("overwrite").parquet(f"{target}/corrected_snapshots")
    corrected = spark.read.parquet(f"{target}/corrected_snapshots")
    Desk(tables, cfg, pairs=pairs, corrected=corrected).periods.write.mode("overwrite").parquet(f"{target}/periods")
    period_table = spark.read.parquet(f"{target}/periods")
    desk = Desk(tables, cfg, pairs=pairs, corrected=corrected, period_table=period_table)

    desk.income_statement().write.mode("overwrite").parquet(f"{target}/income_statement")
    desk.breaks_report.write.mode("overwrite").parquet(f"{target}/breaks_report")
    report = spark.read.parquet(f"{target}/breaks_report")
    breaks.break_watchlist(report).write.mode("overwrite").parquet(f"{target}/break_watchlist")
    watch = spark.read.parquet(f"{target}/break_watchlist")
    files.write_history_store(desk.history_rebuild(), f"{target}/history")
    store = files.read_history_store(spark, f"{target}/history")
    history.trailing_history(store, history.latest_watchlist(watch, period_table), cfg.trailing_points).write.mode(
        "overwrite"
    ).parquet(f"{target}/trailing_history")
    desk.overview.write.mode("overwrite").parquet(f"{target}/bucket_overview")
    return spark.read.parquet(f"{target}/bucket_overview")
