"""The reconciliation's shared intermediate tables, built once per job.

``Desk`` wires the operators together lazily: asking for ``aligned`` builds
the corrected snapshots, snapshot times, FX rates and periods it needs, and
every later request reuses the same DataFrames, so one job plans each of them
once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskrecon.config import DEFAULT_CONFIG, DeskConfig
from deskrecon.functions.joins import written_once
from deskrecon.operators import attribution, breaks, history, income, inventory, periods, snapshots
from deskrecon.sources.tables import Tables


class Desk:
    """Lazy, shared building blocks over one set of input tables."""

    def __init__(self, tables: Tables, cfg: DeskConfig = DEFAULT_CONFIG,
                 pairs: list[tuple[int, int]] | None = None, corrected: DataFrame | None = None,
                 period_table: DataFrame | None = None):
        self.tables = tables
        self.cfg = cfg
        self.pairs = pairs
        self._corrected = corrected
        self._periods = period_table

    @classmethod
    def at(cls, spark: SparkSession, root: str, cfg: DeskConfig = DEFAULT_CONFIG, **kw) -> "Desk":
        return cls(Tables(spark, root), cfg, **kw)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    # --- snapshots -------------------------------------------------------
    @cached_property
    def positions(self) -> DataFrame:
        """The snapshot rows that the periods need: with chosen pairs, those of their epochs only."""
        if self.pairs is None:
            return self.tables.positions
        return self.tables.positions.where(F.col("epoch").isin(sorted({int(e) for pair in self.pairs for e in pair})))

    @cached_property
    def normalized(self) -> DataFrame:
        return snapshots.normalize_positions(self.positions)

    @cached_property
    def net(self) -> DataFrame:
        return snapshots.net_positions(self.normalized)

    @cached_property
    def corrections(self) -> DataFrame:
        return snapshots.corrections_scan(self.tables.corrections)

    @cached_property
    def corrected(self) -> DataFrame:
        """Corrected snapshots: the FX rates, the periods and both alignment sides read them."""
        if self._corrected is not None:
            return self._corrected
        return snapshots.corrected_snapshots(self.positions, self.tables.corrections)

    @cached_property
    def times(self) -> DataFrame:
        return snapshots.snapshot_times(self.positions)

    @cached_property
    def fx(self) -> DataFrame:
        return snapshots.snapshot_fx(self.positions, self.corrected, self.cfg)

    # --- periods ---------------------------------------------------------
    @cached_property
    def periods(self) -> DataFrame:
        """One row per period, written once: most reports join it several times."""
        if self._periods is not None:
            return self._periods
        if self.pairs is not None:
            return written_once(periods.explicit_periods(self.spark, self.pairs, self.times, self.fx))
        return written_once(periods.consecutive_periods(self.times, snapshots.eur_rates(self.corrected, self.cfg)))

    @cached_property
    def aligned(self) -> DataFrame:
        return periods.align_snapshots(self.corrected, self.periods, self.cfg)

    @cached_property
    def metrics(self) -> DataFrame:
        return attribution.bucket_metrics(self.aligned, self.periods, self.cfg)

    @cached_property
    def overview(self) -> DataFrame:
        return attribution.bucket_overview(self.metrics)

    # --- breaks ----------------------------------------------------------
    @cached_property
    def net_flows(self) -> DataFrame:
        return breaks.daily_net_flows(breaks.reward_flows_scan(self.tables.reward_flows))

    @cached_property
    def expected_flows(self) -> DataFrame:
        return breaks.expected_flows(self.net_flows, self.periods, self.cfg)

    @cached_property
    def explained_moves(self) -> DataFrame:
        moves = breaks.large_move_rows(self.aligned, self.cfg)
        return breaks.explained_moves(moves, self.expected_flows, self.cfg)

    @cached_property
    def breaks_report(self) -> DataFrame:
        return breaks.breaks_report(self.explained_moves)

    @cached_property
    def watchlist(self) -> DataFrame:
        return breaks.break_watchlist(self.explained_moves)

    # --- income ----------------------------------------------------------
    @cached_property
    def figures(self) -> DataFrame:
        """Per-snapshot sums of the raw rows: one pass over them, written once for every income report."""
        return written_once(income.epoch_figures(self.positions, self.cfg))

    @cached_property
    def stable_balances(self) -> DataFrame:
        return income.stable_balances(self.figures, self.fx)

    @cached_property
    def bank_surplus(self) -> DataFrame:
        return income.bank_surplus(self.figures, self.cfg)

    @cached_property
    def volume(self) -> DataFrame:
        return income.traded_volume(self.tables.rfqs, self.periods, self.cfg)

    def income_statement(self, once: bool = False) -> DataFrame:
        """One income row per period; every part is left-joined, so empty parts still give a row.

        With ``once``, an event on a bound that two periods share counts in the earlier one only.
        """
        keys = ["epoch_t", "epoch_t_1"]
        p = self.periods.select("epoch_t_1", "epoch_t", "ts_t_1", "ts_t", "fx_t_1", "fx_t")
        parts = [
            income.trading_account_pnl(self.figures, self.periods),
            income.settlement_asset_pnl(self.figures, self.periods),
            income.yield_account_pnl(self.figures, self.periods),
            income.funding_income(self.tables.ledger, self.periods, self.cfg, once),
            income.traded_volume(self.tables.rfqs, self.periods, self.cfg, once),
            breaks.net_reward_income(self.net_flows, self.periods, self.cfg, once),
        ]
        out = p
        for part in parts:
            out = out.join(part, keys, "left")
        surplus = income.bank_surplus_columns(self.cfg)[1]
        per_epoch = self.figures.select("epoch", "si_stable", "yf_stable", surplus.alias("bank_surplus"))
        for end in ("t", "t_1"):
            renamed = per_epoch.withColumnsRenamed({
                "epoch": f"epoch_{end}", "si_stable": f"si_stable_{end}", "yf_stable": f"yf_stable_{end}",
                "bank_surplus": f"bank_surplus_{end}",
            })
            out = out.join(renamed, f"epoch_{end}", "left")
        over = []
        for end in ("t", "t_1"):
            for name in ("si_stable", "yf_stable", "bank_surplus"):
                over.append(F.try_divide(F.col(f"{name}_{end}"), F.col(f"fx_{end}")).alias(f"{name}_{end}_over_fx"))
        return out.select(
            "epoch_t_1", "epoch_t", "ts_t_1", "ts_t", "si_pnl", "si_usdt_pnl", "yf_pnl", "funding_income", "volume",
            "net_income_fiat", "si_stable_t", "yf_stable_t", "bank_surplus_t", "si_stable_t_1", "yf_stable_t_1",
            "bank_surplus_t_1", *over,
        )

    def income_by_month(self) -> DataFrame:
        """The income statement by calendar month, with the balances at each month's end."""
        months = written_once(periods.month_periods(self.times, self.fx))
        monthly = Desk(self.tables, self.cfg, period_table=months).income_statement(once=True)
        balances = ("si_stable", "yf_stable", "bank_surplus")
        return monthly.select(
            F.trunc(F.to_date("ts_t"), "month").alias("month"), "epoch_t_1", "epoch_t", "ts_t_1", "ts_t", "si_pnl",
            "si_usdt_pnl", "yf_pnl", "funding_income", "volume", "net_income_fiat",
            *[F.col(f"{b}_t").alias(b) for b in balances],
            *[F.col(f"{b}_t_over_fx").alias(f"{b}_over_fx") for b in balances],
        )

    # --- history ---------------------------------------------------------
    @cached_property
    def snapshot_values(self) -> DataFrame:
        """History values of every snapshot, also when pairs are chosen: the rebuild replays them all."""
        whole = self if self.pairs is None else Desk(self.tables, self.cfg, corrected=self._corrected)
        return history.snapshot_values(whole.corrected, whole.times)

    def history_rebuild(self, store: DataFrame | None = None) -> DataFrame:
        base = self.tables.history if store is None else store
        return history.history_rebuild(base, self.snapshot_values)

    # --- inventory -------------------------------------------------------
    @cached_property
    def open_rfqs(self) -> DataFrame:
        return inventory.open_rfqs_scan(self.tables.rfqs)

    @cached_property
    def open_inventory(self) -> DataFrame:
        return inventory.open_inventory(self.open_rfqs)

    @cached_property
    def latest_prices(self) -> DataFrame:
        return inventory.latest_prices(self.tables.price_ticks, self.cfg)

    def monitor(self) -> DataFrame:
        return inventory.inventory_monitor(self.open_inventory, self.latest_prices, self.tables.limits, self.cfg)


def daily_bucket_overview(desk: Desk, start=None, end=None) -> DataFrame:
    """The equity overview day by day, on the snapshots in force at the daily cut-off.

    For day d the later snapshot is the one in force at d's cut-off and the
    earlier one that in force at the cut-off of the day before; days where
    either is missing or both are the same snapshot give no rows. A snapshot
    "in force" is every row stamped with the latest time at or before the
    cut-off, so its corrected rows are the corrected groups with exactly that
    time (grouping keeps the time, and corrections match by epoch).
    By default the days span the snapshots' dates plus one day.
    """
    cfg = desk.cfg
    positions = desk.tables.positions
    if start is None:
        lo = positions.select(F.date_sub(F.min(F.to_date("ts")), 1)).scalar()
    else:
        lo = F.date_sub(F.to_date(F.lit(start)), 1)
    if end is None:
        hi = positions.select(F.date_add(F.max(F.to_date("ts")), 1)).scalar()
    else:
        hi = F.to_date(F.lit(end))
    days = desk.spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    cutoffs = days.select(
        "day",
        F.make_timestamp_ntz(F.year("day"), F.month("day"), F.day("day"), F.lit(cfg.cutoff_hour), F.lit(0), F.lit(0))
        .alias("cutoff"),
    )
    in_force = snapshots.as_of_times(positions, cutoffs).join(cutoffs, "cutoff").select("day", "as_of_ts")
    pairs = in_force.withColumnsRenamed({"as_of_ts": "ts_t"}).join(
        in_force.select(F.date_add("day", 1).alias("day"), F.col("as_of_ts").alias("ts_t_1")), "day"
    ).where(F.col("ts_t") != F.col("ts_t_1"))

    corrected = desk.corrected
    eur = corrected.where(F.col("asset") == F.lit(cfg.base_currency)).groupBy("ts").agg(
        F.count(F.lit(1)).alias("eur_rows"), F.max("price").alias("eur_price")
    ).select("ts", F.when(F.col("eur_rows") == 1, F.col("eur_price")).alias("fx"))
    framed = (
        pairs.join(eur.withColumnsRenamed({"ts": "ts_t", "fx": "fx_t"}), "ts_t", "left")
        .join(eur.withColumnsRenamed({"ts": "ts_t_1", "fx": "fx_t_1"}), "ts_t_1", "left")
    )
    small = periods.broadcast_checked(framed, cfg.max_broadcast_rows)
    c = corrected.select("asset", "price", "diff_native", "current_nominal", "ts")
    later = c.join(small.select("day", F.col("ts_t").alias("at")), c["ts"] == F.col("at")).drop("at")
    earlier = c.join(small.select("day", F.col("ts_t_1").alias("at")), c["ts"] == F.col("at")).drop("at")
    aligned = periods.pair_ends(later, earlier, ["day"])
    metrics = attribution.bucket_metrics(aligned, small, cfg, keys=("day",))
    times = small.select("day", "ts_t", "ts_t_1")
    overview = attribution.bucket_overview(metrics, keys=("day", "bucket")).join(times, "day")
    return overview.select("day", "bucket", "ts_t", "ts_t_1", *attribution.OVERVIEW_METRICS)


def _daily_overview_sql() -> str:
    from deskrecon.operators.attribution import METRIC_CTES, OVERVIEW_METRICS
    from deskrecon.operators.snapshots import SNAPSHOT_CTES

    metrics = ", ".join(f"CAST(trunc(m.{x}) AS BIGINT) AS {x}" for x in OVERVIEW_METRICS)
    return f"""WITH {SNAPSHOT_CTES},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2025-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
in_force AS (
  SELECT day, (SELECT max(ts) FROM recon_positions p WHERE p.ts <= d.day + INTERVAL 22 HOUR) AS m FROM days d),
in_force_before AS (
  SELECT day, (SELECT max(ts) FROM recon_positions p WHERE p.ts <= d.day - INTERVAL 2 HOUR) AS m FROM days d),
pairs AS (
  SELECT a.day, a.m AS ts_t, b.m AS ts_t_1 FROM in_force a JOIN in_force_before b ON b.day = a.day
  WHERE a.m IS NOT NULL AND b.m IS NOT NULL AND a.m <> b.m),
eur_fx AS (
  SELECT ts, CASE WHEN count(*) = 1 THEN max(price) END AS fx FROM corrected WHERE asset = 'EUR' GROUP BY ts),
periods AS (
  SELECT p.day AS epoch_t, p.day AS epoch_t_1, p.ts_t, p.ts_t_1, f1.fx AS fx_t, f0.fx AS fx_t_1
  FROM pairs p LEFT JOIN eur_fx f1 ON f1.ts = p.ts_t LEFT JOIN eur_fx f0 ON f0.ts = p.ts_t_1),
later AS (SELECT p.epoch_t, c.* FROM periods p JOIN corrected c ON c.ts = p.ts_t),
earlier AS (SELECT p.epoch_t, c.* FROM periods p JOIN corrected c ON c.ts = p.ts_t_1),
aligned AS (
  SELECT coalesce(a.epoch_t, b.epoch_t) AS epoch_t, coalesce(a.epoch_t, b.epoch_t) AS epoch_t_1,
         coalesce(a.asset, b.asset) AS asset,
         coalesce(a.price, 0) AS price_t, coalesce(b.price, 0) AS price_t_1,
         coalesce(a.diff_native, 0) AS diff_native_t, coalesce(b.diff_native, 0) AS diff_native_t_1,
         coalesce(a.current_nominal, 0) AS current_nominal_t, coalesce(b.current_nominal, 0) AS current_nominal_t_1,
         a.ts AS ts_t, b.ts AS ts_t_1
  FROM later a FULL JOIN earlier b ON a.epoch_t = b.epoch_t AND a.asset = b.asset),
{METRIC_CTES}
SELECT m.epoch_t AS day, m.bucket, p.ts_t, p.ts_t_1, {metrics}
FROM metrics m JOIN periods p ON p.epoch_t = m.epoch_t"""


# Checking SQL (DuckDB) for the daily overview, over the default reporting span.
DAILY_BUCKET_OVERVIEW_SQL = _daily_overview_sql()
