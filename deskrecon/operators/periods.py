"""Reconciliation periods and everything that is assigned to them.

A period is a row ``(epoch_t_1, epoch_t, ts_t_1, ts_t, fx_t_1, fx_t)``: an
earlier and a later snapshot with their times and FX rates. One row reproduces
a single two-snapshot reconciliation; many rows run the same logic over the
whole history in one job.

The period table has one row per snapshot epoch, so it is small next to the
facts it is joined with. It is broadcast behind a row-count check
(``broadcast_checked``), which keeps the large side of those joins in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskrecon.config import DEFAULT_CONFIG, DeskConfig
from deskrecon.functions.columns import midnight
from deskrecon.functions.joins import broadcast_checked

PERIOD_COLUMNS = ("epoch_t_1", "epoch_t", "ts_t_1", "ts_t", "fx_t_1", "fx_t")


def _attach_times(pairs: DataFrame, times: DataFrame, fx: DataFrame) -> DataFrame:
    t = times.select("epoch", "ts")
    f = fx.select("epoch", "fx")
    later = pairs.join(t.withColumnsRenamed({"epoch": "epoch_t", "ts": "ts_t"}), "epoch_t", "left")
    both = later.join(t.withColumnsRenamed({"epoch": "epoch_t_1", "ts": "ts_t_1"}), "epoch_t_1", "left")
    both = both.join(f.withColumnsRenamed({"epoch": "epoch_t", "fx": "fx_t"}), "epoch_t", "left")
    both = both.join(f.withColumnsRenamed({"epoch": "epoch_t_1", "fx": "fx_t_1"}), "epoch_t_1", "left")
    return both.select(*PERIOD_COLUMNS)


def consecutive_periods(times: DataFrame, fx: DataFrame) -> DataFrame:
    """Pair every snapshot epoch with the greatest smaller epoch present.

    ``times`` has one row per snapshot epoch (``snapshot_times``); its FX rate
    is attached once and one lag over that small table (never over position
    rows) carries the earlier epoch, time and rate, so a gap in numbering or
    a vanished asset does not matter. The smallest epoch has no period.
    """
    per_epoch = times.where(F.col("epoch").isNotNull()).join(fx.select("epoch", "fx"), "epoch", "left")
    ordered = Window.orderBy("epoch")
    return per_epoch.select(
        F.lag("epoch").over(ordered).alias("epoch_t_1"), F.col("epoch").alias("epoch_t"),
        F.lag("ts").over(ordered).alias("ts_t_1"), F.col("ts").alias("ts_t"),
        F.lag("fx").over(ordered).alias("fx_t_1"), F.col("fx").alias("fx_t"),
    ).where(F.col("epoch_t_1").isNotNull())


def explicit_periods(spark, pairs: list[tuple[int, int]], times: DataFrame, fx: DataFrame) -> DataFrame:
    """Periods from caller-given ``(epoch_t_1, epoch_t)`` pairs, which need not be adjacent."""
    frame = spark.createDataFrame([(int(a), int(b)) for a, b in pairs], "epoch_t_1 bigint, epoch_t bigint")
    return _attach_times(frame, times, fx)


def month_periods(times: DataFrame, fx: DataFrame) -> DataFrame:
    """One period per calendar month that holds a snapshot, from the last snapshot before it to its own last.

    The first month starts at its own first snapshot, and has no period if that is its only one.
    """
    months = times.where(F.col("epoch").isNotNull() & F.col("ts").isNotNull()).groupBy(
        F.trunc(F.to_date("ts"), "month").alias("month")
    ).agg(F.min("epoch").alias("first"), F.max("epoch").alias("epoch_t"))
    before = F.lag("epoch_t").over(Window.orderBy("month"))
    pairs = months.select("epoch_t", F.coalesce(before, "first").alias("epoch_t_1"))
    return _attach_times(pairs.where("epoch_t <> epoch_t_1"), times, fx)


def small_periods(periods: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The period table prepared as the broadcast side of joins (size checked)."""
    return broadcast_checked(periods.select(*PERIOD_COLUMNS), cfg.max_broadcast_rows)


def pair_ends(later: DataFrame, earlier: DataFrame, keys: list[str], carry_price: bool = False) -> DataFrame:
    """Full outer pairing of the later and earlier rows of each period on the exact asset.

    Both inputs carry ``keys``, ``asset``, ``price``, ``diff_native``,
    ``current_nominal`` and ``ts``. A missing side counts as zero, with a null
    ts; with ``carry_price=True`` a vanished asset keeps its earlier price as
    its later price instead of 0, so its move is valued rather than hidden.
    """
    measures = ("price", "diff_native", "current_nominal", "ts")
    a = later.select(*keys, "asset", *measures).withColumnsRenamed({m: f"{m}_t" for m in measures})
    b = earlier.select(*keys, "asset", *measures).withColumnsRenamed({m: f"{m}_t_1" for m in measures})
    joined = a.join(b, [*keys, "asset"], "full")
    zero = F.lit(0.0)
    filled = ["price_t", "price_t_1", "diff_native_t", "diff_native_t_1", "current_nominal_t", "current_nominal_t_1"]
    exprs = {c: F.coalesce(c, zero) for c in filled}
    if carry_price:
        exprs["price_t"] = F.coalesce("price_t", "price_t_1", zero)
    return joined.select(*keys, "asset", *[exprs[c].alias(c) for c in filled], "ts_t", "ts_t_1")


def align_snapshots(
    corrected: DataFrame, periods: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG, carry_price: bool = False,
) -> DataFrame:
    """Pair each asset's corrected rows at both ends of every period.

    Rows of ``epoch_t`` and ``epoch_t_1`` are matched on the exact asset; every
    later row meets every earlier row of its asset. An asset at one end only
    keeps one row whose other-end price, diff_native and current_nominal are 0
    and whose other-end ts is null, so a vanished asset has ``price_t = 0``.
    The period table is broadcast (size checked), so each snapshot row finds
    its periods without a shuffle; the pairing itself shuffles once, on
    (period, asset).
    """
    p = small_periods(periods, cfg).select("epoch_t_1", "epoch_t")
    c = corrected.select("epoch", "asset", "price", "diff_native", "current_nominal", "ts")
    later = c.join(p, c["epoch"] == p["epoch_t"]).drop("epoch")
    earlier = c.join(p, c["epoch"] == p["epoch_t_1"]).drop("epoch")
    return pair_ends(later, earlier, ["epoch_t", "epoch_t_1"], carry_price)


def asset_appearances(aligned: DataFrame) -> DataFrame:
    """Assets held at exactly one end of a period: ``new`` or ``vanished``.

    ``diff_native`` is the value at the end where the asset exists, summed
    over its rows there.
    """
    one_sided = aligned.where(F.col("ts_t").isNull() | F.col("ts_t_1").isNull())
    change = F.when(F.col("ts_t_1").isNull(), F.lit("new")).otherwise(F.lit("vanished"))
    value = F.when(F.col("ts_t_1").isNull(), F.col("diff_native_t")).otherwise(F.col("diff_native_t_1"))
    return (
        one_sided.groupBy("epoch_t", "epoch_t_1", "asset", change.alias("change"))
        .agg(F.sum(value).alias("diff_native"))
        .select("epoch_t", "asset", "change", "diff_native")
    )


def period_corrections(periods: DataFrame, corrections: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Corrections on either end of each period; a shared epoch lists them for both periods."""
    p = small_periods(periods, cfg).select("epoch_t", "epoch_t_1")
    c = corrections.select("correction_id", "epoch", "asset", "diff_native", "comments")
    at_t = c.join(p, c["epoch"] == p["epoch_t"])
    at_t_1 = c.join(p, c["epoch"] == p["epoch_t_1"]).where(F.col("epoch_t") != F.col("epoch_t_1"))
    cols = ["epoch_t", "epoch_t_1", "correction_id", "epoch", "asset", "diff_native", "comments"]
    return at_t.select(*cols).unionByName(at_t_1.select(*cols))


def _slot(t: Column, hourly: bool) -> Column:
    """Number of the calendar day, or of the hour, that holds a time."""
    day = F.unix_date(F.to_date(t))
    return day * 24 + F.hour(t) if hourly else day


def period_slots(periods: DataFrame, start: str, end: str, extra_days: int = 0, hourly: bool = True) -> DataFrame:
    """Every hour (or calendar day) each period's window touches.

    The window runs from the period's ``start`` time to its ``end`` time plus
    ``extra_days``. Events are matched to periods by an equi-join on the slot,
    then filtered on the exact bounds; this turns the range join into a hash
    join whose period side has one row per period and slot.
    """
    hi = F.col(end) + F.make_dt_interval(F.lit(extra_days)) if extra_days else F.col(end)
    slots = F.sequence(_slot(F.col(start), hourly), _slot(hi, hourly))
    return periods.where(F.col(start) <= hi).select(
        "epoch_t", "epoch_t_1", "ts_t_1", "ts_t", F.explode(slots).alias("slot")
    )


def assign_to_periods(
    events: DataFrame, periods: DataFrame, time_col: str, lower: str, upper: str,
    cfg: DeskConfig = DEFAULT_CONFIG, extra_days: int = 0, hourly: bool = True,
) -> DataFrame:
    """Attach every period whose window holds the event's time.

    ``lower`` and ``upper`` are ``"open"`` or ``"closed"`` for the bound at
    ``ts_t_1`` and at ``ts_t`` (plus ``extra_days``). An event on a bound
    shared by two periods lands in both when that bound is closed and in
    neither when it is open. Matching by the hour leaves an event few periods
    to check when snapshots are minutes apart; ``hourly=False`` matches by the
    day, for events that all fall on midnight.
    """
    slots = broadcast_checked(period_slots(periods, "ts_t_1", "ts_t", extra_days, hourly), cfg.max_broadcast_rows)
    t = F.col(time_col)
    hi = F.col("ts_t") + F.make_dt_interval(F.lit(extra_days)) if extra_days else F.col("ts_t")
    low_ok = t > F.col("ts_t_1") if lower == "open" else t >= F.col("ts_t_1")
    high_ok = t < hi if upper == "open" else t <= hi
    keyed = events.where(t.isNotNull()).withColumn("slot", _slot(t, hourly))
    return keyed.join(slots, "slot").where(low_ok & high_ok).drop("slot")


def executed_rfqs_in_periods(
    rfqs: DataFrame, periods: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG, once: bool = False,
) -> DataFrame:
    """Accepted RFQs executed within ``[ts_t_1, ts_t]``, per period; with ``once``, within ``(ts_t_1, ts_t]``."""
    accepted = rfqs.where(F.col("accepted_at").isNotNull())
    return assign_to_periods(accepted, periods, "executed_at", "open" if once else "closed", "closed", cfg)


def funding_fees_in_periods(
    ledger: DataFrame, periods: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG, once: bool = False,
) -> DataFrame:
    """Settlement-asset funding fees with ``ts_t_1 < ts < ts_t``, per period; with ``once``, up to ``ts_t`` itself."""
    fees = ledger.where((F.col("asset") == cfg.settlement_asset) & (F.col("sub_type") == cfg.fee_sub_type))
    return assign_to_periods(fees, periods, "ts", "open", "closed" if once else "open", cfg)


def flows_in_periods(
    flows: DataFrame, periods: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG, once: bool = False,
) -> DataFrame:
    """Flow rows whose date, read as midnight, lies in ``[ts_t_1, ts_t + 1 day]``; with ``once``, in ``(ts_t_1, ts_t]``."""
    timed = flows.withColumn("flow_ts", midnight("flow_date"))
    lower, extra_days = ("open", 0) if once else ("closed", 1)
    return assign_to_periods(timed, periods, "flow_ts", lower, "closed", cfg, extra_days, hourly=False).drop("flow_ts")


def events_in_periods(
    periods: DataFrame, rfqs: DataFrame, ledger: DataFrame, flows: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Executed RFQs, funding fees and reward flows of every period, each with its own bounds."""
    rfq = executed_rfqs_in_periods(rfqs.select("rfq_id", "accepted_at", "executed_at"), periods, cfg)
    fee = funding_fees_in_periods(ledger.select("mutation_id", "ts", "asset", "sub_type"), periods, cfg)
    flow = flows_in_periods(flows.select("flow_id", "flow_date"), periods, cfg)
    return (
        rfq.select("epoch_t", F.lit("rfq").alias("kind"), F.col("rfq_id").alias("event_id"))
        .unionByName(fee.select("epoch_t", F.lit("fee").alias("kind"), F.col("mutation_id").alias("event_id")))
        .unionByName(flow.select("epoch_t", F.lit("flow").alias("kind"), F.col("flow_id").alias("event_id")))
    )


# Checking SQL (DuckDB) for the period reports; builds on the snapshot CTEs.
PERIOD_CTES = """
periods AS (
  SELECT l.epoch_t_1, l.epoch_t, t1.ts AS ts_t_1, t.ts AS ts_t, f1.fx AS fx_t_1, f.fx AS fx_t
  FROM (SELECT lag(epoch) OVER (ORDER BY epoch) AS epoch_t_1, epoch AS epoch_t FROM epochs) l
  LEFT JOIN times t ON t.epoch = l.epoch_t LEFT JOIN times t1 ON t1.epoch = l.epoch_t_1
  LEFT JOIN fx f ON f.epoch = l.epoch_t LEFT JOIN fx f1 ON f1.epoch = l.epoch_t_1
  WHERE l.epoch_t_1 IS NOT NULL),
later AS (SELECT p.epoch_t, p.epoch_t_1, c.* FROM periods p JOIN corrected c ON c.epoch = p.epoch_t),
earlier AS (SELECT p.epoch_t, p.epoch_t_1, c.* FROM periods p JOIN corrected c ON c.epoch = p.epoch_t_1),
aligned AS (
  SELECT coalesce(a.epoch_t, b.epoch_t) AS epoch_t, coalesce(a.epoch_t_1, b.epoch_t_1) AS epoch_t_1,
         coalesce(a.asset, b.asset) AS asset,
         coalesce(a.price, 0) AS price_t, coalesce(b.price, 0) AS price_t_1,
         coalesce(a.diff_native, 0) AS diff_native_t, coalesce(b.diff_native, 0) AS diff_native_t_1,
         coalesce(a.current_nominal, 0) AS current_nominal_t, coalesce(b.current_nominal, 0) AS current_nominal_t_1,
         a.ts AS ts_t, b.ts AS ts_t_1
  FROM later a FULL JOIN earlier b
    ON a.epoch_t = b.epoch_t AND a.epoch_t_1 = b.epoch_t_1 AND a.asset = b.asset)
"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(blocks)


def period_sql(snapshot_ctes: str, select: str) -> str:
    """A checking query over the snapshot and period CTEs."""
    return f"{_with(snapshot_ctes, PERIOD_CTES)} {select}"


CONSECUTIVE_PERIODS_SELECT = "SELECT * FROM periods"
ALIGNED_SNAPSHOTS_SELECT = "SELECT * FROM aligned"
ASSET_APPEARANCES_SELECT = """
SELECT epoch_t, asset, CASE WHEN ts_t_1 IS NULL THEN 'new' ELSE 'vanished' END AS change,
       sum(CASE WHEN ts_t_1 IS NULL THEN diff_native_t ELSE diff_native_t_1 END) AS diff_native
FROM aligned WHERE ts_t IS NULL OR ts_t_1 IS NULL
GROUP BY epoch_t, epoch_t_1, asset, 3"""
PERIOD_CORRECTIONS_SELECT = """
SELECT p.epoch_t, p.epoch_t_1, c.correction_id, c.epoch, c.asset, c.diff_native, c.comments
FROM periods p JOIN corr c ON c.epoch = p.epoch_t OR c.epoch = p.epoch_t_1"""
EVENTS_IN_PERIODS_SELECT = """
SELECT p.epoch_t, 'rfq' AS kind, q.rfq_id AS event_id FROM periods p JOIN quote_requests q
  ON q.accepted_at IS NOT NULL AND q.executed_at >= p.ts_t_1 AND q.executed_at <= p.ts_t
UNION ALL
SELECT p.epoch_t, 'fee', m.mutation_id FROM periods p JOIN ledger_mutations m
  ON m.asset = 'USDT' AND m.sub_type = 'FUNDING_FEE' AND m.ts > p.ts_t_1 AND m.ts < p.ts_t
UNION ALL
SELECT p.epoch_t, 'flow', f.flow_id FROM periods p JOIN reward_flows f
  ON CAST(f.flow_date AS TIMESTAMP) >= p.ts_t_1 AND CAST(f.flow_date AS TIMESTAMP) <= p.ts_t + INTERVAL 1 DAY"""


def _full(select: str) -> str:
    from deskrecon.operators.snapshots import SNAPSHOT_CTES

    return period_sql(SNAPSHOT_CTES, select)


CONSECUTIVE_PERIODS_SQL = _full(CONSECUTIVE_PERIODS_SELECT)
ALIGNED_SNAPSHOTS_SQL = _full(ALIGNED_SNAPSHOTS_SELECT)
ASSET_APPEARANCES_SQL = _full(ASSET_APPEARANCES_SELECT)
PERIOD_CORRECTIONS_SQL = _full(PERIOD_CORRECTIONS_SELECT)
EVENTS_IN_PERIODS_SQL = _full(EVENTS_IN_PERIODS_SELECT)
