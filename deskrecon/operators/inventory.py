"""Open trade inventory: net value, net price, marks, limits, P&L and alerts.

An RFQ is open when it was accepted and not yet executed. Every per-asset
measure comes out of one aggregation over the open RFQs (partial sums on the
map side, so a hot asset costs no more than any other); the price lookup and
the limits are small per-asset tables joined onto that one-row-per-asset
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskrecon.config import DEFAULT_CONFIG, DeskConfig
from deskrecon.functions.columns import divide, nan_to_null, round_half_even, two_decimals
from deskrecon.functions.joins import broadcast_checked

RFQ_COLUMNS = (
    "rfq_id", "client_ref", "base_asset", "quote_asset", "side", "quantity", "quote_quantity",
    "created_at", "accepted_at", "executed_at",
)
MONITOR_COLUMNS = (
    "asset", "current_delta", "net_quantity", "vwap", "price", "price_missing", "current_pnl",
    "pnl_limit", "delta_limit", "status", "alert",
)


def open_rfqs_scan(rfqs: DataFrame) -> DataFrame:
    """Every open RFQ (accepted, not executed), all ten columns unchanged."""
    return rfqs.where(F.col("accepted_at").isNotNull() & F.col("executed_at").isNull()).select(*RFQ_COLUMNS)


def executed_rfqs_scan(rfqs: DataFrame, start, end) -> DataFrame:
    """Accepted RFQs executed within ``[start, end]``, both ends closed."""
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    return rfqs.where(
        F.col("accepted_at").isNotNull() & F.col("executed_at").isNotNull()
        & (F.col("executed_at") >= lo) & (F.col("executed_at") <= hi)
    ).select(*RFQ_COLUMNS)


def one_rfq_per_asset(open_rfqs: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One representative open RFQ per asset: the one with the smallest ``rfq_id``.

    The smallest id per asset comes from a hash aggregation (one row per
    asset, broadcast behind a size check); the RFQ rows are then kept by a
    semi join on that id, so no row is sorted or shuffled.
    """
    firsts = open_rfqs.groupBy("base_asset").agg(F.min("rfq_id").alias("rfq_id")).select("rfq_id")
    return open_rfqs.join(broadcast_checked(firsts, cfg.max_broadcast_rows), "rfq_id", "left_semi").select(*RFQ_COLUMNS)


def asset_baskets(open_rfqs: DataFrame) -> DataFrame:
    """One basket per asset: its open RFQ count and ids in ascending order.

    The id list is the basket itself, so its length is that asset's open RFQ
    count; the ids are gathered by one hash aggregation and sorted per basket.
    """
    return open_rfqs.groupBy(F.col("base_asset").alias("asset")).agg(
        F.count(F.lit(1)).alias("rfq_count"),
        F.array_sort(F.collect_list("rfq_id")).alias("rfq_ids"),
    )


def _net(value: str) -> Column:
    """BUY minus SELL, summed in exact decimals: amounts that cancel give exactly 0 in any row order."""
    exact = F.col(value).try_cast("decimal(38,12)")
    signed = F.when(F.col("side") == F.lit("BUY"), exact).when(F.col("side") == F.lit("SELL"), -exact)
    return F.coalesce(F.sum(signed).cast("double"), F.lit(0.0))


def open_inventory(open_rfqs: DataFrame) -> DataFrame:
    """Per asset: net open quote value (BUY minus SELL) and net open quantity.

    Only the exact sides ``BUY`` and ``SELL`` count; other spellings, null
    sides and null amounts are ignored, and an empty sum is 0.
    """
    return open_rfqs.groupBy(F.col("base_asset").alias("asset")).agg(
        _net("quote_quantity").alias("current_delta"), _net("quantity").alias("net_quantity")
    )


def net_open_delta(inventory: DataFrame) -> DataFrame:
    """Net open quote value per asset (BUY minus SELL)."""
    return inventory.select("asset", "current_delta")


def net_vwap(inventory: DataFrame) -> DataFrame:
    """Net value over net quantity; null when the quantities cancel, negative when nets disagree."""
    return inventory.select(
        "asset", F.col("current_delta").alias("net_value"), "net_quantity",
        divide("current_delta", "net_quantity").alias("vwap"),
    )


def latest_prices(ticks: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current price per pair: the non-null tick with the greatest ts, ties by tick id.

    Arrival order does not matter, so a late tick with an older ts never
    replaces a newer price, and a redelivered tick changes nothing.

    Two hash aggregations instead of one sort-based one: the newest ts per
    pair (one row per pair, broadcast behind a size check, so the ticks of a
    hot pair are never shuffled), then the greatest tick id among the few
    ticks at that time.
    """
    priced = ticks.where(nan_to_null("price").isNotNull()).select("pair", "ts", "tick_id", "price")
    newest = broadcast_checked(priced.groupBy("pair").agg(F.max("ts").alias("ts")), cfg.max_broadcast_rows)
    at_newest = priced.join(newest, ["pair", "ts"])
    latest = at_newest.groupBy("pair", "ts").agg(F.max_by("price", "tick_id").alias("price"))
    return latest.select("pair", "price", "ts")


def mark_prices(inventory: DataFrame, prices: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each open asset's latest ``<asset>/EUR`` price; 0.0 and ``price_missing`` when absent."""
    pairs = prices.select(F.col("pair"), F.col("price").alias("mark"))
    keyed = inventory.select("asset").withColumn("pair", F.concat(F.col("asset"), F.lit(f"/{cfg.base_currency}")))
    joined = keyed.join(pairs, "pair", "left")
    return joined.select(
        "asset", F.coalesce("mark", F.lit(0.0)).alias("price"), F.col("mark").isNull().alias("price_missing")
    )


def resolve_limits(inventory: DataFrame, limits: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each open asset's PnL and delta limits; missing or null limits take the defaults."""
    own = limits.select(
        "asset", nan_to_null("pnl_limit").alias("own_pnl"), nan_to_null("delta_limit").alias("own_delta")
    )
    joined = inventory.select("asset").join(own, "asset", "left")
    return joined.select(
        "asset",
        F.coalesce("own_pnl", F.lit(cfg.default_pnl_limit)).alias("pnl_limit"),
        F.coalesce("own_delta", F.lit(cfg.default_delta_limit)).alias("delta_limit"),
    )


def unrealized_pnl_column(price: Column, vwap: Column, delta: Column) -> Column:
    """(price - vwap) / vwap, signed by the direction of the net value, in percent, 2 decimals."""
    return round_half_even(divide(price - vwap, vwap) * F.signum(delta) * F.lit(100.0), 2)


def is_flat(vwap: Column, delta: Column) -> Column:
    """An asset is flat when its net value is 0 or it has no usable net price."""
    return (delta == 0) | vwap.isNull() | (vwap == 0)


def classify(pnl: Column, delta: Column, pnl_limit: Column, delta_limit: Column, inclusive: bool = False) -> Column:
    """``PNL``, ``DELTA``, ``PNL AND DELTA`` or null.

    By default equality with either limit never alerts; ``inclusive=True``
    treats reaching a limit as breaching it.
    """
    a = F.abs(delta)
    if inclusive:
        pnl_hit, pnl_ok, delta_hit, delta_ok = pnl <= pnl_limit, pnl > pnl_limit, a >= delta_limit, a < delta_limit
    else:
        pnl_hit, pnl_ok, delta_hit, delta_ok = pnl < pnl_limit, pnl > pnl_limit, a > delta_limit, a < delta_limit
    return (
        F.when(pnl_hit & delta_ok, F.lit("PNL"))
        .when(pnl_ok & delta_hit, F.lit("DELTA"))
        .when(pnl_hit & delta_hit, F.lit("PNL AND DELTA"))
    )


def inventory_monitor(
    inventory: DataFrame, prices: DataFrame, limits: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG,
    inclusive: bool = False,
) -> DataFrame:
    """One monitor pass over every asset with open inventory.

    Joins the per-asset inventory with the marks and limits, then derives the
    net price, the unrealized P&L, the flat status and the alert class.
    """
    marked = mark_prices(inventory, prices, cfg)
    bounds = resolve_limits(inventory, limits, cfg)
    base = inventory.join(marked, "asset").join(bounds, "asset")
    return measured(base, inclusive).select(*MONITOR_COLUMNS)


def measured(base: DataFrame, inclusive: bool = False) -> DataFrame:
    """Adds net price, unrealized P&L, flat status and alert class to rows with open amounts, price and limits."""
    vwap = divide("current_delta", "net_quantity")
    flat = is_flat(vwap, F.col("current_delta"))
    pnl = F.when(~flat, unrealized_pnl_column(F.col("price"), vwap, F.col("current_delta")))
    alert = classify(F.col("current_pnl"), F.col("current_delta"), F.col("pnl_limit"), F.col("delta_limit"), inclusive)
    return base.withColumns({
        "vwap": vwap, "current_pnl": pnl, "status": F.when(flat, F.lit("flat")).otherwise(F.lit("ok")),
    }).withColumn("alert", alert)


def alert_messages(monitor: DataFrame, *keys: str) -> DataFrame:
    """Title, message and priority for every asset that breaches a limit; ``keys`` are kept beside the asset."""
    alerting = monitor.where(F.col("alert").isNotNull())
    title = F.concat(F.lit("SIM Alert - "), F.col("asset"), F.lit(" - "), F.col("alert"))
    message = F.concat(
        F.lit("Asset "), F.col("asset"), F.lit(": PnL Position "), two_decimals("current_pnl"),
        F.lit(". Value Position "), two_decimals("current_delta"), F.lit("."),
    )
    return alerting.select("asset", *keys, title.alias("title"), message.alias("message"), F.lit(1).alias("priority"))


def inventory_rows(monitor: DataFrame, as_of) -> DataFrame:
    """The rows one run records: every non-flat asset, alert or not, with the run time."""
    return monitor.where(F.col("status") == "ok").select(
        "asset", F.lit(as_of).cast("timestamp_ntz").alias("as_of"), "current_delta", "vwap", "current_pnl",
        "pnl_limit", "delta_limit",
    )


def alert_rows(monitor: DataFrame, as_of) -> DataFrame:
    """The alert rows one run records, with the run time."""
    return alert_messages(monitor).select(
        "title", "message", "priority", F.lit(as_of).cast("timestamp_ntz").alias("as_of")
    )


# Checking SQL (DuckDB) for the inventory reports.
INVENTORY_CTES = """
open_rfqs AS (
  SELECT rfq_id, client_ref, base_asset, quote_asset, side, quantity, quote_quantity, created_at, accepted_at, executed_at
  FROM quote_requests WHERE accepted_at IS NOT NULL AND executed_at IS NULL),
inv AS (
  SELECT base_asset AS asset,
         coalesce(sum(quote_quantity) FILTER (WHERE side = 'BUY'), 0)
           - coalesce(sum(quote_quantity) FILTER (WHERE side = 'SELL'), 0) AS current_delta,
         coalesce(sum(quantity) FILTER (WHERE side = 'BUY'), 0)
           - coalesce(sum(quantity) FILTER (WHERE side = 'SELL'), 0) AS net_quantity
  FROM open_rfqs GROUP BY base_asset),
latest AS (
  SELECT pair, price, ts FROM (
    SELECT pair, price, ts, row_number() OVER (PARTITION BY pair ORDER BY ts DESC, tick_id DESC) AS rn
    FROM price_ticks WHERE price IS NOT NULL AND NOT (CAST(price AS VARCHAR) LIKE '%nan')) r WHERE rn = 1),
marks AS (
  SELECT i.asset, coalesce(l.price, 0.0) AS price, l.price IS NULL AS price_missing
  FROM inv i LEFT JOIN latest l ON l.pair = i.asset || '/EUR'),
lims AS (
  SELECT i.asset,
         coalesce(CASE WHEN (CAST(a.pnl_limit AS VARCHAR) LIKE '%nan') THEN NULL ELSE a.pnl_limit END, -1.0) AS pnl_limit,
         coalesce(CASE WHEN (CAST(a.delta_limit AS VARCHAR) LIKE '%nan') THEN NULL ELSE a.delta_limit END, 100.0) AS delta_limit
  FROM inv i LEFT JOIN asset_limits a ON a.asset = i.asset),
measured AS (
  SELECT i.asset, i.current_delta, i.net_quantity, i.current_delta / nullif(i.net_quantity, 0) AS vwap,
         m.price, m.price_missing, l.pnl_limit, l.delta_limit
  FROM inv i JOIN marks m ON m.asset = i.asset JOIN lims l ON l.asset = i.asset),
pnl AS (
  SELECT *,
         CASE WHEN current_delta = 0 OR vwap IS NULL OR vwap = 0 THEN NULL
              ELSE round_even((price - vwap) / vwap * sign(current_delta) * 100 * 100, 0) / 100 END AS current_pnl,
         CASE WHEN current_delta = 0 OR vwap IS NULL OR vwap = 0 THEN 'flat' ELSE 'ok' END AS status
  FROM measured),
monitor AS (
  SELECT asset, current_delta, net_quantity, vwap, price, price_missing, current_pnl, pnl_limit, delta_limit, status,
         CASE WHEN current_pnl < pnl_limit AND abs(current_delta) < delta_limit THEN 'PNL'
              WHEN current_pnl > pnl_limit AND abs(current_delta) > delta_limit THEN 'DELTA'
              WHEN current_pnl < pnl_limit AND abs(current_delta) > delta_limit THEN 'PNL AND DELTA' END AS alert
  FROM pnl),
alerts AS (
  SELECT asset, 'SIM Alert - ' || asset || ' - ' || alert AS title,
         'Asset ' || asset || ': PnL Position ' || printf('%.2f', current_pnl) || '. Value Position '
           || printf('%.2f', current_delta) || '.' AS message,
         1 AS priority
  FROM monitor WHERE alert IS NOT NULL)
"""


def inventory_sql(select: str) -> str:
    """A checking query over the inventory CTEs."""
    return f"WITH {INVENTORY_CTES} {select}"


OPEN_RFQS_SQL = inventory_sql("SELECT * FROM open_rfqs")
ONE_RFQ_PER_ASSET_SQL = inventory_sql(
    "SELECT * FROM open_rfqs WHERE rfq_id IN (SELECT min(rfq_id) FROM open_rfqs GROUP BY base_asset)"
)
ASSET_BASKETS_SQL = inventory_sql(
    "SELECT base_asset AS asset, count(*) AS rfq_count, list_sort(list(rfq_id)) AS rfq_ids FROM open_rfqs GROUP BY 1"
)
NET_OPEN_DELTA_SQL = inventory_sql("SELECT asset, current_delta FROM inv")
NET_VWAP_SQL = inventory_sql(
    "SELECT asset, current_delta AS net_value, net_quantity, current_delta / nullif(net_quantity, 0) AS vwap FROM inv"
)
LATEST_PRICES_SQL = inventory_sql("SELECT * FROM latest")
MARK_PRICES_SQL = inventory_sql("SELECT * FROM marks")
RESOLVE_LIMITS_SQL = inventory_sql("SELECT * FROM lims")
UNREALIZED_PNL_SQL = inventory_sql("SELECT asset, current_pnl, status FROM pnl")
CLASSIFY_ALERTS_SQL = inventory_sql("SELECT asset, alert FROM monitor")
ALERT_MESSAGES_SQL = inventory_sql("SELECT * FROM alerts")
INVENTORY_MONITOR_SQL = inventory_sql("SELECT * FROM monitor")
INVENTORY_RECORD_SQL = inventory_sql(
    "SELECT asset, TIMESTAMP '2026-01-01 00:00:00' AS as_of, current_delta, vwap, current_pnl, pnl_limit, delta_limit "
    "FROM monitor WHERE status = 'ok'"
)
ALERTS_RECORD_SQL = inventory_sql(
    "SELECT title, message, priority, TIMESTAMP '2026-01-01 00:00:00' AS as_of FROM alerts"
)
USDT_BASKET_SQL = inventory_sql("SELECT * FROM open_rfqs WHERE base_asset = 'USDT'")
EXECUTED_RFQS_WINDOW_SQL = """
SELECT * FROM quote_requests
WHERE accepted_at IS NOT NULL AND executed_at IS NOT NULL
  AND executed_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-04-01 00:00:00'"""
