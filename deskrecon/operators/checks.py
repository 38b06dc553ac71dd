"""Open inventory at every regular check of the clock, without replaying the checks one by one.

Checks fall on every full five minutes. What changes between two of them (RFQs that open or close, new
prices) is summed for the later one, so an asset has one row per check at which anything changed, however
many RFQs it has. Running sums over these rows give its inventory, and each row holds until the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskrecon.config import DEFAULT_CONFIG, DeskConfig
from deskrecon.functions.columns import nan_to_null
from deskrecon.operators import inventory

MINUTES = 5
AMOUNT = "decimal(38,12)"
TICK = "struct<ts:timestamp_ntz,tick_id:bigint,price:double>"
# One asset's change at one check, or its whole inventory there.
CHANGES = f"asset string, at timestamp_ntz, open_rfqs bigint, value {AMOUNT}, quantity {AMOUNT}, tick {TICK}"


def last_check(moment: Column) -> Column:
    """The last check at or before a moment."""
    minute = F.minute(moment)
    return F.make_timestamp_ntz(
        F.year(moment), F.month(moment), F.day(moment), F.hour(moment), minute - minute % MINUTES, F.lit(0)
    )


def next_check(moment: Column) -> Column:
    """The first check at or after a moment."""
    last = last_check(moment)
    return F.when(last == moment, last).otherwise(last + F.expr(f"INTERVAL {MINUTES} MINUTES"))


def checks_between(start: Column, stop: Column) -> Column:
    """How many checks there are from one check up to, but without, a later one."""
    span = stop - start
    minutes = F.extract(F.lit("DAY"), span) * 1440 + F.extract(F.lit("HOUR"), span) * 60 + F.extract(F.lit("MINUTE"), span)
    return (minutes / MINUTES).cast("bigint")


def tick(price: Column, ts: Column, tick_id: Column) -> Column:
    """A price that sorts by its time, then id; null if there is no price."""
    return F.when(nan_to_null(price).isNotNull(), F.struct(ts.alias("ts"), tick_id.alias("tick_id"), price.alias("price")))


def rfq_changes(rfqs: DataFrame, opened: str, closed: str) -> DataFrame:
    """What RFQs add to their asset's inventory at check ``opened`` and take away at check ``closed``.

    RFQs that close before or at the check at which they would open are never seen.
    """
    def signed(amount: str) -> Column:
        exact = F.col(amount).try_cast(AMOUNT)
        return F.coalesce(F.when(F.col("side") == "BUY", exact).when(F.col("side") == "SELL", -exact), F.lit(0).cast(AMOUNT))

    seen = rfqs.where(F.col(opened).isNotNull() & (F.col(closed).isNull() | (F.col(closed) > F.col(opened)))).select(
        F.col("base_asset").alias("asset"), opened, closed, signed("quote_quantity").alias("value"), signed("quantity").alias("quantity")
    )
    adds = seen.select("asset", F.col(opened).alias("at"), F.lit(1).cast("bigint").alias("open_rfqs"), "value", "quantity")
    takes = seen.where(F.col(closed).isNotNull()).select(
        "asset", F.col(closed).alias("at"), F.lit(-1).cast("bigint").alias("open_rfqs"),
        (-F.col("value")).alias("value"), (-F.col("quantity")).alias("quantity"),
    )
    return adds.unionByName(takes).withColumn("tick", F.lit(None).cast(TICK))


def price_changes(ticks: DataFrame, at: Column, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Prices in the base currency as changes of their asset at check ``at``."""
    suffix = f"/{cfg.base_currency}"
    nothing = F.lit(0).cast(AMOUNT)
    return ticks.where(F.col("pair").endswith(suffix)).select(
        F.expr(f"substring(pair, 1, length(pair) - {len(suffix)})").alias("asset"), at.alias("at"),
        F.lit(0).cast("bigint").alias("open_rfqs"), nothing.alias("value"), nothing.alias("quantity"),
        tick(F.col("price"), F.col("ts"), F.col("tick_id")).alias("tick"),
    ).where(F.col("tick").isNotNull())


def inventory_at_checks(changes: DataFrame, limits: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every asset's inventory and monitor measures from each check at which something changed.

    Adds ``current_delta, net_quantity, price, pnl_limit, delta_limit, vwap, current_pnl, status, alert`` to the
    columns of ``CHANGES``, which hold running totals here. Without open RFQs the measures are null.
    """
    summed = changes.groupBy("asset", "at").agg(
        *[F.sum(c).cast(t).alias(c) for c, t in (("open_rfqs", "bigint"), ("value", AMOUNT), ("quantity", AMOUNT))], F.max("tick").alias("tick")
    )
    so_far = Window.partitionBy("asset").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = summed.select(
        "asset", "at", F.sum("open_rfqs").over(so_far).alias("open_rfqs"), F.sum("value").over(so_far).cast(AMOUNT).alias("value"),
        F.sum("quantity").over(so_far).cast(AMOUNT).alias("quantity"), F.max("tick").over(so_far).alias("tick"),
    )
    held = F.col("open_rfqs") > 0
    bounds = inventory.resolve_limits(changes.select("asset").distinct(), limits, cfg)
    rows = running.join(bounds, "asset").withColumns({
        "current_delta": F.when(held, F.col("value").cast("double")), "net_quantity": F.when(held, F.col("quantity").cast("double")),
        "price": F.coalesce("tick.price", F.lit(0.0)),
    })
    return inventory.measured(rows).withColumn("status", F.when(held, F.col("status")))


def limit_calibration(rfqs: DataFrame, ticks: DataFrame, limits: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """How often every asset would have alerted at all checks of the past, and limits that would alert rarely.

    ``pnl_p01`` is the smallest P&L that at least 1% of an asset's measured checks stay at or below,
    ``delta_p99`` the smallest open value that at least 99% stay within.
    """
    end = ticks.select(last_check(F.max("ts")).alias("end"))
    opened = rfqs.withColumns({"opened": next_check(F.col("accepted_at")), "closed": next_check(F.col("executed_at"))})
    changes = rfq_changes(opened, "opened", "closed").unionByName(price_changes(ticks, next_check(F.col("ts")), cfg))
    states = inventory_at_checks(changes.join(F.broadcast(end), F.col("at") <= F.col("end")).drop("end"), limits, cfg)  # one row
    following = F.lead("at").over(Window.partitionBy("asset").orderBy("at"))
    after_end = F.col("end") + F.expr(f"INTERVAL {MINUTES} MINUTES")
    lasting = (
        states.withColumn("following", following).crossJoin(F.broadcast(end))  # one row
        .withColumn("n", checks_between(F.col("at"), F.coalesce("following", after_end)))
        .where(F.col("open_rfqs") > 0)
        .groupBy("asset", "status", "alert", "current_pnl", F.abs("current_delta").alias("size")).agg(F.sum("n").alias("n"))
    )

    def total(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0).cast("bigint"))

    def smallest(value: str, percent: int, name: str) -> DataFrame:
        counted = lasting.where(F.col("status") == "ok").groupBy("asset", value).agg(F.sum("n").alias("n"))
        by_asset = Window.partitionBy("asset")
        reached = F.sum("n").over(by_asset.orderBy(value)) * 100 >= F.sum("n").over(by_asset) * percent
        return counted.withColumn("reached", reached).where("reached").groupBy("asset").agg(F.min(value).alias(name))

    alerts = {"pnl_alerts": "PNL", "delta_alerts": "DELTA", "both_alerts": "PNL AND DELTA"}
    counts = lasting.groupBy("asset").agg(
        F.sum("n").alias("checks"), total(F.col("status") == "flat").alias("flat_checks"),
        *[total(F.col("alert") == kind).alias(name) for name, kind in alerts.items()],
    )
    return counts.join(smallest("current_pnl", 1, "pnl_p01"), "asset", "left").join(smallest("size", 99, "delta_p99"), "asset", "left")
