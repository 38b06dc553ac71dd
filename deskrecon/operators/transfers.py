"""Both legs of transfers between the desk's own accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskrecon.functions.joins import written_once

# Amounts within a step of this size (in logarithms) meet in one group, or in two that are neighbours.
STEP = 0.05


def _possible_pairs(legs: DataFrame, hours: int, tolerance: float) -> DataFrame:
    """Pairs of an outgoing and an incoming leg that fit in asset, time and amount.

    Legs meet on equal asset, day and size of amount, so a busy asset is spread over days and sizes.
    """
    amount, reach = F.abs("quantity"), F.expr(f"INTERVAL {hours} HOURS")
    size = lambda factor: F.floor(F.ln(amount * factor) / STEP)
    named = lambda side: [F.col(c).alias(f"{side}_{c}") for c in ("mutation_id", "account", "ts")] + [amount.alias(f"{side}_amount")]
    outgoing = legs.where("quantity < 0").select(
        "asset", *named("out"), F.explode(F.sequence(F.to_date(F.col("ts") - reach), F.to_date(F.col("ts") + reach))).alias("day"),
        F.sequence(size(1 - 2 * tolerance), size(1 + 2 * tolerance)).alias("sizes"),
    ).withColumn("size", F.explode("sizes")).drop("sizes")
    incoming = legs.where("quantity > 0").select("asset", *named("in"), F.to_date("ts").alias("day"), size(1).alias("size"))
    gap = F.greatest("out_ts", "in_ts") - F.least("out_ts", "in_ts")
    fits = (
        (F.col("out_account") != F.col("in_account")) & (F.col("gap") <= reach)
        & (F.abs(F.col("in_amount") - F.col("out_amount")) <= F.col("out_amount") * tolerance)
    )
    return outgoing.join(incoming, ["asset", "day", "size"]).withColumn("gap", gap).where(fits).select(
        F.struct("gap", F.col("out_mutation_id").alias("out_id"), F.col("in_mutation_id").alias("in_id")).alias("pair")
    )


def matched_legs(possible: DataFrame) -> DataFrame:
    """``out_id, in_id`` of the pairs made one by one, always the closest in time that is still possible.

    A pair that is the best one for both of its legs is made whatever happens elsewhere, so all such
    pairs are made at once. Then the pairs that their legs could have made otherwise are dropped, and the next ones
    follow, until none is possible. Each round is written, so a lost executor repeats its own tasks only.
    """
    made = []
    best = lambda leg: F.min("pair").over(Window.partitionBy(f"pair.{leg}"))
    while True:
        possible = written_once(possible.select("pair", (best("out_id") == F.col("pair")).alias("a"), (best("in_id") == F.col("pair")).alias("b")))
        chosen = possible.where("a AND b").select("pair.out_id", "pair.in_id")
        made.append(chosen)
        left = possible.where("NOT (a AND b)").select("pair", "pair.out_id", "pair.in_id")
        if left.isEmpty():
            break
        possible = left.join(chosen.select("out_id"), "out_id", "left_anti").join(chosen.select("in_id"), "in_id", "left_anti").select("pair")
    pairs = made[0]
    for more in made[1:]:
        pairs = pairs.unionByName(more)
    return pairs


def transfer_pairs(ledger: DataFrame, times: DataFrame, hours: int = 24, tolerance: float = 0.01) -> DataFrame:
    """Every leg of a transfer with its partner, and the first snapshot that holds only one of the two.

    ``times`` has the time of every snapshot. Legs without partner stay alone: money that left and never arrived, or
    arrived from nowhere.
    """
    legs = ledger.where((F.col("sub_type") == "TRANSFER") & (F.col("quantity") != 0) & ~F.isnan("quantity")).select(
        "mutation_id", "asset", "account", "ts", "quantity"
    )
    pairs = matched_legs(_possible_pairs(legs, hours, tolerance))
    both = pairs.select(F.col("out_id").alias("mutation_id"), F.col("in_id").alias("partner_id")).unionByName(
        pairs.select(F.col("in_id").alias("mutation_id"), F.col("out_id").alias("partner_id"))
    )
    partners = legs.select(
        F.col("mutation_id").alias("partner_id"), F.col("account").alias("partner_account"), F.col("ts").alias("partner_ts")
    )
    paired = legs.join(both, "mutation_id", "left").join(partners, "partner_id", "left")
    start, stop = F.least("ts", "partner_ts"), F.greatest("ts", "partner_ts")
    between = paired.where(F.col("partner_id").isNotNull()).select(
        "mutation_id", start.alias("start"), stop.alias("stop"), F.explode(F.sequence(F.to_date(start), F.to_date(stop))).alias("day")
    )
    taken = times.select("epoch", F.col("ts").alias("taken_at"), F.to_date("ts").alias("day"))
    split = between.join(taken, "day").where((F.col("taken_at") >= F.col("start")) & (F.col("taken_at") < F.col("stop"))).groupBy(
        "mutation_id"
    ).agg(F.min("epoch").alias("split_epoch"))
    return paired.join(split, "mutation_id", "left").select(
        "mutation_id", "asset", "account", "ts", "quantity", "partner_id", "partner_account", "split_epoch"
    )
