"""The ledger mutations that explain a break."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskrecon.config import DEFAULT_CONFIG, DeskConfig
from deskrecon.functions.columns import nan_to_null
from deskrecon.functions.joins import written_once
from deskrecon.operators.periods import assign_to_periods

KEYS = ["epoch_t_1", "epoch_t", "asset"]


def _meeting(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sets made of one part of each side that add up to the break's residual.

    Parts are keyed by the size of their sum, in steps twice as wide as the slack, so a part meets only those that
    can complete it and a busy asset is spread over many keys. The ids of a set's left part are the smaller ones, so
    each way to split a set is looked at once.
    """
    step = 2 * F.col("slack")
    needed = F.col("residual") - F.col("total")
    asking = left.select(
        *KEYS, "residual", "slack", F.col("ids").alias("first_ids"), F.col("total").alias("first_total"),
        F.explode(F.sequence(F.floor((needed - F.col("slack")) / step), F.floor((needed + F.col("slack")) / step))).alias("place"),
    )
    offered = right.select(*KEYS, "ids", "total", F.floor(F.col("total") / step).alias("place"))
    miss = F.abs(F.col("first_total") + F.col("total") - F.col("residual"))
    ordered = (F.size("first_ids") == 0) | (F.element_at("first_ids", -1) < F.element_at("ids", 1))
    return asking.join(offered, [*KEYS, "place"]).where(ordered & (miss <= F.col("slack"))).select(
        *KEYS, F.concat("first_ids", "ids").alias("ids"), miss.alias("miss")
    )


def _smallest(sets: DataFrame) -> DataFrame:
    """The smallest set of each break, and how many sets of that size add up as well."""
    by_size = sets.groupBy(*KEYS, F.size("ids").alias("n")).agg(F.count("*").alias("ways"), F.min(F.struct("miss", "ids")).alias("best"))
    return by_size.groupBy(*KEYS).agg(F.min(F.struct("n", "ways", "best")).alias("found")).select(
        *KEYS, F.col("found.best.ids").alias("mutation_ids"), F.col("found.ways").alias("ways")
    )


def break_explanations(
    explained: DataFrame, ledger: DataFrame, periods: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG,
    tolerance: float = 0.01, max_movements: int = 100,
) -> DataFrame:
    """For every break, the fewest ledger mutations of its asset and period that add up to what is unexplained.

    ``explained`` holds the moves netted against expected flows (``breaks.explained_moves``). A set adds up when
    it is worth the residual to within ``tolerance``; of several smallest sets the closest is returned, then the one
    with the smallest ids, and ``ways`` counts them. Mutations count from after the earlier snapshot up to the later
    one, whenever they were booked.

    * ``explained``: one to four mutations add up.
    * ``unexplained``: no set of up to four does.
    * ``open``: no set of up to two does, and the asset moved more than ``max_movements`` times in the period, so
      larger sets were not tried.
    """
    slack = F.lit(tolerance) * F.abs(F.col("breaks_native") / F.col("breaks_nominal"))
    found = written_once(explained.where("is_break").select(
        *KEYS, F.col("breaks_native").alias("residual"), F.col("breaks_nominal").alias("residual_value"), slack.alias("slack")
    ))
    amounts = ledger.select("mutation_id", "ts", "asset", nan_to_null("quantity").alias("total")).where("total <> 0")
    moved = assign_to_periods(amounts, periods, "ts", "open", "closed", cfg)
    singles = written_once(moved.select(*KEYS, "mutation_id", "total").join(found, KEYS).select(
        *KEYS, "residual", "slack", F.array("mutation_id").alias("ids"), "total"
    ))
    nothing = found.select(*KEYS, "residual", "slack", F.expr("CAST(array() AS array<bigint>)").alias("ids"), F.lit(0.0).alias("total"))
    short = written_once(_smallest(_meeting(nothing.unionByName(singles), singles)))

    movements = singles.groupBy(*KEYS).agg(F.count("*").alias("movements"))
    searched = movements.where(F.col("movements") <= max_movements).join(short, KEYS, "left_anti").select(*KEYS)
    few = singles.join(searched, KEYS)
    other = few.select(*KEYS, F.col("ids").alias("next_ids"), F.col("total").alias("next_total"))
    pairs = written_once(few.join(other, KEYS).where("ids[0] < next_ids[0]").select(
        *KEYS, "residual", "slack", F.concat("ids", "next_ids").alias("ids"), (F.col("total") + F.col("next_total")).alias("total")
    ))
    long = _smallest(_meeting(pairs, few.unionByName(pairs)))

    moves = F.coalesce("movements", F.lit(0))
    status = (
        F.when(F.col("mutation_ids").isNotNull(), "explained").when(moves > max_movements, "open").otherwise("unexplained")
    )
    parts = [found.drop("slack"), movements, short.unionByName(long)]
    return reduce(lambda a, b: a.join(b, KEYS, "left"), parts).select(
        *KEYS, "residual", "residual_value", moves.alias("movements"), status.alias("status"), "mutation_ids",
        F.coalesce("ways", F.lit(0)).alias("ways"),
    )
