"""Moves judged by their own asset's past, and overviews as they were known on earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskrecon.config import DEFAULT_CONFIG, DeskConfig
from deskrecon.functions.columns import nan_to_null
from deskrecon.functions.joins import written_once
from deskrecon.operators import attribution, periods, snapshots


def unusual_moves(series: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every valued position move of a crypto asset, with how many of its earlier moves were as large.

    A move is unusual if at least 20 came before it and at most 1% of them were as large. ``series`` is the
    position series; a move needs a position at two successive snapshots.

    Earlier moves as large are counted exactly, without comparing all pairs: an asset's moves are split in halves
    again and again, and every move in a later half counts those in the earlier half beside it. Each move
    thus takes part once per level, whose number grows with the logarithm of the snapshots.
    """
    crypto = series.where(~F.col("asset").isin(*cfg.stables)).select("asset", "epoch", nan_to_null("position").alias("position"), "price")
    by_epoch = Window.partitionBy("asset").orderBy("epoch")
    # The series has a row for every asset and snapshot, so the row before is the snapshot before.
    before = F.lag("position").over(by_epoch)
    moves = crypto.withColumn("before", before).where(F.col("position").isNotNull() & F.col("before").isNotNull()).select(
        "asset", "epoch", ((F.col("position") - F.col("before")) * F.col("price")).alias("move")
    )
    numbered = moves.withColumn("nr", (F.row_number().over(by_epoch) - 1).cast("bigint"))
    last = F.max("nr").over(Window.partitionBy("asset"))
    levels = F.expr("sequence(0, length(bin(last)) - 1)")
    halves = numbered.withColumn("last", last).withColumn("level", F.explode(levels)).select(
        "asset", "epoch", "move", "nr", "level", F.expr("shiftright(nr, level + 1)").alias("block"),
        F.expr("shiftright(nr, level) % 2").alias("is_later"),
    )
    # Peers of equal size count as well. Moves without a known size are never as large as another.
    size = nan_to_null(F.abs("move"))
    as_large = Window.partitionBy("asset", "level", "block").orderBy(size.desc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier = F.sum(F.when(size.isNotNull(), 1 - F.col("is_later"))).over(as_large)
    found = F.when((F.col("is_later") == 1) & size.isNotNull(), F.coalesce("earlier", F.lit(0)))
    counted = halves.withColumn("earlier", earlier).groupBy("asset", "epoch", "nr").agg(
        F.max("move").alias("move"), F.coalesce(F.sum(found), F.lit(0)).cast("bigint").alias("as_large")
    )
    unusual = (F.col("nr") >= 20) & (F.col("as_large") * 100 <= F.col("nr"))
    return counted.select("epoch", "asset", "move", F.col("nr").alias("earlier_moves"), "as_large", unusual.alias("is_unusual"))


def overview_restatements(
    net: DataFrame, corrections: DataFrame, period_table: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The equity overview of every period as it was known on the day of its end, and on each later day that changed it.

    ``net`` holds the valued snapshot rows before corrections. Only days on which a correction of either end was
    made can change a period, so each period is computed once for its first day and once for each of these.
    """
    spans = period_table.where(F.col("ts_t").isNotNull()).withColumn("first_day", F.to_date("ts_t"))
    made = corrections.select("epoch", F.to_date("created_at").alias("known_on")).distinct()
    later = [
        spans.join(made.withColumnRenamed("epoch", end), end).where(F.col("known_on") > F.col("first_day"))
        for end in ("epoch_t", "epoch_t_1")
    ]
    keys = ["epoch_t", "epoch_t_1", "known_on"]
    first = spans.withColumn("known_on", F.col("first_day"))
    versions = written_once(first.select(*keys, "fx_t", "fx_t_1").unionByName(later[0].select(*keys, "fx_t", "fx_t_1")).unionByName(
        later[1].select(*keys, "fx_t", "fx_t_1")
    ).distinct())

    # A snapshot as known on a day is told apart by both, so the usual corrections apply to it.
    as_known = F.struct("epoch", "known_on").alias("version")
    ends = versions.select(F.col("epoch_t").alias("epoch"), "known_on").union(versions.select("epoch_t_1", "known_on")).distinct()
    fixes = snapshots.corrections_scan(corrections).join(ends, "epoch").where(F.to_date("created_at") <= F.col("known_on"))
    rows = snapshots.apply_corrections(
        net.join(ends, "epoch").withColumn("epoch", as_known), fixes.withColumn("epoch", as_known)
    ).withColumns({"known_on": F.col("epoch.known_on"), "epoch": F.col("epoch.epoch")})

    def of_end(end: str) -> DataFrame:
        return rows.withColumnRenamed("epoch", end).join(versions.select(*keys), [end, "known_on"])

    aligned = periods.pair_ends(of_end("epoch_t"), of_end("epoch_t_1"), keys)
    overview = attribution.bucket_overview(attribution.bucket_metrics(aligned, versions, cfg, tuple(keys)), (*keys, "bucket"))

    figures = F.struct(*attribution.OVERVIEW_METRICS)
    by_day = Window.partitionBy("epoch_t", "epoch_t_1", "bucket").orderBy("known_on")
    restated = overview.withColumn("before", F.lag(figures).over(by_day)).where(~figures.eqNullSafe(F.col("before")))
    return restated.select("epoch_t", "epoch_t_1", "bucket", "known_on", *attribution.OVERVIEW_METRICS)
