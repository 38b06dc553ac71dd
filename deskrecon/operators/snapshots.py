"""Balance snapshots: cleaning, netting over accounts, valuation and corrections.

A snapshot (epoch) holds one row per account and asset. The reconciliation
nets every asset over all accounts, values the own position at the snapshot
price and then applies the manual corrections of that epoch and asset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskrecon.config import DEFAULT_CONFIG, DeskConfig
from deskrecon.functions.columns import nan_to_null, sum_or_zero
from deskrecon.functions.joins import broadcast_checked

MEASURES = (
    "price", "current_quantity", "desired_quantity", "global_desired_quantity", "expected_quantity",
    "native_difference", "nominal_difference", "nominal_quantity",
)
NORMALIZED_COLUMNS = (
    "account", "asset", "price", "current_quantity", "desired_quantity", "global_desired_quantity",
    "expected_quantity", "native_difference", "nominal_difference", "nominal_quantity", "epoch", "ts",
)
GROUP_KEYS = ("epoch", "asset", "price", "ts")
CORRECTED_COLUMNS = (
    "epoch", "asset", "price", "ts", "current_quantity", "current_nominal", "diff_native", "diff_nominal",
    "correction_id", "comments", "created_at",
)


def normalize_positions(positions: DataFrame) -> DataFrame:
    """Keep the twelve columns the reconciliation uses; NaN measures become null.

    No row is removed, so rows written twice stay twice.
    """
    cols = []
    for c in NORMALIZED_COLUMNS:
        expr = nan_to_null(F.col(c).cast("double")) if c in MEASURES else F.col(c)
        cols.append(expr.alias(c))
    return positions.select(*cols)


def held_vs_required(normalized: DataFrame) -> DataFrame:
    """Summed held and required quantity per (epoch, asset, price, ts).

    Rows with a null group key are dropped first. "Required" is the
    ``global_desired_quantity``; nulls count as 0 and an all-null sum is 0.
    """
    keyed = normalized.where(
        F.col("epoch").isNotNull() & F.col("asset").isNotNull()
        & F.col("price").isNotNull() & F.col("ts").isNotNull()
    )
    return keyed.groupBy(*GROUP_KEYS).agg(
        sum_or_zero("current_quantity").alias("current_quantity"),
        sum_or_zero("global_desired_quantity").alias("desired_quantity"),
    )


def value_positions(held: DataFrame) -> DataFrame:
    """Own position in units (held minus required) and at the snapshot price."""
    diff = F.col("current_quantity") - F.coalesce(F.col("desired_quantity"), F.lit(0.0))
    return held.select(
        *GROUP_KEYS, "current_quantity", "desired_quantity",
        diff.alias("diff_native"),
        (diff * F.col("price")).alias("diff_nominal"),
        (F.col("current_quantity") * F.col("price")).alias("current_nominal"),
    )


def net_positions(normalized: DataFrame) -> DataFrame:
    """Net every asset over all accounts, per snapshot group, with its group count.

    ``group_count`` is the number of (price, ts) groups of the same epoch and
    asset; more than one means a second price or a late timestamp, and such an
    asset pairs several times when snapshots are aligned.
    """
    valued = value_positions(held_vs_required(normalized))
    per_asset = Window.partitionBy("epoch", "asset")
    return valued.withColumn("group_count", F.count(F.lit(1)).over(per_asset))


def corrections_scan(corrections: DataFrame) -> DataFrame:
    """All manual corrections, ``difference_native`` renamed to ``diff_native``."""
    return corrections.select(
        "correction_id", "epoch", "asset", F.col("difference_native").alias("diff_native"),
        "comments", "created_at",
    )


def correction_overrides(corrections: DataFrame) -> DataFrame:
    """Per (epoch, asset), the latest non-null value of every correction column.

    "Latest" is the greatest ``correction_id`` among the corrections where that
    column is not null, column by column.
    """
    cid = F.col("correction_id")

    def latest(c: str) -> F.Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), cid))

    return corrections.groupBy("epoch", "asset").agg(
        latest("diff_native").alias("fix_diff_native"),
        latest("comments").alias("comments"),
        F.max(cid).alias("correction_id"),
        latest("created_at").alias("created_at"),
    )


def apply_corrections(net: DataFrame, corrections: DataFrame, revalue: bool = False) -> DataFrame:
    """Overwrite netted rows with the latest non-null correction of their epoch and asset.

    Assets match exactly (case and spaces count). ``diff_nominal`` and
    ``current_nominal`` are left as valued before the correction, unless
    ``revalue=True``, which values the corrected ``diff_native`` again.
    Corrections that match no row add nothing, and applying twice equals
    applying once.
    """
    fixes = correction_overrides(corrections)
    joined = net.join(fixes, ["epoch", "asset"], "left")
    diff = F.coalesce(F.col("fix_diff_native"), F.col("diff_native"))
    nominal = diff * F.col("price") if revalue else F.col("diff_nominal")
    return joined.select(
        "epoch", "asset", "price", "ts", "current_quantity", "current_nominal",
        diff.alias("diff_native"), nominal.alias("diff_nominal"), "correction_id", "comments", "created_at",
    )


def corrected_snapshots(positions: DataFrame, corrections: DataFrame, revalue: bool = False) -> DataFrame:
    """The reconciliation's base table: clean, net, value and correct all snapshots."""
    net = value_positions(held_vs_required(normalize_positions(positions)))
    return apply_corrections(net, corrections_scan(corrections), revalue)


def unmatched_corrections(corrections: DataFrame, net: DataFrame) -> DataFrame:
    """Corrections that change nothing: no netted row has their epoch and exact asset.

    ``reason`` is ``no_epoch`` when the epoch has no netted row at all, else
    ``no_asset``.
    """
    keys = net.select("epoch", "asset").distinct()
    epochs = net.select("epoch").distinct().withColumn("epoch_known", F.lit(True))
    unmatched = corrections.join(keys, ["epoch", "asset"], "left_anti")
    return unmatched.join(epochs, "epoch", "left").select(
        "correction_id", "epoch", "asset", "diff_native",
        F.when(F.col("epoch_known"), F.lit("no_asset")).otherwise(F.lit("no_epoch")).alias("reason"),
    )


def snapshot_times(positions: DataFrame) -> DataFrame:
    """Timestamp of each snapshot: that of its first row in asset order.

    Among the rows of the smallest asset (binary order) the smallest ts wins;
    null timestamps are skipped, so an epoch without any ts gets null.
    """
    # A hash aggregation first keeps one row per epoch and asset (the earliest
    # ts), so the ordered pick over asset strings sees far fewer rows.
    per_asset = positions.groupBy("epoch", "asset").agg(F.min("ts").alias("ts"))
    first = F.min_by(F.col("ts"), F.when(F.col("ts").isNotNull(), F.col("asset")))
    return per_asset.groupBy("epoch").agg(first.alias("ts"))


def eur_rates(corrected: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per epoch with corrected EUR rows: their count and the rate (null unless exactly one)."""
    eur = corrected.where(F.col("asset") == F.lit(cfg.base_currency)).groupBy("epoch").agg(
        F.count(F.lit(1)).alias("eur_rows"), F.max("price").alias("eur_price"),
    )
    return eur.select("epoch", F.when(F.col("eur_rows") == 1, F.col("eur_price")).alias("fx"), "eur_rows")


def snapshot_fx(positions: DataFrame, corrected: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """EUR/USD rate per snapshot: the price of its one corrected EUR row.

    Null when the epoch has no EUR row or several (a second price or time).
    """
    epochs = positions.select("epoch").distinct()
    return epochs.join(eur_rates(corrected, cfg), "epoch", "left").select(
        "epoch", "fx", F.coalesce(F.col("eur_rows"), F.lit(0)).cast("long").alias("eur_rows"),
    )


def snapshot_by_epoch(positions: DataFrame, epochs: list[int]) -> DataFrame:
    """Every row of the requested epochs, unchanged, in ascending asset order.

    The epoch list becomes an ``IN`` predicate that reaches the Parquet scan.
    """
    if not epochs:
        return positions.limit(0)
    return positions.where(F.col("epoch").isin([int(e) for e in epochs])).orderBy("asset")


def snapshot_sorted(positions: DataFrame, epoch: int) -> DataFrame:
    """One snapshot's rows in ascending binary asset order."""
    return positions.where(F.col("epoch") == F.lit(int(epoch))).orderBy("asset")


def daily_cutoffs(spark, start: str, end: str, hour: int = DEFAULT_CONFIG.cutoff_hour) -> DataFrame:
    """One cut-off per day from ``start`` to ``end`` (dates, inclusive) at ``hour``:00."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day")
    )
    return days.select(
        "day",
        F.make_timestamp_ntz(
            F.year("day"), F.month("day"), F.day("day"), F.lit(hour), F.lit(0), F.lit(0)
        ).alias("cutoff"),
    )


def as_of_times(positions: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """For each cut-off, the greatest snapshot ts of the whole table at or before it.

    Distinct snapshot times are reduced to one maximum per calendar day; a
    running maximum over a dense calendar (one row per day, so bounded by the
    span in days) then gives the latest time before each day. A cut-off takes
    the later of that and the latest time on its own day up to the cut-off.
    Cut-offs before every snapshot get no row.
    """
    times = positions.select("ts").where(F.col("ts").isNotNull()).distinct()
    times = times.withColumn("day", F.to_date("ts"))
    cut = cutoffs.select("cutoff").distinct().withColumn("day", F.to_date("cutoff"))
    lo = times.select(F.min("day")).scalar()
    hi = cut.select(F.max("day")).scalar()
    spark = positions.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    per_day = times.groupBy("day").agg(F.max("ts").alias("day_max"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = calendar.join(per_day, "day", "left").select(
        F.date_add("day", 1).alias("day"), F.max("day_max").over(running).alias("before_day"),
    )
    same_day = cut.join(times, "day").where(F.col("ts") <= F.col("cutoff")).groupBy("cutoff").agg(
        F.max("ts").alias("same_day")
    )
    resolved = (
        cut.join(upto, "day", "left").join(same_day, "cutoff", "left")
        .select("cutoff", F.greatest("same_day", "before_day").alias("as_of_ts"))
        .where(F.col("as_of_ts").isNotNull())
    )
    return resolved


def snapshot_as_of(positions: DataFrame, cutoffs: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each cut-off, the whole snapshot stamped with the latest ts at or before it.

    Only rows whose ts equals that time exactly are returned, so rows of the
    same epoch stamped seconds later are left out. The resolved times (one
    row per cut-off) are broadcast behind a size check, so the snapshot rows
    are never shuffled on their time, where one value holds a whole snapshot.
    """
    resolved = broadcast_checked(as_of_times(positions, cutoffs), cfg.max_broadcast_rows)
    cols = [c for c in positions.columns]
    return positions.join(resolved, positions["ts"] == resolved["as_of_ts"]).select("cutoff", *cols)



# Checking SQL (DuckDB, input tables registered as views under their names),
# stating what the snapshot reports return. Tests compare the jobs with it.
# Common table expressions shared by the reports below.
SNAPSHOT_CTES = """
normalized AS (
  SELECT account, asset,
         CASE WHEN (CAST(price AS VARCHAR) LIKE '%nan') THEN NULL ELSE price END AS price,
         CASE WHEN (CAST(current_quantity AS VARCHAR) LIKE '%nan') THEN NULL ELSE current_quantity END AS current_quantity,
         CASE WHEN (CAST(desired_quantity AS VARCHAR) LIKE '%nan') THEN NULL ELSE desired_quantity END AS desired_quantity,
         CASE WHEN (CAST(global_desired_quantity AS VARCHAR) LIKE '%nan') THEN NULL ELSE global_desired_quantity END AS global_desired_quantity,
         CASE WHEN (CAST(expected_quantity AS VARCHAR) LIKE '%nan') THEN NULL ELSE expected_quantity END AS expected_quantity,
         CASE WHEN (CAST(native_difference AS VARCHAR) LIKE '%nan') THEN NULL ELSE native_difference END AS native_difference,
         CASE WHEN (CAST(nominal_difference AS VARCHAR) LIKE '%nan') THEN NULL ELSE nominal_difference END AS nominal_difference,
         CASE WHEN (CAST(nominal_quantity AS VARCHAR) LIKE '%nan') THEN NULL ELSE nominal_quantity END AS nominal_quantity,
         epoch, ts
  FROM recon_positions),
held AS (
  SELECT epoch, asset, price, ts,
         coalesce(sum(current_quantity), 0) AS current_quantity,
         coalesce(sum(global_desired_quantity), 0) AS desired_quantity
  FROM normalized
  WHERE epoch IS NOT NULL AND asset IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL
  GROUP BY epoch, asset, price, ts),
net AS (
  SELECT epoch, asset, price, ts, current_quantity, desired_quantity,
         current_quantity - desired_quantity AS diff_native,
         (current_quantity - desired_quantity) * price AS diff_nominal,
         current_quantity * price AS current_nominal,
         count(*) OVER (PARTITION BY epoch, asset) AS group_count
  FROM held),
corr AS (
  SELECT correction_id, epoch, asset, difference_native AS diff_native, comments, created_at
  FROM recon_corrections),
fixes AS (
  SELECT epoch, asset,
         arg_max(diff_native, correction_id) FILTER (WHERE diff_native IS NOT NULL) AS fix_diff,
         arg_max(comments, correction_id) FILTER (WHERE comments IS NOT NULL) AS comments,
         max(correction_id) AS correction_id,
         arg_max(created_at, correction_id) FILTER (WHERE created_at IS NOT NULL) AS created_at
  FROM corr GROUP BY epoch, asset),
corrected AS (
  SELECT n.epoch, n.asset, n.price, n.ts, n.current_quantity, n.current_nominal,
         coalesce(f.fix_diff, n.diff_native) AS diff_native, n.diff_nominal,
         f.correction_id, f.comments, f.created_at
  FROM net n LEFT JOIN fixes f ON n.epoch = f.epoch AND n.asset = f.asset),
epochs AS (SELECT DISTINCT epoch FROM recon_positions),
first_asset AS (
  SELECT epoch, min(asset) AS asset FROM recon_positions WHERE ts IS NOT NULL GROUP BY epoch),
times AS (
  SELECT e.epoch, t.ts FROM epochs e LEFT JOIN (
    SELECT p.epoch, min(p.ts) AS ts FROM recon_positions p
    JOIN first_asset a ON p.epoch = a.epoch AND p.asset = a.asset
    WHERE p.ts IS NOT NULL GROUP BY p.epoch) t ON e.epoch = t.epoch),
fx AS (
  SELECT e.epoch, CASE WHEN c.n = 1 THEN c.p END AS fx, coalesce(c.n, 0) AS eur_rows
  FROM epochs e LEFT JOIN (
    SELECT epoch, count(*) AS n, max(price) AS p FROM corrected WHERE asset = 'EUR' GROUP BY epoch
  ) c ON e.epoch = c.epoch)
"""

NORMALIZED_POSITIONS_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM normalized"
HELD_VS_REQUIRED_SQL = f"WITH {SNAPSHOT_CTES} SELECT epoch, asset, price, ts, current_quantity, desired_quantity FROM held"
VALUED_POSITIONS_SQL = (
    f"WITH {SNAPSHOT_CTES} SELECT epoch, asset, price, ts, current_quantity, desired_quantity, diff_native, "
    "diff_nominal, current_nominal FROM net"
)
NET_POSITIONS_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM net"
CORRECTIONS_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM corr"
CORRECTED_SNAPSHOTS_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM corrected"
UNMATCHED_CORRECTIONS_SQL = f"""WITH {SNAPSHOT_CTES}
SELECT c.correction_id, c.epoch, c.asset, c.diff_native,
       CASE WHEN c.epoch IN (SELECT epoch FROM net) THEN 'no_asset' ELSE 'no_epoch' END AS reason
FROM corr c
WHERE NOT EXISTS (SELECT 1 FROM net n WHERE n.epoch = c.epoch AND n.asset = c.asset)"""
SNAPSHOT_TIMES_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM times"
SNAPSHOT_FX_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM fx"
LATEST_TWO_SNAPSHOTS_SQL = """
SELECT * FROM recon_positions
WHERE epoch IN (SELECT DISTINCT epoch FROM recon_positions ORDER BY epoch DESC LIMIT 2)"""
LATEST_SNAPSHOT_SQL = "SELECT * FROM recon_positions WHERE epoch = (SELECT max(epoch) FROM recon_positions)"
SNAPSHOT_AS_OF_DAILY_SQL = """
WITH cutoffs AS (
  SELECT CAST(d AS DATE) + INTERVAL 22 HOUR AS cutoff
  FROM range(DATE '2024-01-01', DATE '2025-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
resolved AS (
  SELECT c.cutoff, (SELECT max(ts) FROM recon_positions p WHERE p.ts <= c.cutoff) AS as_of_ts FROM cutoffs c)
SELECT r.cutoff, p.* FROM resolved r JOIN recon_positions p ON p.ts = r.as_of_ts"""
