"""Checks of the raw snapshot rows: by themselves, and against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskrecon.config import DEFAULT_CONFIG, DeskConfig
from deskrecon.functions.columns import nan_to_null, zero_if_missing
from deskrecon.operators.periods import assign_to_periods, period_sql, small_periods
from deskrecon.operators.snapshots import SNAPSHOT_CTES

# Stored and recomputed values may differ by this much.
TOLERANCE = 0.01


def snapshot_faults(positions: DataFrame) -> DataFrame:
    """One row per snapshot row and fault; sound rows are left out.

    * ``copy``: a row with a smaller id is equal in all other columns.
    * ``late``: the row is later than the first of its snapshot.
    * ``no_price``, ``no_quantity``: the price, or the held or required quantity, is missing.
    * ``price_conflict``: the asset has several prices in the snapshot.
    * ``native``, ``nominal``: the stored difference is not held minus
      required, or not worth what is stored, by more than 0.01.

    NaN counts as missing.
    """
    rows = positions.select(*[nan_to_null(c).alias(c) if t == "double" else F.col(c) for c, t in positions.dtypes])
    per_asset = rows.groupBy("epoch", "asset").agg(
        F.min("ts").alias("asset_ts"), (F.min("price") < F.max("price")).alias("conflict")
    )
    per_epoch = per_asset.groupBy("epoch").agg(F.min("asset_ts").alias("first_ts"))
    same = Window.partitionBy(*[c for c in rows.columns if c != "recon_id"])
    joined = (
        rows.withColumn("first_id", F.min("recon_id").over(same))
        .join(per_asset, ["epoch", "asset"]).join(per_epoch, "epoch")
    )
    native = F.col("native_difference") * F.col("price")
    held = (F.col("current_quantity") - F.col("desired_quantity")) * F.col("price")
    faults = {
        "copy": F.col("first_id") < F.col("recon_id"),
        "late": F.col("ts") > F.col("first_ts"),
        "no_price": F.col("price").isNull(),
        "no_quantity": F.col("current_quantity").isNull() | F.col("desired_quantity").isNull(),
        "price_conflict": F.col("conflict") & F.col("price").isNotNull(),
        "native": F.abs(native - held) > TOLERANCE,
        "nominal": F.abs(F.col("nominal_difference") - native) > TOLERANCE,
    }
    found = F.array_compact(F.array(*[F.when(hit, F.lit(name)) for name, hit in faults.items()]))
    return joined.select("recon_id", F.explode(found).alias("fault"), "epoch", "account", "asset")


def ledger_reconciliation(
    positions: DataFrame, ledger: DataFrame, periods: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """What the booked mutations leave unexplained of every account's balance changes.

    One row per period, account and asset held at either end or moved in
    between. ``movements`` sums the mutations after the earlier snapshot up to
    the later one, whenever they were booked. The unexplained amount is valued
    at the asset's greatest price in the later snapshot, else in the earlier
    one, and is a break above the desk's threshold.
    """
    p = small_periods(periods, cfg).select("epoch_t_1", "epoch_t")
    keys = ["epoch_t_1", "epoch_t", "account", "asset"]
    balances = positions.groupBy("epoch", "account", "asset").agg(F.sum(zero_if_missing("current_quantity")).alias("held"))
    moved = assign_to_periods(ledger.select("ts", "account", "asset", "quantity"), periods, "ts", "open", "closed", cfg)
    none = F.lit(0.0)
    amounts = (
        balances.join(p, F.col("epoch") == F.col("epoch_t"))
        .select(*keys, none.alias("opening"), F.col("held").alias("closing"), none.alias("movements"))
        .unionByName(balances.join(p, F.col("epoch") == F.col("epoch_t_1"))
                     .select(*keys, F.col("held").alias("opening"), none.alias("closing"), none.alias("movements")))
        .unionByName(moved.select(*keys, none.alias("opening"), none.alias("closing"),
                                  zero_if_missing("quantity").alias("movements")))
    )
    totals = amounts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("opening", "closing", "movements")])
    prices = positions.groupBy("epoch", "asset").agg(F.max(nan_to_null("price")).alias("price"))
    for end in ("t", "t_1"):
        at_end = prices.withColumnsRenamed({"epoch": f"epoch_{end}", "price": f"price_{end}"})
        totals = totals.join(at_end, [f"epoch_{end}", "asset"], "left")
    unexplained = F.col("closing") - F.col("opening") - F.col("movements")
    return (
        totals.withColumn("unexplained", unexplained).withColumn("price", F.coalesce("price_t", "price_t_1"))
        .withColumn("unexplained_value", F.col("unexplained") * F.col("price"))
        .select(*keys, "opening", "closing", "movements", "unexplained", "price", "unexplained_value",
                F.coalesce(F.abs("unexplained_value") > cfg.break_threshold, F.lit(False)).alias("is_break"))
    )


# Checking SQL (DuckDB). NaN is told by its text.
SNAPSHOT_FAULTS_SQL = """
WITH n AS (
  SELECT recon_id, epoch, ts, account, asset,
         CASE WHEN CAST(price AS VARCHAR) NOT LIKE '%nan' THEN price END AS price,
         CASE WHEN CAST(current_quantity AS VARCHAR) NOT LIKE '%nan' THEN current_quantity END AS current_quantity,
         CASE WHEN CAST(desired_quantity AS VARCHAR) NOT LIKE '%nan' THEN desired_quantity END AS desired_quantity,
         CASE WHEN CAST(global_desired_quantity AS VARCHAR) NOT LIKE '%nan' THEN global_desired_quantity END AS global_desired_quantity,
         CASE WHEN CAST(expected_quantity AS VARCHAR) NOT LIKE '%nan' THEN expected_quantity END AS expected_quantity,
         CASE WHEN CAST(native_difference AS VARCHAR) NOT LIKE '%nan' THEN native_difference END AS native_difference,
         CASE WHEN CAST(nominal_difference AS VARCHAR) NOT LIKE '%nan' THEN nominal_difference END AS nominal_difference,
         CASE WHEN CAST(nominal_quantity AS VARCHAR) NOT LIKE '%nan' THEN nominal_quantity END AS nominal_quantity,
         CASE WHEN CAST(nominal_pending AS VARCHAR) NOT LIKE '%nan' THEN nominal_pending END AS nominal_pending
  FROM recon_positions),
f AS (
  SELECT *, min(recon_id) OVER (PARTITION BY epoch, ts, account, asset, price, current_quantity, desired_quantity,
              global_desired_quantity, expected_quantity, native_difference, nominal_difference, nominal_quantity,
              nominal_pending) AS first_id,
         min(ts) OVER (PARTITION BY epoch) AS first_ts,
         min(price) OVER (PARTITION BY epoch, asset) < max(price) OVER (PARTITION BY epoch, asset) AS conflict
  FROM n)
SELECT recon_id, 'copy' AS fault, epoch, account, asset FROM f WHERE first_id < recon_id
UNION ALL SELECT recon_id, 'late', epoch, account, asset FROM f WHERE ts > first_ts
UNION ALL SELECT recon_id, 'no_price', epoch, account, asset FROM f WHERE price IS NULL
UNION ALL SELECT recon_id, 'no_quantity', epoch, account, asset FROM f
  WHERE current_quantity IS NULL OR desired_quantity IS NULL
UNION ALL SELECT recon_id, 'price_conflict', epoch, account, asset FROM f WHERE conflict AND price IS NOT NULL
UNION ALL SELECT recon_id, 'native', epoch, account, asset FROM f
  WHERE abs(native_difference * price - (current_quantity - desired_quantity) * price) > 0.01
UNION ALL SELECT recon_id, 'nominal', epoch, account, asset FROM f
  WHERE abs(nominal_difference - native_difference * price) > 0.01"""
LEDGER_RECONCILIATION_SQL = period_sql(SNAPSHOT_CTES, """
SELECT *, coalesce(abs(unexplained_value) > 2000, false) AS is_break FROM (
  SELECT *, unexplained * price AS unexplained_value FROM (
    SELECT m.epoch_t_1, m.epoch_t, m.account, m.asset, sum(opening) AS opening, sum(closing) AS closing,
           sum(movements) AS movements, sum(closing) - sum(opening) - sum(movements) AS unexplained,
           coalesce((SELECT max(price) FROM normalized n WHERE n.epoch = m.epoch_t AND n.asset = m.asset),
                    (SELECT max(price) FROM normalized n WHERE n.epoch = m.epoch_t_1 AND n.asset = m.asset)) AS price
    FROM (
      SELECT p.epoch_t_1, p.epoch_t, account, asset, 0 AS opening, coalesce(current_quantity, 0) AS closing, 0 AS movements
      FROM periods p JOIN normalized n ON n.epoch = p.epoch_t
      UNION ALL
      SELECT p.epoch_t_1, p.epoch_t, account, asset, coalesce(current_quantity, 0), 0, 0
      FROM periods p JOIN normalized n ON n.epoch = p.epoch_t_1
      UNION ALL
      SELECT p.epoch_t_1, p.epoch_t, account, asset, 0, 0,
             CASE WHEN CAST(quantity AS VARCHAR) LIKE '%nan' THEN 0 ELSE coalesce(quantity, 0) END
      FROM periods p JOIN ledger_mutations l ON l.ts > p.ts_t_1 AND l.ts <= p.ts_t) m
    GROUP BY m.epoch_t_1, m.epoch_t, m.account, m.asset) t) v""")
