"""Equity of each asset bucket and the attribution of its change.

For every period and bucket the sums run over that period's aligned rows
whose asset is in the bucket, with q1, q0 the later and earlier corrected
``diff_native``, p1, p0 the prices and f1, f0 the FX rates:

=====================  ==========================================
equity_t               sum(q1*p1) / f1
equity_t_1             sum(q0*p0) / f0
long_equity            sum of positive q1*p1, / f1
short_equity           sum of negative q1*p1, / f1
equity_lag             sum(q0*p1) / f1
delta_equity           equity_t - equity_t_1
delta_price_diff       sum((p1 - p0)*q0) / f1
delta_pos_diff         sum((q1 - q0)*p1) / f1
delta_fx_diff          sum(q0*p0)/f1 - sum(q0*p0)/f0
delta_market_diff      delta_price_diff + delta_fx_diff
aum_t, aum_t_1         sum(current_nominal) / f at each end
=====================  ==========================================

Sums are taken first and divided once, in this order, because the overview
truncates each metric to a whole number. All metrics of all buckets come out
of one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskrecon.config import BUCKETS, DEFAULT_CONFIG, DeskConfig
from deskrecon.functions.columns import divide, truncate_to_long


def bucket_tags(asset: Column, cfg: DeskConfig = DEFAULT_CONFIG) -> Column:
    """The overlapping buckets of an asset: crypto, or stable plus usd_stable / eur_stable."""
    stable = asset.isin(list(cfg.stables))
    eur = asset == F.lit(cfg.base_currency)
    return (
        F.when(~stable, F.array(F.lit("crypto")))
        .when(eur, F.array(F.lit("stable"), F.lit("eur_stable")))
        .otherwise(F.array(F.lit("stable"), F.lit("usd_stable")))
    )


def asset_buckets(corrected: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per corrected row and bucket it belongs to; stable rows appear twice."""
    return corrected.select(
        "epoch", "asset", "price", "ts", F.explode(bucket_tags(F.col("asset"), cfg)).alias("bucket")
    )


SUM_COLUMNS = ("s_a1", "s_a0", "s_lag", "s_long", "s_short", "s_price", "s_pos", "s_c1", "s_c0")


def bucket_sums(
    aligned: DataFrame, periods: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG,
    keys: tuple[str, ...] = ("epoch_t", "epoch_t_1"),
) -> DataFrame:
    """Raw sums of every period and bucket, with the period's FX rates.

    Empty buckets get a row with zero sums: every period is expanded into its
    four buckets (a fixed four-element array, not a join) and left-joined to
    the aggregate.
    """
    q1, q0 = F.col("diff_native_t"), F.col("diff_native_t_1")
    p1, p0 = F.col("price_t"), F.col("price_t_1")
    a1 = q1 * p1
    tagged = aligned.select(
        *keys, F.explode(bucket_tags(F.col("asset"), cfg)).alias("bucket"),
        a1.alias("a1"), (q0 * p0).alias("a0"), (q0 * p1).alias("lag"),
        ((p1 - p0) * q0).alias("price_eff"), ((q1 - q0) * p1).alias("pos_eff"),
        F.col("current_nominal_t").alias("c1"), F.col("current_nominal_t_1").alias("c0"),
    )
    sums = tagged.groupBy(*keys, "bucket").agg(
        F.sum("a1").alias("s_a1"), F.sum("a0").alias("s_a0"), F.sum("lag").alias("s_lag"),
        F.sum(F.when(F.col("a1") > 0, F.col("a1"))).alias("s_long"),
        F.sum(F.when(F.col("a1") < 0, F.col("a1"))).alias("s_short"),
        F.sum("price_eff").alias("s_price"), F.sum("pos_eff").alias("s_pos"),
        F.sum("c1").alias("s_c1"), F.sum("c0").alias("s_c0"),
    )
    frame = periods.select(
        *keys, "fx_t", "fx_t_1", F.explode(F.array(*[F.lit(b) for b in BUCKETS])).alias("bucket")
    )
    out = frame.join(sums, [*keys, "bucket"], "left")
    zero = F.lit(0.0)
    return out.select(
        *keys, "bucket", "fx_t", "fx_t_1",
        *[F.coalesce(c, zero).alias(c) for c in SUM_COLUMNS],
    )


def _metrics(sums: DataFrame, keys: tuple[str, ...] = ("epoch_t", "epoch_t_1")) -> DataFrame:
    f1, f0 = F.col("fx_t"), F.col("fx_t_1")
    equity_t = divide("s_a1", f1)
    equity_t_1 = divide("s_a0", f0)
    price = divide("s_price", f1)
    fx_eff = divide("s_a0", f1) - divide("s_a0", f0)
    return sums.select(
        *keys, "bucket",
        equity_t.alias("equity_t"), equity_t_1.alias("equity_t_1"),
        divide("s_long", f1).alias("long_equity"), divide("s_short", f1).alias("short_equity"),
        divide("s_lag", f1).alias("equity_lag"), (equity_t - equity_t_1).alias("delta_equity"),
        price.alias("delta_price_diff"), divide("s_pos", f1).alias("delta_pos_diff"),
        fx_eff.alias("delta_fx_diff"), (price + fx_eff).alias("delta_market_diff"),
        divide("s_c1", f1).alias("aum_t"), divide("s_c0", f0).alias("aum_t_1"),
    ).withColumn("delta_aum", F.col("aum_t") - F.col("aum_t_1"))


def bucket_metrics(
    aligned: DataFrame, periods: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG,
    keys: tuple[str, ...] = ("epoch_t", "epoch_t_1"),
) -> DataFrame:
    """Every double metric of every period and bucket, from one aggregation."""
    return _metrics(bucket_sums(aligned, periods, cfg, keys), keys)


KEY = ("epoch_t", "epoch_t_1", "bucket")


def equity(metrics: DataFrame) -> DataFrame:
    """Equity at both ends, the lagged equity and the change, per period and bucket."""
    return metrics.select(*KEY, "equity_t", "equity_t_1", "equity_lag", "delta_equity")


def long_short_exposure(metrics: DataFrame) -> DataFrame:
    """Long and short exposure at the later end, per period and bucket."""
    return metrics.select(*KEY, "long_equity", "short_equity")


def equity_attribution(metrics: DataFrame) -> DataFrame:
    """Price, position, FX and market effects of the equity change, per period and bucket."""
    return metrics.select(*KEY, "delta_price_diff", "delta_pos_diff", "delta_fx_diff", "delta_market_diff")


def aum(metrics: DataFrame) -> DataFrame:
    """Gross holdings value at both ends and its change, per period and bucket."""
    return metrics.select(*KEY, "aum_t", "aum_t_1", "delta_aum")


OVERVIEW_METRICS = (
    "equity_t", "equity_t_1", "long_equity", "short_equity", "equity_lag", "delta_equity",
    "delta_price_diff", "delta_pos_diff", "delta_fx_diff", "delta_market_diff",
)


def bucket_overview(metrics: DataFrame, keys: tuple[str, ...] = KEY) -> DataFrame:
    """The desk's overview: the ten metrics truncated toward zero, each separately."""
    return metrics.select(*keys, *[truncate_to_long(m).alias(m) for m in OVERVIEW_METRICS])


# Checking SQL (DuckDB) for the bucket metrics; builds on the period CTEs.
METRIC_CTES = """
buckets AS (SELECT * FROM (VALUES ('crypto'), ('stable'), ('usd_stable'), ('eur_stable')) b(bucket)),
tagged AS (
  SELECT a.epoch_t, a.epoch_t_1, b.bucket,
         diff_native_t * price_t AS a1, diff_native_t_1 * price_t_1 AS a0, diff_native_t_1 * price_t AS lag,
         (price_t - price_t_1) * diff_native_t_1 AS pe, (diff_native_t - diff_native_t_1) * price_t AS po,
         current_nominal_t AS c1, current_nominal_t_1 AS c0
  FROM aligned a JOIN buckets b ON
       (b.bucket = 'crypto' AND a.asset NOT IN ('EUR', 'FDUSD', 'USD', 'USDC', 'USDT'))
    OR (b.bucket = 'stable' AND a.asset IN ('EUR', 'FDUSD', 'USD', 'USDC', 'USDT'))
    OR (b.bucket = 'usd_stable' AND a.asset IN ('FDUSD', 'USD', 'USDC', 'USDT'))
    OR (b.bucket = 'eur_stable' AND a.asset = 'EUR')),
sums AS (
  SELECT p.epoch_t, p.epoch_t_1, b.bucket, nullif(p.fx_t, 0) AS f1, nullif(p.fx_t_1, 0) AS f0,
         coalesce(sum(a1), 0) AS s_a1, coalesce(sum(a0), 0) AS s_a0, coalesce(sum(lag), 0) AS s_lag,
         coalesce(sum(a1) FILTER (WHERE a1 > 0), 0) AS s_long, coalesce(sum(a1) FILTER (WHERE a1 < 0), 0) AS s_short,
         coalesce(sum(pe), 0) AS s_pe, coalesce(sum(po), 0) AS s_po,
         coalesce(sum(c1), 0) AS s_c1, coalesce(sum(c0), 0) AS s_c0
  FROM periods p CROSS JOIN buckets b
  LEFT JOIN tagged t ON t.epoch_t = p.epoch_t AND t.epoch_t_1 = p.epoch_t_1 AND t.bucket = b.bucket
  GROUP BY p.epoch_t, p.epoch_t_1, b.bucket, p.fx_t, p.fx_t_1),
metrics AS (
  SELECT epoch_t, epoch_t_1, bucket,
         s_a1 / f1 AS equity_t, s_a0 / f0 AS equity_t_1, s_long / f1 AS long_equity, s_short / f1 AS short_equity,
         s_lag / f1 AS equity_lag, s_a1 / f1 - s_a0 / f0 AS delta_equity,
         s_pe / f1 AS delta_price_diff, s_po / f1 AS delta_pos_diff, s_a0 / f1 - s_a0 / f0 AS delta_fx_diff,
         s_pe / f1 + (s_a0 / f1 - s_a0 / f0) AS delta_market_diff,
         s_c1 / f1 AS aum_t, s_c0 / f0 AS aum_t_1, s_c1 / f1 - s_c0 / f0 AS delta_aum
  FROM sums)
"""
EQUITY_SELECT = "SELECT epoch_t, epoch_t_1, bucket, equity_t, equity_t_1, equity_lag, delta_equity FROM metrics"
LONG_SHORT_SELECT = "SELECT epoch_t, epoch_t_1, bucket, long_equity, short_equity FROM metrics"
ATTRIBUTION_SELECT = (
    "SELECT epoch_t, epoch_t_1, bucket, delta_price_diff, delta_pos_diff, delta_fx_diff, delta_market_diff FROM metrics"
)
AUM_SELECT = "SELECT epoch_t, epoch_t_1, bucket, aum_t, aum_t_1, delta_aum FROM metrics"
OVERVIEW_SELECT = "SELECT epoch_t, epoch_t_1, bucket, " + ", ".join(
    f"CAST(trunc({m}) AS BIGINT) AS {m}" for m in OVERVIEW_METRICS
) + " FROM metrics"
ASSET_BUCKETS_SELECT = """
SELECT c.epoch, c.asset, c.price, c.ts, b.bucket FROM corrected c JOIN buckets b ON
       (b.bucket = 'crypto' AND c.asset NOT IN ('EUR', 'FDUSD', 'USD', 'USDC', 'USDT'))
    OR (b.bucket = 'stable' AND c.asset IN ('EUR', 'FDUSD', 'USD', 'USDC', 'USDT'))
    OR (b.bucket = 'usd_stable' AND c.asset IN ('FDUSD', 'USD', 'USDC', 'USDT'))
    OR (b.bucket = 'eur_stable' AND c.asset = 'EUR')"""


def _metric_sql(select: str) -> str:
    from deskrecon.operators.periods import PERIOD_CTES
    from deskrecon.operators.snapshots import SNAPSHOT_CTES

    return f"WITH {SNAPSHOT_CTES}, {PERIOD_CTES}, {METRIC_CTES} {select}"


EQUITY_SQL = _metric_sql(EQUITY_SELECT)
LONG_SHORT_EXPOSURE_SQL = _metric_sql(LONG_SHORT_SELECT)
EQUITY_ATTRIBUTION_SQL = _metric_sql(ATTRIBUTION_SELECT)
AUM_SQL = _metric_sql(AUM_SELECT)
BUCKET_OVERVIEW_SQL = _metric_sql(OVERVIEW_SELECT)
ASSET_BUCKETS_SQL = _metric_sql(ASSET_BUCKETS_SELECT)
