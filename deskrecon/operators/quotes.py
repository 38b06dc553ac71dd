"""How far client quotes get: the paths of their state changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# States that come at the same time stand in this order, any others after them by name.
STATES = ("CREATED", "ACCEPTED", "EXECUTED")


def median(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The exact median of ``value`` per group; with an even number, the mean of the middle two.

    Values are first counted by whole numbers, which shows where the middle lies. Only values
    that share its whole number are sorted, so no group has to fit into one task.
    """
    whole = rows.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(value).alias("_value"), F.floor(value).alias("_whole"))
    groups = [f"_{k}" for k in keys]
    by_whole = Window.partitionBy(*groups).orderBy("_whole")
    counted = whole.groupBy(*groups, "_whole").agg(F.count(F.lit(1)).alias("_n"))
    counted = counted.withColumn("_upto", F.sum("_n").over(by_whole)).withColumn("_all", F.sum("_n").over(Window.partitionBy(*groups)))
    # The middle places, counted from 1, are equal for an odd number.
    low, high, first = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1"), F.col("_upto") - F.col("_n")
    middle = counted.where((first < high) & (F.col("_upto") >= low)).select(
        *groups, "_whole", (low - first).alias("_low"), (high - first).alias("_high")
    )
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"m.{c}")) for c in (*groups, "_whole")]
    place = F.row_number().over(Window.partitionBy(*groups, "_whole").orderBy("_value"))
    held = whole.alias("r").join(middle.alias("m"), same).select("r.*", "m._low", "m._high").withColumn("_place", place)
    kept = held.where((F.col("_place") == F.col("_low")) | (F.col("_place") == F.col("_high")))
    return kept.groupBy(*[F.col(f"_{k}").alias(k) for k in keys]).agg(F.avg("_value").alias(name))


def quote_paths(events: DataFrame, rfqs: DataFrame) -> DataFrame:
    """RFQs and the median time they took, by month of their first state, asset and path.

    A path lists an RFQ's states by the time each was first reached, impossible ones included. Redelivered and late
    events don't change it.
    """
    reached = events.groupBy("rfq_id", "state").agg(F.min("ts").alias("ts"))
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, STATES)), F.col("state")), F.lit(0))
    step = F.struct("ts", F.when(rank == 0, len(STATES) + 1).otherwise(rank).alias("rank"), "state")
    steps = reached.groupBy("rfq_id").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    span = F.element_at("steps", -1)["ts"] - F.element_at("steps", 1)["ts"]
    part = lambda unit: F.extract(F.lit(unit), span)
    seconds = (part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")).cast("double")
    paths = steps.join(rfqs.select("rfq_id", "base_asset"), "rfq_id", "left").select(
        F.trunc(F.to_date(F.element_at("steps", 1)["ts"]), "month").alias("month"), "base_asset",
        F.array_join(F.col("steps.state"), ">").alias("path"), seconds.alias("seconds"),
    )
    keys = ["month", "base_asset", "path"]
    counts = paths.groupBy(*keys).agg(F.count(F.lit(1)).alias("rfqs"))
    medians = median(paths, keys, "seconds", "median_seconds")
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    return counts.alias("c").join(medians.alias("m"), same).select("c.*", "m.median_seconds")


# Checking SQL (DuckDB).
QUOTE_PATHS_SQL = """
WITH reached AS (SELECT rfq_id, state, min(ts) AS ts FROM rfq_events GROUP BY ALL),
ordered AS (
  SELECT rfq_id, string_agg(state, '>' ORDER BY ts, coalesce(list_position(['CREATED', 'ACCEPTED', 'EXECUTED'], state), 4), state) AS path,
         min(ts) AS first, max(ts) AS last
  FROM reached GROUP BY rfq_id)
SELECT CAST(date_trunc('month', first) AS DATE) AS month, q.base_asset, path, count(*) AS rfqs,
       median((epoch_us(last) - epoch_us(first)) / 1e6) AS median_seconds
FROM ordered o LEFT JOIN quote_requests q USING (rfq_id) GROUP BY ALL"""
