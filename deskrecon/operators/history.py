"""Per-asset history of the net native difference, one value per asset and day.

The store is kept long, ``(asset, snapshot_date, diff_native)``, as a dense
grid: one row for every asset it knows times every date it knows, null where
the value is unknown. The wide form (one ``diff_native_YYYYMMDD`` column per
date) exists only at the edges, for files exchanged with spreadsheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskrecon.config import DEFAULT_CONFIG, DeskConfig

PREFIX = "diff_native_"
HISTORY_COLUMNS = ("asset", "snapshot_date", "diff_native")


def history_wide(history: DataFrame) -> DataFrame:
    """One row per asset, one ``diff_native_YYYYMMDD`` column per date in ascending order.

    Spark finds the distinct dates (one per calendar day) and pivots; a
    missing pair or a null value gives a null cell.
    """
    labelled = history.select("asset", F.date_format("snapshot_date", "yyyyMMdd").alias("label"), "diff_native")
    wide = labelled.groupBy("asset").pivot("label").agg(F.first("diff_native", ignorenulls=True))
    return wide.select("asset", *[F.col(c).alias(f"{PREFIX}{c}") for c in wide.columns if c != "asset"])


def history_long(wide: DataFrame) -> DataFrame:
    """Dated rows from a wide history; columns without the date prefix are ignored.

    Every asset gets one row per date column, null cells included, so the
    result is the full asset x date grid.
    """
    def is_date_column(c: str) -> bool:
        suffix = c[len(PREFIX):]
        return c.startswith(PREFIX) and len(suffix) == 8 and suffix.isdigit()

    dated = [c for c in wide.columns if is_date_column(c)]
    if not dated:
        return wide.sparkSession.createDataFrame([], "asset string, snapshot_date date, diff_native double")
    cast = wide.select("asset", *[F.col(c).cast("double").alias(c) for c in dated])
    long = cast.unpivot("asset", dated, "label", "diff_native")
    return long.select(
        "asset",
        F.to_date(F.replace(F.col("label"), F.lit(PREFIX), F.lit("")), "yyyyMMdd").alias("snapshot_date"),
        "diff_native",
    )


def dense_grid(values: DataFrame, assets: DataFrame, dates: DataFrame) -> DataFrame:
    """Lay ``values`` on the grid of ``assets`` times ``dates``, null where unknown.

    The grid is the store's own shape, so its size is the output size. Each
    asset walks the calendar between the first and last known date (scalar
    subqueries, no driver round trip) and keeps the known dates through an
    equi-join on the date.
    """
    d = dates.select("snapshot_date").distinct()
    lo = d.select(F.min("snapshot_date")).scalar()
    hi = d.select(F.max("snapshot_date")).scalar()
    walked = assets.select("asset").distinct().select("asset", F.explode(F.sequence(lo, hi)).alias("snapshot_date"))
    grid = walked.join(d, "snapshot_date")
    v = values.select(*HISTORY_COLUMNS).groupBy("asset", "snapshot_date").agg(
        F.first("diff_native", ignorenulls=True).alias("diff_native")
    )
    return grid.join(v, ["asset", "snapshot_date"], "left").select(*HISTORY_COLUMNS)


def densify(store: DataFrame) -> DataFrame:
    """The store as a dense grid of its own assets and dates."""
    return dense_grid(store, store, store)


def snapshot_values(corrected: DataFrame, times: DataFrame) -> DataFrame:
    """Per epoch and asset, the history value of a snapshot and its date.

    The value is the corrected ``diff_native``; when an asset has several rows
    in one epoch, the row with the greatest ts, then the greatest price,
    counts. The date is that of the snapshot's time.
    """
    picked = corrected.groupBy("epoch", "asset").agg(
        F.max_by("diff_native", F.struct("ts", "price")).alias("diff_native")
    )
    dated = times.select("epoch", F.to_date("ts").alias("snapshot_date")).where(F.col("snapshot_date").isNotNull())
    return picked.join(dated, "epoch")


def position_series(corrected: DataFrame, times: DataFrame) -> DataFrame:
    """One row for every asset and every snapshot, with the asset's position, price and value there.

    When an asset has several rows in a snapshot, the row with the greatest ts,
    then the greatest price, counts, and ``group_count`` tells their number.
    Where it has none, ``group_count`` is 0 and the rest null.
    """
    picked = corrected.groupBy("epoch", "asset").agg(
        F.max_by(F.struct("diff_native", "price"), F.struct("ts", "price")).alias("row"),
        F.count(F.lit(1)).alias("group_count"),
    )
    # One number per snapshot, repeated for every asset: the result has that shape.
    epochs = corrected.select(F.sort_array(F.collect_set("epoch"))).scalar()
    grid = corrected.select("asset").distinct().select("asset", F.explode(epochs).alias("epoch"))
    return grid.join(picked, ["asset", "epoch"], "left").join(times.select("epoch", "ts"), "epoch", "left").select(
        "asset", "epoch", "ts", F.col("row.diff_native").alias("position"), F.col("row.price").alias("price"),
        (F.col("row.diff_native") * F.col("row.price")).alias("value"),
        F.coalesce("group_count", F.lit(0).cast("bigint")).alias("group_count"),
    )


def history_append(store: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add a snapshot's date to the store, for the union of assets.

    ``snapshot`` holds ``(asset, snapshot_date, diff_native)`` of one snapshot.
    A date already stored is left as it is; an empty snapshot changes nothing.
    Assets only in the store get null at the new date and new assets get null
    at every older date.
    """
    known_dates = store.select("snapshot_date").distinct()
    new = snapshot.select(*HISTORY_COLUMNS).join(known_dates, "snapshot_date", "left_anti")
    merged = store.select(*HISTORY_COLUMNS).unionByName(new)
    return densify(merged)


def history_restate(store: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Restate stored dates from a later snapshot of the same day.

    Non-null new values replace the stored ones of assets the store already
    knows; null values and unknown assets change nothing. Restating twice with
    the same values equals restating once.
    """
    fresh = snapshot.select(
        "asset", "snapshot_date", F.col("diff_native").alias("fresh")
    ).where(F.col("fresh").isNotNull())
    joined = store.select(*HISTORY_COLUMNS).join(fresh, ["asset", "snapshot_date"], "left")
    return joined.select("asset", "snapshot_date", F.coalesce("fresh", "diff_native").alias("diff_native"))


def history_dates(store: DataFrame, values: DataFrame) -> DataFrame:
    """Every date of the store with all snapshots applied."""
    return store.select("snapshot_date").unionByName(values.select("snapshot_date")).distinct()


def _openings(store: DataFrame, values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first epoch of every date that the store lacks, and the epoch from which each asset is known (null: always)."""
    openers = (
        values.select("epoch", "snapshot_date").distinct().join(store.select("snapshot_date"), "snapshot_date", "left_anti")
        .groupBy("snapshot_date").agg(F.min("epoch").alias("epoch"))
        .withColumn("opens", F.lit(True))
    )
    introduced = values.join(openers, ["snapshot_date", "epoch"]).groupBy("asset").agg(F.min("epoch").alias("known_from"))
    initial = store.select("asset").distinct().withColumn("initial", F.lit(True))
    known = introduced.join(initial, "asset", "full").select(
        "asset",
        F.when(F.col("initial"), F.lit(None).cast("bigint")).otherwise(F.col("known_from")).alias("known_from"),
        F.coalesce("initial", F.lit(False)).alias("initial"),
    )
    return openers, known


def assets_known_since(store: DataFrame, values: DataFrame, epoch: int) -> DataFrame:
    """Assets that the history holds only because of snapshots after ``epoch``."""
    return _openings(store, values)[1].where(F.col("known_from") > epoch).select("asset")


def history_rebuild(
    store: DataFrame, values: DataFrame, assets: DataFrame | None = None, dates: DataFrame | None = None,
) -> DataFrame:
    """Apply every snapshot to the store in ascending epoch order, in one pass.

    ``values`` comes from ``snapshot_values``. Replaying snapshots one by one
    is equivalent to this closed form:

    * the first epoch of a date the store lacks *opens* that date and writes
      the value of each of its assets, null included;
    * an asset becomes known at the first opening epoch that holds it (assets
      of the initial store are known from the start);
    * every other epoch *restates* its date: it writes its non-null values of
      assets known before it;
    * each (asset, date) keeps its last write by epoch, else its stored value.

    The result is the final store as a dense grid, or its part for the given
    ``assets`` and ``dates``; nothing else is then laid out.
    """
    base = store.select(*HISTORY_COLUMNS)
    openers, known = _openings(base, values)
    all_dates = history_dates(base, values)
    if assets is not None:
        known = known.join(assets, "asset", "left_semi")
        values = values.join(assets, "asset", "left_semi")
    if dates is not None:
        all_dates = all_dates.join(dates, "snapshot_date", "left_semi")
        values = values.join(dates, "snapshot_date", "left_semi")
    tagged = values.join(openers, ["snapshot_date", "epoch"], "left")
    writes = tagged.join(known, "asset", "left").where(
        F.col("opens")
        | (F.col("diff_native").isNotNull() & (F.col("initial") | (F.col("known_from") < F.col("epoch"))))
    )
    last = writes.groupBy("asset", "snapshot_date").agg(
        F.max_by("diff_native", "epoch").alias("written"), F.lit(True).alias("was_written")
    )
    grid = dense_grid(base, known, all_dates)
    joined = grid.join(last, ["asset", "snapshot_date"], "left")
    return joined.select(
        "asset", "snapshot_date",
        F.when(F.col("was_written"), F.col("written")).otherwise(F.col("diff_native")).alias("diff_native"),
    )


def trailing_history(store: DataFrame, watchlist: DataFrame, points: int = DEFAULT_CONFIG.trailing_points) -> DataFrame:
    """The last ``points`` dates of the store for every watchlist asset it knows.

    Gaps count among the points; the store is a dense grid, so every such
    asset gets one row per date, null where unknown.
    """
    last_dates = store.select("snapshot_date").distinct().orderBy(F.col("snapshot_date").desc()).limit(points)
    flagged = watchlist.select("asset").distinct()
    return (
        store.select(*HISTORY_COLUMNS)
        .join(last_dates, "snapshot_date", "left_semi")
        .join(flagged, "asset", "left_semi")
    )


def latest_watchlist(watchlist: DataFrame, periods: DataFrame) -> DataFrame:
    """The watchlist rows of the latest period (greatest ``epoch_t`` of all periods).

    When the latest period has no break the result is empty, even if earlier
    periods had some.
    """
    latest = periods.select(F.max("epoch_t").alias("epoch_t"))
    return watchlist.join(latest, "epoch_t", "left_semi")


def running_balance(movements: DataFrame, cfg: DeskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running balance in file order (``seq``), computed in two phases.

    A single ordered window would run the whole series in one task. Instead
    rows are cut into ``seq`` buckets: each bucket takes its own running sum
    in parallel, the small table of bucket totals (one row per bucket) gets a
    running sum of earlier buckets, and each row adds its bucket's offset. A
    null amount gives a null balance and the sum continues after it.
    """
    width = int(cfg.balance_bucket_width)
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    rows = movements.select("seq", "ts", "amount", F.floor(F.col("seq") / F.lit(width)).alias("bucket"))
    inner = Window.partitionBy("bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("local", F.sum(amount).over(inner))
    totals = rows.groupBy("bucket").agg(F.sum(amount).alias("total"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0.0)).alias("offset"))
    joined = local.join(offsets, "bucket")
    balance = F.when(F.col("amount").isNotNull(), F.col("offset") + F.col("local"))
    return joined.select("seq", "ts", "amount", balance.alias("balance"))


# Checking SQL (DuckDB) for the movement and history reports.
MOVEMENTS_SQL = """
SELECT seq,
       CASE WHEN regexp_matches(date_text, '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}$')
            THEN try_strptime(replace(date_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
       'USDT' AS asset, usdt_amount AS amount
FROM usdt_movements"""
RUNNING_BALANCE_SQL = f"""
SELECT seq, ts, amount,
       CASE WHEN amount IS NOT NULL
            THEN sum(coalesce(amount, 0)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS balance
FROM ({MOVEMENTS_SQL}) m"""
HISTORY_GRID_SQL = """
SELECT a.asset, d.snapshot_date, h.diff_native
FROM (SELECT DISTINCT asset FROM diff_history) a
CROSS JOIN (SELECT DISTINCT snapshot_date FROM diff_history) d
LEFT JOIN (SELECT asset, snapshot_date, max(diff_native) AS diff_native FROM diff_history GROUP BY 1, 2) h
  ON h.asset = a.asset AND h.snapshot_date = d.snapshot_date"""
STORED_HISTORY_SQL = "SELECT asset, snapshot_date, diff_native FROM diff_history"


def _append_sql(select: str) -> str:
    from deskrecon.operators.snapshots import SNAPSHOT_CTES

    return f"""WITH {SNAPSHOT_CTES},
values_by_epoch AS (
  SELECT c.epoch, c.asset, CAST(t.ts AS DATE) AS snapshot_date,
         arg_max(c.diff_native, {{'ts': c.ts, 'price': c.price}}) AS diff_native
  FROM corrected c JOIN times t ON t.epoch = c.epoch GROUP BY c.epoch, c.asset, CAST(t.ts AS DATE)),
ranked_epochs AS (SELECT epoch, row_number() OVER (ORDER BY epoch DESC) AS r FROM epochs),
latest AS (SELECT v.asset, v.snapshot_date, v.diff_native FROM values_by_epoch v
           JOIN ranked_epochs e ON e.epoch = v.epoch AND e.r = 1),
merged AS (
  SELECT asset, snapshot_date, diff_native FROM diff_history
  UNION ALL
  SELECT asset, snapshot_date, diff_native FROM latest
  WHERE snapshot_date NOT IN (SELECT snapshot_date FROM diff_history)),
appended AS (
  SELECT a.asset, d.snapshot_date, m.diff_native
  FROM (SELECT DISTINCT asset FROM merged) a CROSS JOIN (SELECT DISTINCT snapshot_date FROM merged) d
  LEFT JOIN (SELECT asset, snapshot_date, max(diff_native) AS diff_native FROM merged GROUP BY 1, 2) m
    ON m.asset = a.asset AND m.snapshot_date = d.snapshot_date),
second AS (
  SELECT v.asset, v.diff_native FROM values_by_epoch v JOIN ranked_epochs e ON e.epoch = v.epoch AND e.r = 2
  WHERE v.diff_native IS NOT NULL)
{select}"""


HISTORY_APPEND_SQL = _append_sql("SELECT * FROM appended")
HISTORY_RESTATE_SQL = _append_sql("""
SELECT a.asset, a.snapshot_date,
       CASE WHEN a.snapshot_date = (SELECT max(snapshot_date) FROM appended) AND s.diff_native IS NOT NULL
            THEN s.diff_native ELSE a.diff_native END AS diff_native
FROM appended a LEFT JOIN second s ON s.asset = a.asset""")
POSITION_SERIES_SQL = _append_sql("""
SELECT a.asset, e.epoch, t.ts, g.diff_native AS position, g.price, g.diff_native * g.price AS value,
       coalesce(g.n, 0) AS group_count
FROM (SELECT DISTINCT asset FROM corrected) a CROSS JOIN (SELECT DISTINCT epoch FROM corrected) e
LEFT JOIN times t ON t.epoch = e.epoch
LEFT JOIN (
  SELECT *, count(*) OVER (PARTITION BY epoch, asset) AS n,
         row_number() OVER (PARTITION BY epoch, asset ORDER BY ts DESC, price DESC) AS r FROM corrected) g
  ON g.r = 1 AND g.asset = a.asset AND g.epoch = e.epoch""")
HISTORY_WIDE_SQL = """
PIVOT (SELECT asset, 'diff_native_' || strftime(snapshot_date, '%Y%m%d') AS label, diff_native FROM diff_history)
ON label USING max(diff_native) GROUP BY asset"""
