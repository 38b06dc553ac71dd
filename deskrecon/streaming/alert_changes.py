"""Alerts of the open inventory, raised only when an asset's alert class changes.

Checks fall on every full five minutes of the clock, not on the bounds of a trigger. A check is made once both
feeds have delivered a row that was received after it, so it knows exactly what had been received by then. How
the input was cut into batches makes no difference. Spark's state store keeps each RFQ's first acceptance and
execution, and the newest price of each asset and check; redelivered rows change neither.

Every batch writes, under its id, the alert changes, the alerts, each asset's inventory at the last check and
what waits for the next one. It starts from what the batch before it wrote, so a repeated batch writes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskrecon.config import DEFAULT_CONFIG, DeskConfig
from deskrecon.operators import checks, inventory
from deskrecon.sources.tables import ddl

CHANGED_ALERTS = (
    "asset string, as_of timestamp_ntz, previous_alert string, alert string, current_delta double, current_pnl double"
)
_KEYS = ("rfq_id", "asset", "at")
_MOMENT = "timestamp_ntz"


def _known(events: DataFrame, ticks: DataFrame, cfg: DeskConfig) -> DataFrame:
    """What is known of each RFQ, and of each asset's price at each check."""

    def first(state: str) -> Column:
        return F.when(F.col("state") == state, F.col("received_at"))

    rfqs = events.where(F.col("state").isin("ACCEPTED", "EXECUTED")).select(
        "rfq_id", F.lit(None).cast("string").alias("asset"), F.lit(None).cast(_MOMENT).alias("at"),
        first("ACCEPTED").alias("accepted"), first("EXECUTED").alias("executed"), F.lit(None).cast(checks.TICK).alias("tick"),
        F.col("received_at").alias("seen"),
    )
    suffix = f"/{cfg.base_currency}"
    prices = ticks.where(F.col("pair").endswith(suffix)).select(
        F.lit(None).cast("bigint").alias("rfq_id"), F.expr(f"substring(pair, 1, length(pair) - {len(suffix)})").alias("asset"),
        checks.next_check(F.col("received_at")).alias("at"), F.lit(None).cast(_MOMENT).alias("accepted"),
        F.lit(None).cast(_MOMENT).alias("executed"), checks.tick(F.col("price"), F.col("ts"), F.col("tick_id")).alias("tick"),
        F.col("received_at").alias("seen"),
    )
    return _merged(rfqs.unionByName(prices))


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEYS).agg(
        F.min("accepted").alias("accepted"), F.min("executed").alias("executed"), F.max("tick").alias("tick"), F.max("seen").alias("seen")
    )


def _moment(at: datetime | None) -> Column:
    return F.lit(None if at is None else at.isoformat(sep=" ")).cast(_MOMENT)


class _Checks:
    """The checks of one batch, on top of the files of the batch before it."""

    def __init__(self, spark: SparkSession, sink: str, rfqs: DataFrame, limits: DataFrame, cfg: DeskConfig):
        self.spark, self.sink, self.rfqs, self.limits, self.cfg = spark, sink, rfqs, limits, cfg

    def _path(self, table: str, batch_id: int) -> str:
        return f"{self.sink}/{table}/batch_id={batch_id}"

    def write(self, rows: DataFrame, table: str, batch_id: int) -> DataFrame:
        rows.write.mode("overwrite").parquet(self._path(table, batch_id))
        return self.read(table, batch_id)

    def read(self, table: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self._path(table, batch_id))

    def run(self, known: DataFrame | None, batch_id: int, ended: bool = False) -> None:
        """Make all checks that are due; with ``ended``, those for all rows received."""
        before = self.read("clock", batch_id - 1).first() if batch_id else None
        waiting = [known] if known is not None else []
        if before:
            waiting.append(self.read("waiting", batch_id - 1))
        rows = waiting[0] if len(waiting) == 1 else _merged(waiting[0].unionByName(waiting[1]))
        rows = self.write(rows, "received", batch_id)
        seen = rows.agg(F.max(F.when(F.col("rfq_id").isNotNull(), F.col("seen"))), F.max(F.when(F.col("asset").isNotNull(), F.col("seen")))).first()
        feeds = [max(filter(None, (now, before and before[i])), default=None) for i, now in enumerate(seen)]
        since = before and before["checked"]
        until = self._due(feeds, ended) or since

        step = [F.col("at"), checks.next_check(F.col("accepted")), checks.next_check(F.col("executed"))]
        timed = rows.withColumns({"opened": step[1], "closed": step[2]})
        due = F.col("at") <= _moment(until)
        if since is not None:
            due &= F.col("at") > _moment(since)
        rfqs = self.rfqs.select("rfq_id", "base_asset", "side", "quantity", "quote_quantity")
        of_rfqs = checks.rfq_changes(timed.where(F.col("rfq_id").isNotNull()).join(rfqs, "rfq_id"), "opened", "closed")
        nothing = F.lit(0).cast(checks.AMOUNT)
        of_prices = timed.where(F.col("tick").isNotNull()).select(
            "asset", "at", F.lit(0).cast("bigint").alias("open_rfqs"), nothing.alias("value"), nothing.alias("quantity"), "tick"
        )
        changes = of_rfqs.unionByName(of_prices).where(due)
        fields = [c.split(" ")[0] for c in checks.CHANGES.split(", ")]
        held = self.read("inventory", batch_id - 1) if before else self.spark.createDataFrame([], f"{checks.CHANGES}, alert string")
        states = checks.inventory_at_checks(changes.unionByName(held.select(*fields)), self.limits, self.cfg)
        # An asset's last check keeps the alert that it had then, also if limits have changed since.
        kept = held.select("asset", "at", F.lit(True).alias("is_kept"), F.col("alert").alias("kept_alert"))
        states = states.join(kept, ["asset", "at"], "left").withColumn(
            "alert", F.when(F.col("is_kept"), F.col("kept_alert")).otherwise(F.col("alert"))
        )
        by_asset = Window.partitionBy("asset").orderBy("at")
        states = states.withColumn("previous_alert", F.lag("alert").over(by_asset)).withColumn("newer", F.lead("at").over(by_asset))
        states = self.write(states.select(*fields, "is_kept", "previous_alert", "alert", "current_delta", "current_pnl", "newer"), "states", batch_id)
        differs = F.col("is_kept").isNull() & ~F.col("alert").eqNullSafe(F.col("previous_alert"))
        changed = states.where(differs).withColumnRenamed("at", "as_of").select(*[c.split(" ")[0] for c in CHANGED_ALERTS.split(", ")])
        self.write(changed, "changes", batch_id)
        self.write(inventory.alert_messages(changed, "as_of"), "alerts", batch_id)
        if ended:
            return
        self.write(states.where(F.col("newer").isNull()).select(*fields, "alert"), "inventory", batch_id)
        later = F.greatest(*step) > _moment(until)
        self.write(timed.where(F.coalesce(later, F.lit(True)) if until is None else later).select(*rows.columns), "waiting", batch_id)
        clock = self.spark.range(1).select(_moment(feeds[0]).alias("events"), _moment(feeds[1]).alias("ticks"), _moment(until).alias("checked"))
        self.write(clock, "clock", batch_id)

    @staticmethod
    def _due(feeds: list[datetime | None], ended: bool) -> datetime | None:
        """The last check before which both feeds are complete."""
        known = [f for f in feeds if f is not None]
        if not known or (len(known) < 2 and not ended):
            return None
        last = max(known) if ended else min(known)
        step = timedelta(minutes=checks.MINUTES)
        past = (last - datetime.min) % step
        # The check at or after the last row; as long as rows may follow, the one before it.
        return last + (step - past if past else timedelta(0)) - (timedelta(0) if ended else step)


def start_alert_changes_stream(
    spark: SparkSession, events_dir: str, ticks_dir: str, rfqs: Callable[[], DataFrame], limits: Callable[[], DataFrame],
    sink_dir: str, checkpoint: str, cfg: DeskConfig = DEFAULT_CONFIG, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch RFQ events and price ticks, delivered as files in order of arrival, and record every change of alert.

    Changes are appended to ``<sink>/changes`` and their messages to ``<sink>/alerts``. ``rfqs`` and ``limits`` are
    called at every trigger. Events of unknown RFQs change nothing.
    """
    reader = spark.readStream.format("parquet").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = reader.schema(ddl("rfq_events")).load(events_dir)
    ticks = reader.schema(ddl("price_ticks")).load(ticks_dir)

    def record(batch: DataFrame, batch_id: int) -> None:
        _Checks(batch.sparkSession, sink_dir, rfqs(), limits(), cfg).run(batch, batch_id)

    writer = _known(events, ticks, cfg).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(record)
    return writer.trigger(**(trigger or {"processingTime": f"{checks.MINUTES} minutes"})).start()


def close_alert_changes(spark: SparkSession, rfqs: DataFrame, limits: DataFrame, sink_dir: str, cfg: DeskConfig = DEFAULT_CONFIG) -> None:
    """Make the last checks of feeds that have ended, for which no later row will arrive.

    They are written in place of the next batch: if the stream goes on after all, that batch replaces them.
    """
    batches = spark.read.parquet(f"{sink_dir}/clock").agg(F.max("batch_id")).first()[0]
    _Checks(spark, sink_dir, rfqs, limits, cfg).run(None, batches + 1, ended=True)


def alert_changes(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All changes of alert that were recorded."""
    return spark.read.schema(CHANGED_ALERTS).parquet(f"{sink_dir}/changes").drop("batch_id")
