"""The per-asset history kept on disk and brought up to date run after run.

Below its folder lie ``history`` (the current history, partitioned by date),
``start`` (the history it began with), ``values`` (every snapshot's history
values, far fewer rows than the snapshots) and ``applied`` (what each run has
applied). ``applied`` is written last, so a run that failed is simply done
again under the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskrecon.operators import history, snapshots
from deskrecon.sources import files

VALUES = "epoch bigint, asset string, diff_native double, snapshot_date date, run int"
APPLIED = "epoch bigint, correction bigint, run int"


def _current_values(spark: SparkSession, path: str) -> DataFrame:
    """Each snapshot's values as its latest run left them."""
    values = spark.read.schema(VALUES).parquet(f"{path}/values")
    latest = values.groupBy("epoch").agg(F.max("run").alias("run"))
    return values.join(latest, ["epoch", "run"], "left_semi").drop("run")


def update(positions: DataFrame, corrections: DataFrame, start: DataFrame, path: str) -> DataFrame:
    """Apply what has arrived since the last run to the history kept at ``path``, and return the history.

    ``positions`` and ``corrections`` hold all rows so far. Only snapshots
    that are new, or have a new correction, are netted and corrected; then the
    dates they fall on are replayed from the kept values, so the result equals a
    rebuild from everything, however the input was split into runs. The first run begins with the
    history ``start``. Snapshots must arrive whole and in epoch order. A run
    with nothing new writes nothing.
    """
    spark = positions.sparkSession
    spark.createDataFrame([], "epoch bigint, correction bigint").write.mode("ignore").parquet(f"{path}/applied/run=0")
    applied = spark.read.schema(APPLIED).parquet(f"{path}/applied")
    last_epoch, last_run = applied.select(F.max("epoch"), F.max("run")).first()
    first_run = last_run is None

    identified = corrections.withColumn("correction", F.xxhash64(*corrections.columns))
    arrived = identified.join(applied.select("correction"), "correction", "left_anti")
    if last_epoch is None:
        touched = positions
    else:
        corrected_now = arrived.select("epoch").distinct()
        known = positions.where(F.col("epoch") <= last_epoch).join(corrected_now, "epoch", "left_semi")
        touched = positions.where(F.col("epoch") > last_epoch).unionByName(known)
    newest = touched.select(F.max("epoch")).first()[0]
    if newest is None and not first_run:
        return files.read_history_store(spark, f"{path}/history")

    run = 1 if first_run else last_run + 1
    if first_run:
        start.select(*history.HISTORY_COLUMNS).write.mode("overwrite").parquet(f"{path}/start")
    values = history.snapshot_values(
        snapshots.corrected_snapshots(touched, corrections), snapshots.snapshot_times(touched)
    )
    files.append_run(values.select("epoch", "asset", "diff_native", "snapshot_date"), f"{path}/values", str(run))
    begun = spark.read.schema("asset string, snapshot_date date, diff_native double").parquet(f"{path}/start")
    current = _current_values(spark, path)
    # An asset seen for the first time gets a row at every date; otherwise only the dates of these snapshots change.
    whole = last_epoch is None or not history.assets_known_since(begun, current, last_epoch).isEmpty()
    changed = None if whole else spark.read.schema(VALUES).parquet(f"{path}/values").where(F.col("run") == run).select("snapshot_date")
    files.write_history_store(history.history_rebuild(begun, current, dates=changed), f"{path}/history")
    done = arrived.select(F.lit(None).cast("bigint").alias("epoch"), "correction").unionByName(
        spark.createDataFrame([(newest, None)], "epoch bigint, correction bigint")
    )
    files.append_run(done, f"{path}/applied", str(run))
    return files.read_history_store(spark, f"{path}/history")
