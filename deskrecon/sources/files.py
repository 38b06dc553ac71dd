"""File sources and sinks: CSV exports, the wide history file and durable tables.

Writers use Spark's save modes: ``overwrite`` replaces an earlier export at
the target, ``append`` adds rows to a durable table, and a partitioned table
written with dynamic partition overwrite replaces only the partitions
(dates) present in the written rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskrecon.functions.columns import parse_zoneless_timestamp
from deskrecon.operators.history import HISTORY_COLUMNS, history_long, history_wide

# Text layout of timestamps in CSV files: microseconds are kept.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_WRITE = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# On read an unquoted empty field (a written null) becomes this marker and then
# null, while a quoted empty field stays an empty string.
NULL_MARKER = "\u0000"
CSV_READ = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, replacing an earlier export at ``path``.

    Nulls are written as empty fields and empty strings as a quoted empty
    field, so both survive a round trip; spaces inside text are kept. Line
    breaks inside text are written as escapes, so each row is one line and large files can be split.
    """
    df = df.select(*[_escaped(c).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export written by ``write_csv`` back with its schema."""
    df = spark.read.options(**CSV_READ).schema(schema).csv(path)
    return df.select(*[_unescaped(c).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def _escaped(name: str) -> Column:
    # "~" marks an escape: "~~" is the mark itself, "~n" and "~r" are line breaks.
    text = F.replace(F.col(name), F.lit("~"), F.lit("~~"))
    return F.replace(F.replace(text, F.lit("\n"), F.lit("~n")), F.lit("\r"), F.lit("~r"))


def _unescaped(name: str) -> Column:
    marks = F.split(F.col(name), "~~")
    breaks = lambda part: F.replace(F.replace(part, F.lit("~n"), F.lit("\n")), F.lit("~r"), F.lit("\r"))
    return F.array_join(F.transform(marks, breaks), "~")


def write_csv_if_any(df: DataFrame, path: str) -> bool:
    """Write ``df`` like ``write_csv`` only when it has a row; says whether it wrote."""
    if df.isEmpty():
        return False
    write_csv(df, path)
    return True


def write_history_csv(history: DataFrame, path: str) -> None:
    """Write a long history as one wide CSV file: ``asset`` then one column per date.

    The file is a spreadsheet exchange format, so it is written by one task;
    its size is assets times days, not the size of any fact table.
    """
    history_wide(history).coalesce(1).write.mode("overwrite").options(**CSV_WRITE).csv(path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide history file back into dated rows (the full asset x date grid).

    The date columns are found from the header, so any number of dates can
    be read; empty cells are null.
    """
    header = spark.read.options(**CSV_READ).csv(path).columns
    schema = ", ".join(["asset string"] + [f"`{c}` double" for c in header if c != "asset"])
    wide = spark.read.options(**CSV_READ).schema(schema).csv(path)
    return history_long(wide)


def movements_scan(movements: DataFrame, asset: str = "USDT") -> DataFrame:
    """Exported balance movements with parsed times, keeping file order in ``seq``.

    Times are parsed from ``'YYYY-MM-DD HH:MM:SS'`` or ``'YYYY-MM-DDTHH:MM:SS'``;
    any other text gives a null time and the row is kept.
    """
    return movements.select(
        "seq", parse_zoneless_timestamp("date_text").alias("ts"), F.lit(asset).alias("asset"),
        F.col("usdt_amount").alias("amount"),
    )


def read_movements_csv(spark: SparkSession, path: str, amount_column: str = "USDT") -> DataFrame:
    """Read one movements CSV export (``Date`` and an amount column), keeping file order.

    The splits of one file are read in offset order, so a monotonically
    increasing id taken at the scan is an ascending file position (``seq``).
    """
    raw = spark.read.options(**CSV_READ).schema(f"Date string, `{amount_column}` double").csv(path)
    rows = raw.select(
        F.monotonically_increasing_id().alias("seq"), F.col("Date").alias("date_text"),
        F.col(f"`{amount_column}`").alias("usdt_amount"),
    )
    return movements_scan(rows, amount_column)


def write_history_store(history: DataFrame, path: str) -> None:
    """Persist history rows as a table partitioned by ``snapshot_date``.

    Dynamic partition overwrite replaces exactly the dates present in
    ``history`` and leaves every other date as it was, so writing the same
    rows twice leaves the same content.
    """
    (
        history.select(*HISTORY_COLUMNS).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(path)
    )


def read_history_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a history store written by ``write_history_store``; the date comes from the partition."""
    schema = "asset string, diff_native double, snapshot_date date"
    return spark.read.schema(schema).parquet(path).select("asset", "snapshot_date", "diff_native")


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a durable Parquet table; earlier rows are kept.

    Spark's file commit protocol makes each append all-or-nothing.
    """
    df.write.mode("append").parquet(path)


def append_run(df: DataFrame, path: str, run: str) -> None:
    """Add one run's rows to a durable table, replacing only that run's earlier rows.

    Rows land in the partition ``run=<run>``, which is written as a whole:
    every other run is kept, and a retried run (after a lost executor or a
    failed second write) replaces its own rows, also when it now has none.
    """
    df.write.mode("overwrite").parquet(f"{path}/run={run}")


def read_table_at(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a durable table with its schema; run partitions are left out of the columns."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.schema(schema).parquet(path).select(*cols)


def jdbc_options(url: str, table: str, partition_column: str | None = None, lower: int | None = None,
                 upper: int | None = None, partitions: int | None = None, **extra: str) -> dict[str, str]:
    """Reader options for a relational source, split into parallel range scans.

    With a numeric ``partition_column`` and its bounds, Spark issues one query
    per range, so a large table is read by many tasks instead of one.
    """
    opts = {"url": url, "dbtable": table, **extra}
    if partition_column is not None:
        opts.update(partitionColumn=partition_column, lowerBound=str(lower), upperBound=str(upper),
                    numPartitions=str(partitions or 8))
    return opts


def read_jdbc(spark: SparkSession, **options: str) -> DataFrame:
    """Read a relational table; filters and projections are pushed into its SQL."""
    return spark.read.format("jdbc").options(**options).load()


def append_jdbc(df: DataFrame, **options: str) -> None:
    """Append rows to a relational table in batches, one transaction per partition."""
    df.write.format("jdbc").options(**options).mode("append").save()
