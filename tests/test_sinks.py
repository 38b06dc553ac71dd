"""Sinks: exact CSV round trips, date-partition rewrites and appends."""

from __future__ import annotations

from datetime import date, datetime

from deskrecon.sources import files
from deskrecon.sources.tables import ddl


def test_csv_round_trip_keeps_nulls_spaces_and_microseconds(spark, tmp_path):
    # Made-up RFQ rows with awkward text: leading spaces, an empty string and nulls.
    rows = [
        (1, " c1", "AAA", "EUR", " SELL", 1.5, None, datetime(2025, 1, 1, 0, 0, 0, 123456), None, None),
        (2, "", "B,B", "EUR", None, 0.0, 2.25, datetime(2025, 1, 2), datetime(2025, 1, 2, 1), None),
    ]
    df = spark.createDataFrame(rows, ddl("quote_requests"))
    target = str(tmp_path / "export")
    files.write_csv(df, target)
    files.write_csv(df.limit(1), target)
    files.write_csv(df, target)
    back = files.read_csv(spark, target, ddl("quote_requests"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_history_store_rewrites_only_written_dates(spark, tmp_path):
    schema = "asset string, snapshot_date date, diff_native double"
    target = str(tmp_path / "history")
    d1, d2 = date(2024, 1, 1), date(2024, 1, 2)
    files.write_history_store(spark.createDataFrame([("A", d1, 1.0), ("A", d2, 2.0)], schema), target)
    files.write_history_store(spark.createDataFrame([("A", d2, 5.0), ("B", d2, None)], schema), target)
    files.write_history_store(spark.createDataFrame([("A", d2, 5.0), ("B", d2, None)], schema), target)
    got = sorted(map(tuple, files.read_history_store(spark, target).collect()), key=repr)
    assert got == sorted([("A", d1, 1.0), ("A", d2, 5.0), ("B", d2, None)], key=repr)


def test_wide_history_file_round_trip(spark, tmp_path):
    schema = "asset string, snapshot_date date, diff_native double"
    d1, d2 = date(2024, 1, 1), date(2024, 1, 2)
    stored = spark.createDataFrame([("A", d1, 1.0), ("B", d2, -2.5), ("C", d1, None)], schema)
    target = str(tmp_path / "wide")
    files.write_history_csv(stored, target)
    got = {(r.asset, r.snapshot_date): r.diff_native for r in files.read_history_csv(spark, target).collect()}
    assert got == {("A", d1): 1.0, ("A", d2): None, ("B", d1): None, ("B", d2): -2.5, ("C", d1): None, ("C", d2): None}


def test_movement_times_parse_both_layouts(spark):
    rows = spark.createDataFrame(
        [(1, "2024-01-02 03:04:05", 1.0), (2, "2024-01-02T03:04:05", 2.0), (3, "", None), (4, "n/a", 3.0),
         (5, "2024-02-30 00:00:00", 4.0)],
        ddl("usdt_movements"),
    )
    got = {r.seq: r.ts for r in files.movements_scan(rows).collect()}
    assert got == {1: datetime(2024, 1, 2, 3, 4, 5), 2: datetime(2024, 1, 2, 3, 4, 5), 3: None, 4: None, 5: None}


def test_append_keeps_earlier_rows(spark, tmp_path):
    target = str(tmp_path / "table")
    df = spark.createDataFrame([("A", 1.0)], "asset string, v double")
    files.append_table(df, target)
    files.append_table(df, target)
    assert spark.read.parquet(target).count() == 2
