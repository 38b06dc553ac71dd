"""Readers for the desk's input tables.

Each table is read from ``<root>/<name>.parquet`` (a file or a folder of
files). Readers only declare the scan and a typed projection, so Catalyst
prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names and Spark types of every input table.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "recon_positions": [
        ("recon_id", "bigint"), ("epoch", "bigint"), ("ts", "timestamp_ntz"), ("account", "string"),
        ("asset", "string"), ("price", "double"), ("current_quantity", "double"),
        ("desired_quantity", "double"), ("global_desired_quantity", "double"),
        ("expected_quantity", "double"), ("native_difference", "double"),
        ("nominal_difference", "double"), ("nominal_quantity", "double"), ("nominal_pending", "double"),
    ],
    "recon_corrections": [
        ("correction_id", "bigint"), ("epoch", "bigint"), ("asset", "string"),
        ("difference_native", "double"), ("comments", "string"), ("created_at", "timestamp_ntz"),
    ],
    "quote_requests": [
        ("rfq_id", "bigint"), ("client_ref", "string"), ("base_asset", "string"), ("quote_asset", "string"),
        ("side", "string"), ("quantity", "double"), ("quote_quantity", "double"),
        ("created_at", "timestamp_ntz"), ("accepted_at", "timestamp_ntz"), ("executed_at", "timestamp_ntz"),
    ],
    "rfq_events": [
        ("event_id", "bigint"), ("rfq_id", "bigint"), ("state", "string"), ("ts", "timestamp_ntz"), ("received_at", "timestamp_ntz"),
    ],
    "ledger_mutations": [
        ("mutation_id", "bigint"), ("ts", "timestamp_ntz"), ("booked_at", "timestamp_ntz"),
        ("account", "string"), ("asset", "string"), ("type", "string"), ("sub_type", "string"),
        ("quantity", "double"), ("wallet_ref", "string"), ("memo", "string"),
    ],
    "reward_flows": [
        ("flow_id", "bigint"), ("flow_date", "date"), ("asset", "string"), ("program", "string"),
        ("manual_earn_in_native", "double"), ("manual_stake_in_native", "double"),
        ("bonus_earn_out_native", "double"), ("bonus_stake_out_native", "double"),
        ("manual_earn_in_fiat", "double"), ("manual_stake_in_fiat", "double"),
        ("bonus_earn_out_fiat", "double"), ("bonus_stake_out_fiat", "double"),
        ("loaded_at", "timestamp_ntz"),
    ],
    "price_ticks": [
        ("tick_id", "bigint"), ("pair", "string"), ("price", "double"), ("ts", "timestamp_ntz"),
        ("received_at", "timestamp_ntz"), ("source", "string"),
    ],
    "asset_limits": [
        ("asset", "string"), ("pnl_limit", "double"), ("delta_limit", "double"), ("updated_at", "timestamp_ntz"),
    ],
    "usdt_movements": [("seq", "bigint"), ("date_text", "string"), ("usdt_amount", "double")],
    "diff_history": [("asset", "string"), ("snapshot_date", "date"), ("diff_native", "double")],
}


def ddl(name: str) -> str:
    """The table's schema as a DDL string, for readers that need one."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def typed(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the table's columns with the declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table below ``root``."""
    return typed(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), name)


class Tables:
    """Lazy handles on every input table below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def positions(self) -> DataFrame:
        return self._read("recon_positions")

    @cached_property
    def corrections(self) -> DataFrame:
        return self._read("recon_corrections")

    @cached_property
    def rfqs(self) -> DataFrame:
        return self._read("quote_requests")

    @cached_property
    def rfq_events(self) -> DataFrame:
        return self._read("rfq_events")

    @cached_property
    def ledger(self) -> DataFrame:
        return self._read("ledger_mutations")

    @cached_property
    def reward_flows(self) -> DataFrame:
        return self._read("reward_flows")

    @cached_property
    def price_ticks(self) -> DataFrame:
        return self._read("price_ticks")

    @cached_property
    def limits(self) -> DataFrame:
        return self._read("asset_limits")

    @cached_property
    def movements(self) -> DataFrame:
        return self._read("usdt_movements")

    @cached_property
    def history(self) -> DataFrame:
        return self._read("diff_history")
