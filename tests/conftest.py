"""Shared fixtures: one local Spark session and helpers to build small input tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from deskrecon.session import local_session
from deskrecon.sources.tables import SCHEMAS, ddl


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(app="deskrecon-tests", cores=4, shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="deskrecon-test-ckpt-"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def make_tables(spark: SparkSession, folder: str, rows: dict[str, list[dict]]) -> str:
    """Write small input tables below ``folder``; missing tables are written empty."""
    for name in SCHEMAS:
        cols = [c for c, _ in SCHEMAS[name]]
        data = [tuple(r.get(c) for c in cols) for r in rows.get(name, [])]
        spark.createDataFrame(data, ddl(name)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def tables_at(spark, tmp_path):
    made = []

    def build(rows: dict[str, list[dict]]) -> str:
        made.append(rows)
        return make_tables(spark, str(tmp_path / f"tables-{len(made)}"), rows)

    return build
