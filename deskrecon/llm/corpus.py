"""Readers and text helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskrecon.session import checkpoint_dir

# White space between words: space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
# Rows of a table that a Python worker holds at once.
BATCH_ROWS = 500


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan ``<root>/<table>.parquet``.

    Texts can be long, so the session then hands Python workers small batches of rows.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its own tasks. A task holds a whole row group when it writes or reads;
    ``group_rows`` limits its rows where each of them takes megabytes.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/corpus-{name}-{uuid.uuid4().hex}"
    options = {"parquet.block.row.count.limit": group_rows} if group_rows else {}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lowered_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text, A-Z in lower case; none for null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def held_out(doc_id: str, folds: int, fold: int = 2) -> Column:
    """Whether a document is kept from training: its id's CRC-32 falls in ``fold`` of ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
