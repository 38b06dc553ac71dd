"""Nearest neighbours by inner product through multi-index hashing of learned binary codes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskrecon.llm import corpus

# Vectors and queries that one task compares.
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 2048


class BinaryCode:
    """Signs of learned rotations of a vector, 64 bits for each word.

    A vector gets one more component that lifts it to the length of the longest
    one; angles to a query then rank like inner products. Each rotation starts at random
    and is turned until the sample lies as close as possible to the corners of the
    cube. ``radius`` covers the wanted share of the sample's true neighbours.
    """

    def __init__(self, sample: np.ndarray, longest: float, k: int, words: int = 8, recall: float = 0.985, seed: int = 3):
        self.longest = longest
        x = self._lifted(sample)
        rng = np.random.default_rng(seed)
        parts, width = [], x.shape[1]
        for _ in range(-(-64 * words // width)):
            rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
            for _ in range(10):
                u, _, v = np.linalg.svd(np.sign(x @ rotation).T @ x)
                rotation = (u @ v).T
            parts.append(rotation)
        self.rotation = np.hstack(parts)[:, :64 * words]
        self.words = words
        queries, some = sample[:200], min(k, len(sample) - 1)
        products = queries @ sample.T
        products[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
        near = np.argpartition(-products, some - 1, axis=1)[:, :some] if some > 0 else np.zeros((len(queries), 0), int)
        codes, asked = self.encode(sample), self.encode(queries, True)
        bits = np.bitwise_count(asked[:, None] ^ codes[near]).sum(axis=2, dtype=np.int64)
        self.radius = int(np.quantile(bits, recall)) if bits.size else 64 * words

    def _lifted(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest**2 - (x * x).sum(axis=1), 0))
        return np.column_stack((x, rest))

    def encode(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        return np.packbits(self._lifted(x, query) @ self.rotation > 0, axis=1).view(np.uint64)


def _within(codes: np.ndarray, asked: np.ndarray, radius: int) -> np.ndarray:
    """Which codes may lie within ``radius`` of each query, by probing an index for every substring.

    A code within the radius differs from the query in at most its share of the
    bits in one substring or more. Probing stops where it has met most codes, since
    comparing all of them is then cheaper; no code within the radius is lost.
    """
    parts, wanted = codes.view(np.uint16), asked.view(np.uint16)
    share = radius // parts.shape[1]
    met = np.zeros((len(asked), len(codes)), bool)
    for s in range(parts.shape[1]):
        buckets, member = np.unique(parts[:, s], return_inverse=True)
        met |= (np.bitwise_count(wanted[:, s, None] ^ buckets) <= share)[:, member]
        if met.mean() > 0.3:
            met[:] = True
            break
    return met


def search_block(ids, vectors, query_ids, queries, code: BinaryCode, k: int) -> pd.DataFrame:
    """The ``k`` best rows of a block for each query, exactly ranked among the codes found."""
    codes, asked = code.encode(vectors), code.encode(queries, True)
    out = []
    for at in range(0, len(queries), 64):
        part = slice(at, at + 64)
        bits = np.zeros((len(asked[part]), len(codes)), np.int16)
        for w in range(code.words):
            bits += np.bitwise_count(asked[part, w, None] ^ codes[:, w])
        bits[~_within(codes, asked[part], code.radius)] = 64 * code.words
        # The radius grows where it holds fewer than k codes besides the query's own.
        least = np.partition(bits, min(k, len(codes) - 1), axis=1)[:, min(k, len(codes) - 1)]
        near = bits <= np.maximum(least, code.radius)[:, None]
        for i, row in enumerate(near):
            found = np.flatnonzero(row)
            found = found[ids[found] != query_ids[at + i]]
            scores = (vectors[found] * queries[at + i]).sum(axis=1)
            top = np.lexsort((ids[found], -scores))[:k]
            out.append((np.full(len(top), query_ids[at + i]), ids[found][top], scores[top]))
    columns = map(np.concatenate, zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, max_sample: int = 10_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest inner product for every query.

    Both inputs have ``id`` and ``vector``. A query's own id is no candidate;
    ties go to the smaller id. Rows with a null id, or a vector that is null,
    zero, of another length than most or with a null or non-finite component take no part. The codes are learned from at most
    ``max_sample`` vectors, those with the smallest hashed ids; every row is
    indexed and searched. Rows and queries meet in blocks of bounded size. Of queries that share an id one is searched.
    """
    usable = lambda df: df.select(F.col("id").cast("bigint"), F.col("vector").cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    rows, asked = usable(vectors), usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    lengths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")).orderBy(F.desc("n"), "width")
    common = lengths.first()
    schema = "query_id bigint, vec_id bigint, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows, asked = (df.where(F.size("vector") == common["width"]) for df in (rows, asked))
    sample = rows.orderBy(F.xxhash64("id"), "vector").limit(max_sample).collect()
    code = BinaryCode(np.array([r["vector"] for r in sample]), common["longest"], k)
    n_rows, n_queries = -(-common["n"] // ROWS_PER_BLOCK), max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    mine = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    meet = (
        rows.select(mine(n_rows).alias("row_block"), every(n_queries).alias("query_block"), F.lit(False).alias("asks"), "id", "vector")
        .union(asked.select(every(n_rows).alias("row_block"), mine(n_queries).alias("query_block"), F.lit(True), "id", "vector"))
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks, ids, values = group["asks"].to_numpy(), group["id"].to_numpy(), np.stack(group["vector"])
        if asks.all():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(ids[~asks], values[~asks], ids[asks], values[asks], code, k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        meet.groupBy("row_block", "query_block").applyInPandas(search, schema)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = corpus.read(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % 20 == 0))
