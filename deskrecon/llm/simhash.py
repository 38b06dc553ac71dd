"""Near-duplicate groups by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskrecon.llm import components, corpus

SHINGLE_WORDS, MAX_BITS = 4, 4
# Fingerprints in one tile; a task compares two tiles.
TILE = 262_144
_ROWS, _COLUMNS = 256, 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: each bit as in more than half of its word shingles' hashes, repeats included.

    A shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = corpus.lowered_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = min(shingle_words, len(words))
    count, digest = len(words) - n + 1, xxhash.xxh64_intdigest
    spans = zip(starts[:count].tolist(), (ends[n - 1:] - 1).tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65_536):
        part = hashes[at:at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id, fingerprint`` of every row, the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in text], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fingerprint"))


def _links(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, directly or through others, all pairs of ``a`` and ``b`` within ``max_bits``.

    Fingerprints are compared in blocks. Within a block every column keeps the
    link to its first near row, and rows that meet in columns of one first row are
    linked once, so dense blocks give few links.
    """
    left, right = [a[:0]], [b[:0]]
    for i in range(0, len(a), _ROWS):
        rows = a[i:i + _ROWS]
        for j in range(0, len(b), _COLUMNS):
            columns = b[j:j + _COLUMNS]
            near = np.bitwise_count(rows[:, None] ^ columns) <= max_bits
            hit = np.flatnonzero(near.any(axis=0))
            if not len(hit):
                continue
            near, columns = near[:, hit], columns[hit]
            first = near.argmax(axis=0)
            left.append(rows[first])
            right.append(columns)
            for head in np.unique(first):
                shared = near[:, first == head]
                met = np.flatnonzero(shared.any(axis=1))
                left.append(rows[met])
                right.append(columns[first == head][shared[met].argmax(axis=1)])
    return np.concatenate(left), np.concatenate(right)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, fingerprint, component_id`` of every row.

    Rows are linked when their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest id that links lead to. Equal
    fingerprints are compared once. Distinct ones are dealt to tiles of one
    population count each, and every pair of tiles whose counts differ by
    ``max_bits`` or less is compared in full; the others cannot hold a link.
    Null and empty texts share fingerprint 0. Rows with a null id join groups but
    name one only if it has no other id. Other columns are ignored.
    """
    prints = corpus.stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    named = _components(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), max_bits)
    return prints.join(named, "fingerprint").select("id", "fingerprint", F.col("smallest").alias("component_id"))


def _components(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, smallest``: the smallest ``id`` that links lead to from each of the distinct fingerprints."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values, side = group["fingerprint"].to_numpy().view(np.uint64), group["side"].to_numpy()
        a = values[side == 0]
        b = values[side == 1] if side.any() else a
        nodes, smallest = components.joined_nodes(*_links(a, b, max_bits))
        # A fingerprint near no other one is alone; the rest are named by tile pair and smallest member.
        alone = np.isin(smallest, smallest[nodes != smallest], invert=True)
        pair = np.full(len(nodes), group["pair"].iloc[0] if len(group) else 0)
        return pd.DataFrame({"pair": pair, "head": smallest.view(np.int64), "node": nodes.view(np.int64)})[~alone]

    linked = _tile_pairs(distinct.select("fingerprint"), max_bits).groupBy("pair").applyInPandas(
        compare, "pair bigint, head bigint, node bigint"
    )
    clusters = linked.select(F.struct("pair", "head").alias("cluster"), "node")
    named = components.smallest_reachable(clusters, distinct.select(F.col("fingerprint").alias("node"), "id"))
    return named.withColumnRenamed("node", "fingerprint")


def _tile_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint once for each pair of tiles that it takes part in: ``pair, side, fingerprint``.

    Sides 0 and 1 are the two tiles; a tile compared with itself has side 0 only.
    """
    counted = prints.withColumn("ones", F.bit_count("fingerprint"))
    sizes = {r["ones"]: r["count"] for r in counted.groupBy("ones").count().collect()}  # 65 rows at most
    tiles = [(ones, k) for ones, n in sorted(sizes.items()) for k in range(-(-n // TILE))]
    pairs = [
        (tile, side, i * len(tiles) + j)
        for i, a in enumerate(tiles) for j, b in enumerate(tiles[i:], i) if b[0] - a[0] <= max_bits
        for side, tile in enumerate((i, j) if i != j else (i,))
    ]
    first = [next((i for i, (o, _) in enumerate(tiles) if o == ones), 0) for ones in range(65)]
    count = [max(1, -(-sizes.get(ones, 0) // TILE)) for ones in range(65)]
    at = lambda values: F.get(F.array(*map(F.lit, values)), F.col("ones"))
    tile = at(first) + F.pmod(F.xxhash64("fingerprint"), at(count))
    partners = prints.sparkSession.createDataFrame(pairs, "tile bigint, side int, pair bigint")
    return counted.select(tile.cast("bigint").alias("tile"), "fingerprint").join(partners, "tile").drop("tile")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all columns, one row for every near-duplicate group: the one of smallest id.

    Groups are told apart by fingerprint, so ids may be null or repeat. A row without
    id stays only if its group has no other; of rows that share the id, the one of smallest text hash stays.
    """
    text_key = F.xxhash64(F.col(text_col)).alias("text_key")
    keyed = docs.select(F.struct(F.col(id_col).alias("id"), text_key).alias("id"), F.col(text_col).alias("text"))
    prints = corpus.stored(fingerprints(keyed, SHINGLE_WORDS, "id", "text"), "fingerprints")
    first = F.min(F.struct(F.col("row.id").isNull().alias("unnamed"), "row")).alias("first")
    best = prints.withColumnRenamed("id", "row").groupBy("fingerprint").agg(first)
    named = _components(best.select("fingerprint", F.col("fingerprint").alias("id")), MAX_BITS)
    kept = best.join(named, "fingerprint").groupBy("smallest").agg(F.min("first").alias("first")).select(
        F.col("first.row.id").alias("kept_id"), F.col("first.row.text_key").alias("kept_key")
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_key)
    same = F.col(f"row.{id_col}").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    order = Window.partitionBy(f"row.{id_col}", "text_key").orderBy(F.xxhash64("row"))
    return rows.join(kept, same, "left_semi").withColumn("nr", F.row_number().over(order)).where("nr = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(corpus.read(spark, root, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
