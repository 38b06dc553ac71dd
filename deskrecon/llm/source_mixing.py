"""Mixing of whole documents from several sources to target weights, with quotas per output shard."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskrecon.llm import corpus

WEIGHTS = (3.0, 1.0, 2.0)
# Documents per bucket of a source's random order; bounds every ordered task.
BUCKET_DOCS = 20_000
# Share of its target that a source may miss to keep its last document whole.
TOLERANCE = 0.01
_WORD = re.compile(corpus.WORD)


@dataclass(frozen=True)
class SourcePlan:
    """What the mix takes of one source: a target in words, dealt to shards."""

    source: str | None
    size: int
    target: float
    bounds: np.ndarray  # for each shard, the words drawn up to its end


def shared_targets(sizes: np.ndarray, weights: np.ndarray, total: float, max_repeats: float) -> np.ndarray:
    """``total`` shared by weight, none above ``max_repeats`` times its size; the excess goes to the others by weight."""
    targets, limits = np.zeros(len(sizes)), sizes * float(max_repeats)
    open_, left = sizes > 0, float(total)
    while open_.any() and left > 0:
        share = np.where(open_, left * weights / weights[open_].sum(), 0)
        full = open_ & (share > limits)
        if not full.any():
            return np.where(open_, share, targets)
        targets[full] = limits[full]
        left -= limits[full].sum()
        open_ &= ~full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal exact block quotas to ``shards`` (a power of two): one row per shard, one column per source.

    Each node of a binary tree gives half of its blocks to its left child by a
    multivariate hypergeometric draw and the rest to the right one, so every
    shard is an unbiased sample of the mix and the columns add up to the quotas.
    """
    level = [quotas]
    while len(level) < shards:
        below = []
        for i, node in enumerate(level):
            rng = np.random.default_rng([seed, len(level), i])
            left = rng.multivariate_hypergeometric(node, int(node.sum()) // 2, method="marginals")
            below += [left, node - left]
        level = below
    return np.array(level)


def plan_mix(
    sizes: list[tuple[str | None, int]], share: float, max_repeats: int, shard_words: int, seed: int
) -> list[SourcePlan]:
    """Targets and shard quotas of every source; ``sizes`` are ordered as the weights apply."""
    words = np.array([n for _, n in sizes], dtype=np.int64)
    weights = np.resize(WEIGHTS, len(sizes))
    targets = shared_targets(words, weights, share * words.sum(), max_repeats)
    # Quotas are dealt in blocks of words. A thousand or more per source keep rounding
    # below 0.1%; at most 5e8 in all keep the draws within the generator's range.
    largest = max(1000, int(targets.sum() // 5e8) + 1)
    block = np.clip(words // 1000, 1, largest)
    quotas = np.rint(targets / block).astype(np.int64)
    shards = 1 << max(0, int(np.ceil(np.log2(max(1.0, targets.sum() / shard_words)))))
    drawn = np.rint(targets).astype(np.int64)
    bounds = np.minimum(np.cumsum(split_quotas(quotas, shards, seed), axis=0) * block, drawn)
    bounds[-1] = drawn
    return [SourcePlan(source, n, float(targets[i]), bounds[:, i]) for i, (source, n) in enumerate(sizes)]


def _pieces(plan: SourcePlan, start: int, size: int) -> list[tuple[int, int, int]]:
    """What the mix takes of a document: (shard, first word, end word), one for each time it is drawn.

    ``start`` counts the source's words before the document. A document goes whole
    to the shard that its first word falls into. Only one that crosses the source's
    target may be cut there, if both taking and leaving it would miss the target by too much.
    """
    taken: list[tuple[int, int, int]] = []
    total = int(plan.bounds[-1])
    for at in range(start, total, plan.size) if size else ():
        end, over = size, at + size - total
        if over > 0:
            if min(over, total - at) > TOLERANCE * total:
                end = total - at
            elif over > total - at:
                break
        taken.append((int(np.searchsorted(plan.bounds, at, side="right")), 0, end))
    return taken


def _cut(text: str | None, size: int, taken: list[tuple[int, int, int]]) -> list[str | None]:
    """The text of each word range; the text as it is where all ``size`` words are taken."""
    if text is None or all(b - a == size for _, a, b in taken):
        return [text] * len(taken)
    spans = [m.span() for m in _WORD.finditer(text)]
    return [text if b - a == size else text[spans[a][0]:spans[b - 1][1]] for _, a, b in taken]


def draw_mix(
    docs: DataFrame,
    share: float = 1.5,
    max_repeats: int = 2,
    shard_words: int = 4_000_000,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep_rows: bool = False,
) -> DataFrame:
    """What a mix of all sources takes of every document.

    Sources, ordered by code point with null last, weigh 3, 1, 2, 3, ... and
    share ``share`` times all words; a source gives ``max_repeats`` times its
    words at most and the others take over its excess. A source's documents are
    put in a random order and drawn whole, one after the other and again from the
    start, until the target is met, so none is taken more than ``max_repeats``
    times. Only a last document too long for the target is cut. Shards have exact
    quotas of every source, up to the documents that cross their bounds.

    Returns ``id, size, source_size, target, taken, pieces``; ``pieces`` holds
    ``(shard, first, end, text)`` word ranges. With ``keep_rows`` they have their text, and ``row``
    is the whole input row. Null and empty texts have size 0 and give nothing. The same
    input gives the same mix. Only one row per source passes through the driver.
    """
    spark = docs.sparkSession
    whole = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if keep_rows else []
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(corpus.WORD)), F.lit(0)).cast("bigint")
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("order"), *whole,
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    plans = plan_mix([(r["source"], r["size"]) for r in totals], share, max_repeats, shard_words, seed) if totals else []
    numbered = spark.createDataFrame(
        [(i, r["source"], -(-r["docs"] // BUCKET_DOCS)) for i, r in enumerate(totals)], "nr int, name string, buckets long"
    )
    placed = sized.join(F.broadcast(numbered), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "bucket", F.pmod(F.shiftright("order", 20), F.col("buckets"))
    )
    in_source = Window.partitionBy("nr").orderBy("bucket")
    before = placed.groupBy("nr", "bucket").agg(F.sum("size").alias("words")).select(
        "nr", "bucket", (F.sum("words").over(in_source) - F.col("words")).alias("before")
    )
    in_bucket = Window.partitionBy("nr", "bucket").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("up_to", F.sum("size").over(in_bucket)).join(before, ["nr", "bucket"])

    @F.pandas_udf("array<struct<shard:int,first:bigint,end:bigint,text:string>>")
    def pieces(nr: pd.Series, start: pd.Series, size: pd.Series, text: pd.Series) -> pd.Series:
        out = []
        for i, p, n, t in zip(nr.tolist(), start.tolist(), size.tolist(), text):
            taken = _pieces(plans[i], p, n)
            out.append([{"shard": s, "first": a, "end": b, "text": c} for (s, a, b), c in zip(taken, _cut(t, n, taken))])
        return pd.Series(out, dtype=object)

    figures = spark.createDataFrame([(i, p.size, p.target) for i, p in enumerate(plans)], "nr int, source_size long, target double")
    return (
        placed.withColumn("pieces", pieces("nr", F.col("up_to") - F.col("size") + F.col("before"), "size", F.col(f"row.{text_col}") if keep_rows else F.lit(None).cast("string")))
        .join(F.broadcast(figures), "nr")
        .select(
            "id", "size", "source_size", "target",
            F.aggregate("pieces", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["first"]).alias("taken"),
            "pieces", *(["row"] if keep_rows else []),
        )
    )


def mixed_corpus(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time it is drawn, in shuffled order within its shard.

    Adds ``mix_shard`` as the last column. Texts stay as they are, but for a document cut at its
    source's target, which ends with the last word taken. Rows are partitioned by shard.
    """
    drawn = draw_mix(docs, text_col=text_col, keep_rows=True, **options)
    one = drawn.select("row", F.posexplode("pieces").alias("time", "piece"))
    columns = [F.col("piece.text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns]
    shuffled = F.xxhash64("piece.shard", "time", "row")
    return (
        one.select(*columns, F.col("piece.shard").alias("mix_shard"), shuffled.alias("mix_order"))
        .repartition("mix_shard")
        .sortWithinPartitions("mix_shard", "mix_order")
        .drop("mix_order")
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, and the shards they go to."""
    return draw_mix(corpus.read(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", F.col("pieces.shard").alias("shards")
    )
