"""Phrases whose words stand together more often than their parts suggest, mined length by length.

The text becomes a relation of word occurrences, sorted by piece and position and written once.
Phrases of the next length come from joining it with itself at adjacent positions of a piece,
counting equal groups, and keeping the occurrences of frequent groups only before the next
extension: a phrase can't be more frequent than its parts.

The relation is stored in blocks of some hundred thousand occurrences, so that one row of a
table carries many of them. As both sides of the join are sorted alike, it merges a block with
itself shifted by one word. Counts are summed over all blocks by Spark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskrecon.llm import corpus

# Occurrences of one language in a block; a longer document has a block of its own.
BLOCK_WORDS = 1 << 19
# Blocks that are written and read at once.
GROUP_BLOCKS = 4
# Pieces end at these marks and at line breaks; words at spaces and tabs.
_TO_MARK = bytes.maketrans(b",;:!?\x0a\x0b\x0c\x0d", b".........")


def _occurrences(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """The sorted relation in blocks, and each block's words with their counts.

    ``codes`` has the number of every word in order, 0 between pieces; ``words`` and ``uses`` start at number 1.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers_of: dict[str, dict[bytes, int]] = {}
        parts_of: dict[str, list[np.ndarray]] = {}
        size_of: dict[str, int] = {}
        made = 0

        def closed(lang: str) -> pa.RecordBatch:
            nonlocal made
            codes, words = np.concatenate(parts_of.pop(lang)), list(numbers_of.pop(lang))
            uses = np.bincount(codes, minlength=len(words))
            block = (TaskContext.get().partitionId() << 32) + made
            made += 1
            return pa.RecordBatch.from_pydict({
                "block": [block], "lang": [lang], "n_words": [int(uses[1:].sum())], "codes": [codes.tobytes()],
                "words": [words[1:]], "uses": [uses[1:]],
            }, schema=schema)

        schema = pa.schema([
            ("block", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("codes", pa.binary()),
            ("words", pa.list_(pa.binary())), ("uses", pa.list_(pa.int64())),
        ])
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                if not text:
                    continue
                if lang not in numbers_of:
                    # New words get the next number; the mark between pieces is number 0.
                    numbers = numbers_of[lang] = defaultdict(None, {b".": 0})
                    numbers.default_factory = numbers.__len__
                    parts_of[lang], size_of[lang] = [], 0
                words = text.lower().translate(_TO_MARK).replace(b".", b" . ").split()
                words.append(b".")
                parts_of[lang].append(np.fromiter(map(numbers_of[lang].__getitem__, words), np.int32, len(words)))
                size_of[lang] += len(words)
                if size_of[lang] >= BLOCK_WORDS:
                    yield closed(lang)
        for lang in list(numbers_of):
            yield closed(lang)

    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    return rows.mapInArrow(blocks, "block bigint, lang string, n_words bigint, codes binary, words array<binary>, uses array<bigint>")


def _extended(blocks: DataFrame, length: int) -> DataFrame:
    """Every block's distinct phrases of ``length`` words: ``block, local, k1..k<length>, n``.

    Blocks hold the numbers of their frequent phrases of each shorter length, as ``frequent``. Two of
    the longest at adjacent positions make a longer phrase. ``local`` numbers a phrase in its block, ``keys``
    has what the block's frequent words are called in all blocks.
    """
    keys = [f"k{i + 1}" for i in range(length)]

    def merge(rows: pa.Table) -> pa.Table:
        block, packed_codes, keys_of_words, frequent = (column[0] for column in rows.columns)
        codes = np.frombuffer(packed_codes.as_buffer(), np.int32).astype(np.int64)
        word_keys = np.zeros(int(codes.max()) + 1, np.int64)
        word_keys[frequent.values[0].values.to_numpy()] = keys_of_words.values.to_numpy()
        group, first = _phrases(codes, [stay.values.to_numpy() for stay in frequent])
        found = np.flatnonzero(group >= 0)
        n = np.bincount(group[found], minlength=len(first))
        columns = [pa.array(word_keys[codes[first + i]]) for i in range(length)]
        whole = pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(first), block.as_py())), pa.array(np.arange(len(first))), *columns, pa.array(n)],
            ["block", "local", *keys, "n"],
        )
        return pa.Table.from_batches([whole.slice(at, 65_536) for at in range(0, len(first), 65_536)], whole.schema)

    # Blocks are large, so a task takes them up one by one, however many it has.
    return blocks.select("block", "codes", "keys", "frequent").groupBy("block").applyInArrow(
        merge, f"block bigint, local bigint, {', '.join(f'{k} bigint' for k in keys)}, n bigint"
    )


def _phrases(codes: np.ndarray, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The number of the phrase that starts at each position, -1 for none, and where each phrase first starts.

    ``frequent`` lists, length by length, which phrases stay. Each length is joined with itself at the next
    position; a phrase's number follows from those of its two parts.
    """
    group = np.where(codes > 0, codes, -1)
    first = np.empty(0, np.int64)
    for stay in frequent:
        kept = np.zeros(int(group.max(initial=0)) + 1, bool)
        kept[stay] = True
        group = np.where((group >= 0) & kept[group], group, -1)
        at = np.flatnonzero((group[:-1] >= 0) & (group[1:] >= 0))
        pairs = (group[at] << 32) | group[at + 1]
        _, start, number = np.unique(pairs, return_index=True, return_inverse=True)
        group = np.full(len(codes), -1, np.int64)
        group[at], first = number, at[start]
    return group, first


def frequent_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, lang_col: str = "lang", text_col: str = "text"
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Words with their keys, word totals per language, and the frequent phrases of every length.

    Returns ``key, lang, word, a`` of words, ``lang, n``, and for each length from 2 a table
    ``k1..k<length>, a`` of the phrases that occur ``min_count`` times or more, by their words' keys.
    """
    blocks = corpus.stored(_occurrences(docs, lang_col, text_col), "occurrences", GROUP_BLOCKS)
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    in_block = blocks.select("block", "lang", F.posexplode("words").alias("i", "word"), "uses")
    words = in_block.groupBy("lang", "word").agg(F.sum(F.get("uses", F.col("i"))).alias("a")).where(F.col("a") >= min_count)
    # Short keys take the place of the words from here on. They are fixed once the table is written.
    words = corpus.stored(words.withColumn("key", F.monotonically_increasing_id()), "words")

    # What is gathered for a block is bounded: it has no more phrases than occurrences.
    named = F.collect_list(F.struct((F.col("i") + 1).cast("bigint").alias("local"), "key")).alias("named")
    known = in_block.select("block", "lang", "i", "word").join(words, ["lang", "word"]).groupBy("block").agg(named)
    known = known.select("block", F.col("named.key").alias("keys"), F.array("named.local").alias("frequent"))
    known = corpus.stored(known, "block-words", GROUP_BLOCKS)
    left = blocks.select("block", "codes").join(known, "block")
    found = []
    for length in range(2, max_words + 1):
        keys = [f"k{i + 1}" for i in range(length)]
        phrases = _extended(left, length)
        if length < max_words:
            # Every block learns which of its phrases are frequent in all blocks together.
            counted = phrases.withColumn("a", F.sum("n").over(Window.partitionBy(*keys))).where(F.col("a") >= min_count)
            counted = corpus.stored(counted.drop("n"), f"phrases-{length}")
            stay = counted.groupBy("block").agg(F.collect_list("local").alias("stay"))
            left = left.join(stay, "block").withColumn("frequent", F.concat("frequent", F.array("stay")))
            frequent = counted.select(*keys, "a").distinct()
        else:
            frequent = phrases.groupBy(*keys).agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
        found.append(corpus.stored(frequent, f"frequent-{length}"))
    return words, totals, found


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a a / (left right)), in whole numbers of up to 38 digits."""
    whole = "decimal(15,0)"
    return F.call_function(
        "div", a.cast(whole) * a.cast(whole) * F.lit(1_000_000).cast("decimal(7,0)"), left.cast(whole) * right.cast(whole)
    )


def collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000,
    lang_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``max_words`` words of one piece and occurs ``a >= min_count`` times. It is cut in two where
    that gives the lowest score, ``a`` squared in millionths of the product of its parts' counts ``l`` and ``r``.
    Phrases that stand inside a longer one in ``covered_percent`` of their places or more are left out. ``n`` counts all words of the
    language. Order is by score, count, then text. A-Z count as lower case; texts without language are ``und``.
    Null and empty texts have no words; other columns are ignored.
    """
    words, totals, found = frequent_phrases(docs, max_words, min_count, lang_col, text_col)
    counts = {1: words.select(F.col("key").alias("k1"), "a")} | dict(enumerate(found, 2))
    ranked = None
    for length in range(2, max_words + 1):
        keys = [f"k{i + 1}" for i in range(length)]
        phrases = counts[length]
        cuts = []
        for k in range(1, length):
            for side, part in (("l", keys[:k]), ("r", keys[k:])):
                size = len(part)
                of_part = counts[size].toDF(*part, f"{side}{k}")
                phrases = phrases.join(of_part, part)
            left, right = F.col(f"l{k}"), F.col(f"r{k}")
            cuts.append(F.struct(_score(F.col("a"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
        phrases = phrases.select(*keys, "a", F.array_min(F.array(*cuts)).alias("cut"))
        if length < max_words:
            # A phrase in a much longer one also stands in one that is a word longer, at least as often.
            longer = [f"k{i + 1}" for i in range(length + 1)]
            parts = [counts[length + 1].select(*[F.col(c).alias(k) for c, k in zip(p, keys)], F.col("a").alias("b")) for p in (longer[:-1], longer[1:])]
            covering = parts[0].unionByName(parts[1]).groupBy(*keys).agg(F.max("b").alias("b"))
            covered = F.coalesce(F.col("b") * 100 >= F.col("a") * covered_percent, F.lit(False))
            phrases = phrases.join(covering, keys, "left").where(~covered)
        for i, k in enumerate(keys):
            named = words.select(F.col("key").alias(k), F.col("word").alias(f"w{i}"), *([F.col("lang")] if i == 0 else []))
            phrases = phrases.join(named, k)
        text = F.concat_ws(" ", *[F.col(f"w{i}").cast("string") for i in range(length)])
        rows = phrases.select("lang", text.alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
        ranked = rows if ranked is None else ranked.unionByName(rows)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The first of every share of a language are enough to find the first of all.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = ranked.withColumn("nr", F.row_number().over(share)).where(F.col("nr") <= top)
    placed = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return placed.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The leading collocations of all documents, per language."""
    return collocations(corpus.read(spark, root, "documents").select("lang", "text"))
