"""Periodic runs: stretches of a text in which the same words come round again and again.

Runs are found as maximal pairs. The suffixes of a document's word sequence are
sorted, and the tree of their common prefixes is walked from its deepest
intervals up. An interval of depth ``d`` holds the places of one phrase of ``d``
words. Two of its places that lie in different branches and have different words
on their left form a maximal pair: the phrase can be extended neither way. If
their distance ``p`` is small against ``d``, the two copies overlap, and the words
from the first place to the end of the second copy are exactly one run of period
``p``. Nothing needs to be extended or checked afterwards.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH, MIN_REPEATS = 6, 4
RUN = "struct<start:bigint,length:bigint,period:bigint>"
_LEAF = 1 << 62


def shortest_overlap(min_length: int, min_repeats: int) -> int:
    """Fewest words that the two copies behind a run have in common."""
    return min(max(min_length - p, (min_repeats - 1) * p) for p in range(1, min_length + 1))


def _repeated(codes: np.ndarray, size: int) -> np.ndarray:
    """Positions whose next ``size`` words may occur again: a superset, by hashed counts."""
    n = len(codes) - size + 1
    if n < 2:
        return np.empty(0, np.int64)
    mixed = np.zeros(n, np.uint64)
    for k in range(size):
        mixed = (mixed ^ codes[k:k + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    bits = max(10, int(n).bit_length() + 2)
    bucket = (mixed >> np.uint64(64 - bits)).astype(np.int64)
    return np.flatnonzero(np.bincount(bucket, minlength=1 << bits)[bucket] > 1)


def sorted_suffixes(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in suffix order, each with its common prefix with the place before it.

    Only suffixes that may share ``size`` words with another one are sorted. They
    are ranked by their first ``size`` words and then by twice as many in each step.
    """
    empty = np.empty(0, np.int64)
    again = _repeated(codes, size)
    if not len(again):
        return empty, empty
    padded = np.concatenate((codes, np.full(size, -1, codes.dtype)))
    # What follows a repeated place decides its order, so it is ranked as well.
    places = np.union1d(again, np.minimum(again + size, len(codes) - 1))
    order = np.lexsort([padded[places + k] for k in reversed(range(size))])
    by_words = places[order]
    new = np.ones(len(places), bool)
    new[1:] = np.any([padded[by_words[1:] + k] != padded[by_words[:-1] + k] for k in range(size)], axis=0)
    at = np.full(len(codes) + 1, len(places), np.int64)  # place -> its row, the last row for all others
    at[places] = np.arange(len(places))
    rank = np.zeros(len(places) + 1, np.int64)
    rank[order] = np.cumsum(new)
    levels, width = [(size, rank.astype(np.int32))], size
    while rank.max() < len(places) and width < len(codes):
        following = rank[at[np.minimum(places + width, len(codes))]]
        _, dense = np.unique(rank[:-1] * (len(places) + 1) + following, return_inverse=True)
        finer = np.append(dense + 1, 0)
        if finer.max() == rank.max():
            break
        rank, width = finer, width * 2
        levels.append((width, rank.astype(np.int32)))
    suffixes = places[np.argsort(rank[:-1], kind="stable")]
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    for width, ranks in reversed(levels):
        a, b = at[np.minimum(left, len(codes))], at[np.minimum(right, len(codes))]
        step = np.where((ranks[a] == ranks[b]) & (ranks[a] > 0), width, 0)
        left += step
        right += step
    open_ = np.ones(len(left), bool)
    for _ in range(size):
        open_ &= (padded[np.minimum(left, len(codes))] == padded[np.minimum(right, len(codes))]) & (right < len(codes)) & (left < len(codes))
        left += open_
        right += open_
    return suffixes, np.concatenate(([0], left - suffixes[:-1]))


def find_runs(codes: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word codes, by start, then period.

    A run is a stretch with smallest period ``p`` that no neighbouring word extends,
    at least ``min_length`` words and ``min_repeats`` periods long. Sequences may
    stand one after another if a code that occurs once separates them.
    """
    size = shortest_overlap(min_length, min_repeats)
    suffixes, common = sorted_suffixes(codes, size)
    before = np.concatenate(([-1], codes[:-1]))[suffixes].tolist() if len(suffixes) else []
    word_before = dict(zip(suffixes.tolist(), before))
    periods: dict[tuple[int, int], int] = {}

    def join(depth: int, one: list[int], other: list[int]) -> list[int]:
        """Both branches' places in text order, after noting the maximal pairs between them.

        Of a run's pairs only the nearest places give its smallest period, so each
        place of the smaller branch looks at its neighbours in the larger one.
        """
        few, many = (one, other) if len(one) <= len(other) else (other, one)
        reach = depth // (min_repeats - 1)
        for x in few:
            i = bisect_left(many, x)
            for y in many[max(i - 1, 0):i + 1]:
                p = abs(y - x)
                if p <= reach and depth + p >= min_length and word_before[x] != word_before[y]:
                    span = (min(x, y), depth + p)
                    periods[span] = min(p, periods.get(span, p))
        if len(few) * 16 > len(many):
            return sorted(many + few)
        for x in few:
            insort(many, x)
        return many

    intervals: list[tuple[int, list[int]]] = []
    for place, depth in zip(suffixes.tolist(), common.tolist()):
        while intervals and intervals[-1][0] > depth:
            _, places = intervals.pop()
            if intervals and intervals[-1][0] >= depth:
                parent, others = intervals.pop()
                intervals.append((parent, join(parent, others, places)))
            elif depth >= size:
                intervals.append((depth, places))
        intervals.append((_LEAF, [place]))
    while len(intervals) > 1:
        _, places = intervals.pop()
        parent, others = intervals.pop()
        intervals.append((parent, join(parent, others, places)))
    return sorted((start, length, p) for (start, length), p in periods.items())


def _batch_runs(texts: list[bytes | None], min_length: int, min_repeats: int) -> tuple[list[list], list[bytes]]:
    """Runs and collapsed text of each of some texts, which are searched as one sequence."""
    number = count()
    sequences, codes = [], []
    for text in texts:
        words = text.split() if text else []
        # Codes start anew for every text, so texts have nothing in common.
        ids: dict[bytes, int] = defaultdict(number.__next__)
        sequences.append(words)
        codes.append(np.fromiter(map(ids.__getitem__, words), np.int64, len(words)))
        codes.append(np.array([next(number)]))
    starts = np.cumsum([0] + [len(w) + 1 for w in sequences])
    found = find_runs(np.concatenate(codes), min_length, min_repeats) if codes else []
    keep = np.ones(starts[-1], bool)
    runs: list[list] = [[] for _ in texts]
    owners = np.searchsorted(starts, [r[0] for r in found], side="right") - 1
    for (start, length, period), owner in zip(found, owners.tolist()):
        keep[start + period:start + length] = False
        runs[owner].append((start - int(starts[owner]), length, period))
    return runs, [
        b" ".join(compress(words, keep[a:a + len(words)].tolist()) if found else words)
        for found, words, a in zip(runs, sequences, starts.tolist())
    ]


def periodic_runs(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_repeats: int = MIN_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, runs, collapsed`` of every row.

    ``runs`` lists ``(start, length, period)`` in words, by start, then period.
    ``collapsed`` is the text with its words joined by one space, without those that
    only repeat: of every run the first period stays. Words are separated by white
    space. Null and empty texts have no runs and collapse to an empty text. Ids may
    be null or repeat; other columns are ignored. Every text is searched on its own
    and whole, so memory depends on the longest one only.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_text = pc.CastOptions(pa.string(), allow_invalid_utf8=True)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            runs, collapsed = _batch_runs(texts, min_length, min_repeats)
            flat = np.array([r for found in runs for r in found], np.int64).reshape(-1, 3)
            spans = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
            ends = pa.array(np.cumsum([0] + [len(found) for found in runs]), pa.int32())
            text = pa.array(collapsed, pa.binary()).cast(options=as_text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, spans), text], ["id", "runs", "collapsed"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, f"id {kind}, runs array<{RUN}>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs per document, the one with the highest exponent, and digests of all runs and of the collapsed text.

    The exponent is length over period, compared exactly; of equal ones the run that starts
    first counts, then that of smaller period. Documents without runs have nulls there.
    """

    def better(a, b):
        x, y = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(b["period"].isNull() | (x >= y), a).otherwise(b)

    # Runs come by start and period, so the first of equal exponents stays.
    none = F.lit(None).cast(RUN)
    best = F.aggregate("runs", none, lambda kept, run: F.when(kept.isNull(), run).otherwise(better(kept, run)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("best", best).select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
