"""Benchmark passages in documents, found and measured by their word shingles."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskrecon.llm import corpus

SHINGLE_WORDS, SIMILARITY = 5, 0.8
# Benchmark items searched in one pass, which bounds the index sent to the tasks.
ITEMS_PER_PASS = 2000
# Leading bits of a shingle's hash that tell at once whether any item may have it.
_FILTER_BITS = 20


class _WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def hashed_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def _shingles(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` words."""
    count = max(0, len(words) - n + 1)
    hashes = np.zeros(count, np.uint64)
    for i in range(n):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return hashes


class PassageIndex:
    """The benchmark items' shingles, each with the items that hold it.

    A passage that shares enough shingles with an item shares one at least, so
    looking up every shingle of a text misses no copy, edited or not.
    """

    def __init__(self, items: list[tuple[int, str | None]]):
        self.items, held = [], {}
        for item_id, text in items:
            words = hashed_words(corpus.lowered_words(text))
            if len(words):
                n = min(SHINGLE_WORDS, len(words))
                shingles = _shingles(words, n).tolist()
                held.setdefault(n, []).extend((s, len(self.items)) for s in set(shingles))
                self.items.append((item_id, shingles))
        # A copy may have gained a few words: places of its first and last shingle differ by so much at most.
        self.spans = np.array([len(s) - 1 + 2 * SHINGLE_WORDS for _, s in self.items], np.int64)
        self.totals = np.array([len(s) for _, s in self.items], np.int64)
        self.tables = []
        for n, pairs in sorted(held.items()):
            pairs.sort()
            keys = np.array([s for s, _ in pairs], np.uint64)
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.tables.append((n, keys, np.array([i for _, i in pairs], np.int64), known))

    def _shared(self, words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, place and hash of every shingle that a text shares with an item."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for n, keys, owner, known in self.tables:
            shingles = _shingles(words, n)
            at = np.flatnonzero(known[shingles >> np.uint64(64 - _FILTER_BITS)])
            at = at[doc[at] == doc[at + n - 1]]
            low = np.searchsorted(keys, shingles[at], side="left")
            count = np.searchsorted(keys, shingles[at], side="right") - low
            place = np.repeat(at, count)
            entry = np.arange(len(place)) - np.repeat(np.cumsum(count) - count - low, count)
            found.append((owner[entry], place, shingles[place]))
        return tuple(map(np.concatenate, zip(*found)))

    def _best(self, number: int, places: list[int], shingles: list[int]) -> tuple[float, int]:
        """The largest share of an item's shingles in one passage of a text, and where the item starts there."""
        _, own = self.items[number]
        wanted, held, span = Counter(own), Counter(), int(self.spans[number])
        shared = end = most = 0
        best = (0, 0)
        for first, place in enumerate(places):
            while end < len(places) and places[end] <= place + span:
                held[shingles[end]] += 1
                shared += held[shingles[end]] <= wanted[shingles[end]]
                end += 1
            if shared > most:
                most, best = shared, (first, end)
            shared -= held[shingles[first]] <= wanted[shingles[first]]
            held[shingles[first]] -= 1
        offset = {s: i for i, s in reversed(list(enumerate(own)))}
        starts = Counter(p - offset[s] for p, s in zip(places[slice(*best)], shingles[slice(*best)]))
        return most / len(own), starts.most_common(1)[0][0]

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text, the items it contains: ``item_id, first_word, similarity``."""
        split = [corpus.lowered_words(t) for t in texts]
        sizes = np.array([len(w) for w in split], np.int64)
        begins = np.cumsum(sizes) - sizes
        words = hashed_words([w for words in split for w in words])
        doc = np.repeat(np.arange(len(texts)), sizes)
        item, place, shingle = self._shared(words, doc)
        order = np.lexsort((place, item, doc[place]))
        item, place, shingle = item[order], place[order], shingle[order]
        pair = doc[place] * len(self.items) + item
        bounds = np.flatnonzero(np.diff(pair, prepend=-1, append=-1))
        # Only pairs with enough shared shingles close together, repeats included, are measured.
        key = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * (2 * len(words) + int(self.spans.max(initial=0)) + 1) + place
        close = np.searchsorted(key, key + self.spans[item], side="right") - np.arange(len(key))
        enough = close / self.totals[item] >= SIMILARITY
        found: list[list[dict]] = [[] for _ in texts]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if enough[a:b].any():
                number, at = int(item[a]), int(doc[place[a]])
                similarity, start = self._best(number, place[a:b].tolist(), shingle[a:b].tolist())
                if similarity >= SIMILARITY:
                    first = max(0, start - int(begins[at]))
                    found[at].append({"item_id": self.items[number][0], "first_word": first, "similarity": similarity})
        return found


def leaked_items(text: Column, benchmark: DataFrame) -> Column:
    """An array of the benchmark items that a text contains: ``item_id, first_word, similarity``.

    Every shingle of the whole text is looked up. An item counts if a passage of about its length
    holds at least ``SIMILARITY`` of the item's five-word shingles, each weighted by how often
    the item repeats it. An item shorter than five words must appear as it is.
    Null and empty texts and items match nothing. Benchmarks of any size are searched, in passes.
    """
    rows = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    passes = max(1, -(-rows.count() // ITEMS_PER_PASS))
    found = []
    for i in range(passes):
        items = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        index = benchmark.sparkSession.sparkContext.broadcast(PassageIndex(sorted({(r[0], r[1]) for r in items}, key=str)))

        found.append(_search(index)(text))
    return F.concat(*found)


def _search(index: Broadcast):
    @F.pandas_udf("array<struct<item_id:bigint,first_word:bigint,similarity:double>>")
    def search(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 256):
            out += index.value.search(texts.iloc[at:at + 256].tolist())
        return pd.Series(out, dtype=object)

    return search


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, with all their columns."""
    return docs.where(F.size(leaked_items(F.col("text"), benchmark)) == 0)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = corpus.read(spark, root, "documents").select("doc_id", "text")
    leaks = leaked_items(F.col("text"), corpus.read(spark, root, "benchmark"))
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
