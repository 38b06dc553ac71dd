"""Collocations, periodic runs and token archives against plain searches over small texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskrecon.llm import collocations, corpus, periodic_runs, token_archive


def plain_collocations(rows, min_count=10, top=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^ \t]+", "".join(c.lower() if c.isascii() else c for c in piece))
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts.update((lang, *words[i:i + n]) for i in range(len(words) - n + 1))
    found = {}
    for (lang, *p), a in counts.items():
        if len(p) < 2 or a < min_count:
            continue
        longer = [c for (other, *q), c in counts.items() if other == lang and len(q) == 3 > len(p) and p in (q[:2], q[1:]) and c >= min_count]
        if any(100 * c >= 50 * a for c in longer):
            continue
        cuts = [(counts[(lang, *p[:k])], counts[(lang, *p[k:])]) for k in range(1, len(p))]
        score, _, (l, r) = min((10**6 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return sorted(
        (lang, i + 1, p.decode(), -a, l, r, totals[lang], -s)
        for lang, all_ in found.items() for i, (s, a, p, l, r) in enumerate(sorted(all_)[:top])
    )


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 100)
    rng = random.Random(5)
    words = ["New", "york", "city", "é", "Über", "a", "a", "hall", "x y"]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice([" ", "\t", "  "]).join(rng.choices(words + ["new york city", "a.", "b,c", "\n"], k=rng.randint(0, 40))))
        for _ in range(120)
    ] + [("en", None), ("en", ""), (None, " . "), ("fr", "one two")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n bigint, block bigint").repartition(3)
    got = collocations.collocations(docs, top=12)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, top=12)


def test_large_blocks_are_held_a_few_at_a_time(spark, monkeypatch):
    phrases = collocations._phrases

    def watched(codes, frequent):
        assert pa.total_allocated_bytes() < 8_000_000, "more than a few blocks are held"
        return phrases(codes, frequent)

    monkeypatch.setattr(collocations, "_phrases", watched)
    codes = np.tile(np.array([1, 2], np.int32), 125_000)
    lists = "array(5L, 6L) AS keys", "array(array(1L, 2L)) AS frequent"
    blocks = spark.range(30, numPartitions=1).select(F.col("id").alias("block"), F.lit(codes.tobytes()).alias("codes"), *map(F.expr, lists))
    kept = corpus.stored(blocks, "test-blocks", 4)
    [file] = kept.inputFiles()
    groups = pq.ParquetFile(unquote(urlparse(file).path)).metadata
    assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= 4
    found = collocations._extended(kept.coalesce(1), 2).drop("block", "local").distinct().collect()
    assert sorted(map(tuple, found)) == [(5, 6, 125_000), (6, 5, 124_999)]


def test_collocations_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 123_456_789_012, 987_654_321_098, 876_543_210_987
    row = spark.range(1).select(collocations._score(F.lit(a), F.lit(left), F.lit(right))).first()
    assert row[0] == 10**6 * a * a // (left * right)


def plain_runs(words, min_length=6, min_repeats=4):
    found = {}
    for p in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            length = i - start + p
            if i > start and length >= max(min_length, min_repeats * p):
                found.setdefault((start, length), p)
            i += i == start
    return sorted((s, n, p) for (s, n), p in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=50), st.integers(1, 7), st.integers(0, 40), st.sampled_from([(6, 4), (2, 2), (4, 3)]))
def test_runs_equal_a_plain_search(words, period, repeated, limits):
    words = words + (words[-period:] * 40)[:repeated]
    assert periodic_runs.find_runs(np.array(words + [9]), *limits) == plain_runs(words, *limits)


def test_periodic_runs_of_odd_texts(spark, docs):
    texts = [None, "", "a  a\na\ta a a b", "x y z", "so it goes " * 5 + "on", "so it goes " * 5 + "on", "é " * 20_000]
    got = {r.id: r for r in periodic_runs.periodic_runs(docs(texts)).collect()}
    assert [tuple(r) for r in got[2].runs] == [(0, 6, 1)] and got[2].collapsed == "a b"
    assert got[0].runs == got[1].runs == got[3].runs == [] and got[0].collapsed == "" and got[3].collapsed == "x y z"
    assert [tuple(r) for r in got[4].runs] == [(0, 15, 3)] and got[4].collapsed == "so it goes on" == got[5].collapsed
    assert [tuple(r) for r in got[6].runs] == [(0, 20_000, 1)] and got[6].collapsed == "é"


def test_run_digests_choose_the_highest_exponent(spark, docs):
    got = {r.doc_id: r for r in periodic_runs.run_digests(docs(["a b " * 4 + "c " * 6 + "d " * 6, "none"])).collect()}
    assert (got[0].n_runs, got[0].start, got[0].length, got[0].period, got[0].exponent_milli) == (3, 8, 6, 1, 6000)
    assert (got[1].n_runs, got[1].start, got[1].exponent_milli) == (0, None, None)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(corpus.tokenizer("byte_bpe_50k.json"))


PARTS = ["a", "The", "é", " ", "  ", "\n", "\t", "'s", " 12", "!?", "中", "\x00", "\x1c", "\x85", "　", "<|endoftext|>", "\r\n", "end.", "²,", "so%$", "-", "'"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=20).map("".join))
def test_remembered_words_give_the_tokens_of_the_whole_text(tokenizer, text):
    encoder = token_archive._encoder(corpus.tokenizer("byte_bpe_50k.json"))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_marks_after_words_are_encoded_once(tokenizer, monkeypatch):
    encoder, whole = token_archive.Encoder(corpus.tokenizer("byte_bpe_50k.json")), []
    encode = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: whole.append(text) or encode(text))
    text = "one%%% two%%% Über%%% (three) x-y it's four'%"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert whole == ["%%%", " (three)", " x-y", " it's", " four'%"]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=60), min_size=1, max_size=20), st.data())
def test_any_range_of_a_shard_can_be_read(texts, data):
    tokens = np.array([t for text in texts for t in text] * 3)
    ends = np.cumsum([len(t) for t in texts] * 3)
    symbols, _, rules, sizes = token_archive.compress(tokens, ends, 4)
    shard = {
        "first_rule": 4, "symbol_bytes": 4, "symbols": symbols.astype("<u4").tobytes(), "rules": rules.astype("<u4").tobytes(),
        "rule_tokens": sizes.astype("<u4").tobytes(),
    }
    start = data.draw(st.integers(0, len(tokens)))
    stop = data.draw(st.integers(start, len(tokens)))
    assert token_archive.token_range(shard, start, stop).tolist() == tokens[start:stop].tolist()


def pair_counts(texts):
    """How often every pair of neighbours can be replaced: three equal symbols hold their pair once."""
    found = Counter()
    for text in texts:
        before = None
        for pair in zip(text, text[1:]):
            twin = pair == before
            found[pair] += not twin
            before = None if twin or pair[0] != pair[1] else pair
    return found


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=40), min_size=1, max_size=8))
def test_compressed_shards_repeat_no_pair(texts):
    tokens, ends = np.array([t for text in texts for t in text], "<u4"), np.cumsum([len(t) for t in texts])
    symbols, symbol_ends, rules, _ = token_archive.compress(tokens, ends, 4)
    parts = [p.tolist() for p in np.split(symbols, symbol_ends[:-1])]
    assert max(pair_counts(parts).values(), default=0) < 2
    assert [token_archive.expand(np.array(p, np.int64), rules, 4).tolist() for p in parts] == texts


def test_the_most_frequent_pair_is_replaced_first():
    # 1 2 occurs five times, 2 3 and 0 1 less often; so no rule may start from those two.
    texts = [[0, 1, 2, 3], [0, 1, 2, 3], [0, 1, 2], [1, 2], [1, 2]]
    _, _, rules, _ = token_archive.compress(np.concatenate(texts), np.cumsum([len(t) for t in texts]), 4)
    assert rules.tolist() == [[1, 2], [0, 4], [5, 3]]


def test_archive_round_trip(spark, tokenizer, tmp_path):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS + ["so on and so on "], k=rng.randint(0, 60))) for _ in range(80)] + [None, "", "same", "same"]
    ids = [*range(80, 0, -1), None, 90, 91, 91]
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id bigint, text string, part bigint").repartition(5)
    token_archive.write_archive(docs, str(tmp_path / "archive"), corpus.tokenizer("byte_bpe_50k.json"), shard_tokens=300)
    got = sorted(token_archive.read_archive(spark, str(tmp_path / "archive")).collect(), key=lambda r: r.start)
    expected = sorted(zip(ids, texts), key=lambda r: -1 if r[0] is None else r[0])
    place = 0
    for row, (doc_id, text) in zip(got, expected, strict=True):
        tokens = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.id, row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (doc_id, place, tokens)
        place += len(tokens)


def test_empty_archive(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    token_archive.write_archive(docs, str(tmp_path / "archive"), os.path.join(corpus.tokenizer("byte_bpe_50k.json")))
    assert token_archive.read_archive(spark, str(tmp_path / "archive")).count() == 0
