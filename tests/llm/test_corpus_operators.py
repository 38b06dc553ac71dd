"""Corpus operators against brute-force versions, exact round trips and odd rows. All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from deskrecon.llm import (
    chat_format, decontamination, html_extraction, language_model, license_scan, line_dedup, quality, simhash, source_mixing, vector_search,
)

ODD = [None, "", " \n\t ", "word", "word", "é" * 50_000, "a b " * 30_000]


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n)]


def test_repeated_passages_stay_once(docs):
    long, short = " ".join(words(1, 60)), " ".join(words(2, 20))
    parts = [" ".join(words(3, 30)), " ".join(words(4, 30))]
    texts = [f"one\n{long}\n{short}", f"two\n{short}\n{long}\nend", "\n".join(["x", *parts]), "\n".join([*parts, "y"]), *ODD]
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_runs(docs(texts)).collect()}
    assert out[0] == texts[0] and out[1] == f"two\n{short}\nend"
    assert out[2] == texts[2] and out[3] == "y"
    assert [out[i + 4] for i in range(len(ODD))] == ODD


def test_repeated_passages_end_with_their_short_lines(docs):
    long, short, tail = (" ".join(words(i, n)) for i, n in ((1, 60), (2, 9), (3, 30)))
    # The third text continues the passage as the second one does, not as the first.
    texts = [f"{long}\n{short}", f"{long}\n{tail}\nb", f"c\n{long}\n{tail}", f"{long}\n{short}"]
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_runs(docs(texts)).collect()}
    assert out == {0: texts[0], 1: f"{tail}\nb", 2: "c", 3: ""}


def test_repeated_passages_match_brute_force(docs):
    rng = random.Random(5)
    pool = [" ".join(words(i, rng.choice([3, 12, 30, 55]))) for i in range(12)]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 9))) for _ in range(40)]
    seen, expected = {}, []
    for doc, text in enumerate(texts):
        lines, cut = text.split("\n"), set()
        for i in range(len(lines)):
            for end in range(i + 1, len(lines) + 1):
                passage = tuple(lines[i:end])
                if sum(len(x.split()) for x in passage) >= 50:
                    first, beyond = seen.setdefault(passage, (doc, end))
                    if (doc, end) != (first, beyond):
                        cut.update(range(max(i, beyond) if doc == first else i, end))
        expected.append("\n".join(x for i, x in enumerate(lines) if i not in cut))
    out = line_dedup.drop_repeated_runs(docs(texts)).orderBy("doc_id").collect()
    assert [r.text for r in out] == expected


def test_repeated_passages_keep_their_first_place(docs):
    line, other = " ".join(words(1, 30)), " ".join(words(2, 30))
    texts = ["\n".join([line] * 5), f"a\n{line}\n{other}", f"{line}\t\r\n  {other}\r\nb\r"]
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_runs(docs(texts)).collect()}
    assert out == {0: f"{line}\n{line}", 1: texts[1], 2: "b\r"}


def test_near_duplicates_match_brute_force(docs):
    base = words(7, 300)
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 300, 10)] + [" ".join(words(i, 80)) for i in range(30)] + ODD[:5]

    def plain(text):
        tokens = (text or "").lower().split()
        grams = [" ".join(tokens[i:i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    out = simhash.near_duplicate_groups(docs(texts)).orderBy("id").collect()
    assert [r.fingerprint % 2**64 for r in out] == prints
    assert [r.component_id for r in out] == group
    assert [r.doc_id for r in simhash.one_of_each_group(docs(texts)).orderBy("doc_id").collect()] == sorted(set(group))


def test_documents_without_own_id_stay(docs):
    texts = [" ".join(words(i, 80)) for i in range(9)]
    table = docs([*texts, texts[0], texts[8]]).withColumn("doc_id", F.expr("CASE WHEN runs < 4 THEN null WHEN runs < 8 THEN 5 ELSE runs END"))
    kept = simhash.one_of_each_group(table).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.text: r.doc_id for r in kept} == dict(zip(texts, [9, None, None, None, 5, 5, 5, 5, 8]))


def test_benchmark_items_are_found_whole_and_edited(spark, docs):
    items = [" ".join(words(100 + n, n)) for n in (3, 15, 22, 37, 59, 400)]
    edited = items[3].split()
    edited[10] = "changed"
    texts = [" ".join(words(i, 50)) + f" {item}\n" + " ".join(words(i + 50, 40)) for i, item in enumerate([*items, " ".join(edited)])]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id bigint, text string")
    table = docs([*texts, " ".join(words(9, 500)), *ODD])
    leaks = table.select("doc_id", F.explode(decontamination.leaked_items(F.col("text"), benchmark)).alias("x"))
    assert sorted((r.doc_id, r.x.item_id) for r in leaks.collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 3)]
    assert decontamination.clean_documents(table, benchmark).count() == 1 + len(ODD)


def test_every_edited_benchmark_copy_is_found():
    items = [words(200 + n, n) for n in range(5, 75)]
    index = decontamination.PassageIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    before, after = " ".join(words(1, 33)), " ".join(words(2, 40))
    texts, expected = [], []
    for i, item in enumerate(items):
        for n in range(8):
            for at in range(0, len(item) - n + 1, 3):
                texts.append(" ".join([before, *item[:at], *["changed"] * n, *item[at + n:], after]))
                kept = sum(s + 5 <= at or s >= at + n for s in range(len(item) - 4)) if n else len(item) - 4
                share = kept / (len(item) - 4)
                expected.append([{"item_id": i, "first_word": 33, "similarity": share}] if share >= 0.8 else [])
    assert index.search(texts) == expected


def test_mix_meets_targets(docs):
    texts = [" ".join(words(i, 20 + i % 90)) for i in range(300)] + ODD
    table = docs(texts, [("a", "b", None)[i % 3] for i in range(len(texts))])
    drawn = source_mixing.draw_mix(table, shard_words=5000).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in drawn:
        key = r.target
        sizes[key] += r["size"]
        taken[key] += r.taken
        assert r.taken <= 2 * r["size"]
    assert len(drawn) == len(texts)
    assert all(abs(taken[t] - t) <= max(0.01 * t, 120) for t in taken)
    assert math.isclose(sum(taken), 1.5 * sum(sizes.values()), rel_tol=1e-9)
    again = source_mixing.draw_mix(table.repartition(3), shard_words=5000).collect()
    assert sorted((r.id, r.taken) for r in again) == sorted((r.id, r.taken) for r in drawn)
    mixed = source_mixing.mixed_corpus(table, shard_words=5000).groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n"))
    assert {r.doc_id: r.n for r in mixed.collect()} == {r.id: r.taken for r in drawn if r.taken}


def test_mix_keeps_documents_whole(docs):
    texts = [" ".join(words(i, 100 + i)) for i in range(200)]
    mixed = source_mixing.mixed_corpus(docs(texts, ["ab"[i % 2] for i in range(200)]), shard_words=3000).collect()
    assert len({r.mix_shard for r in mixed}) > 8
    assert all(r.text == texts[r.doc_id] for r in mixed)


def test_quotas_add_up():
    quotas = np.array([1000, 3, 0, 77])
    shards = source_mixing.split_quotas(quotas, 8, seed=1)
    assert (shards.sum(axis=0) == quotas).all() and np.ptp(shards.sum(axis=1)) <= 3


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", r"<\/s> <\\|end|> [\INST]", "<|end|><|turn|>x<|says|>", "", "a\nb"])
def test_chats_round_trip(spark, text):
    rows = [(1, 2, "user", text), (1, 1, "user", text), (1, 3, "assistant", text), (1, 4, None, None), (None, None, "a", "b")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    made = chat_format.format_conversations(turns).select("conv_id", chat_format.formatted().alias("f"))
    out = {r.conv_id: (r.f, [tuple(t) for t in r.t]) for r in made.withColumn("t", chat_format.parse(F.col("f"))).collect()}
    assert out[1][1] == [("user", text), ("user", text), ("assistant", text), ("", "")]
    assert out[1][0].count("<|turn|>") == 3 and "</s>" not in out[1][0] and out[None][1] == [("a", "b")]


def test_quality_learns_preferences(spark, docs):
    texts = [" ".join(words(i, 60)) + "." if i % 3 else " ".join(w + "!!" for w in words(i, 60)).upper() for i in range(400)]
    table, labels = docs(texts + ODD), spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality.accepted(table, labels).collect()}
    assert sum((i in kept) == (i % 3 > 0) for i in range(400)) > 396
    assert quality.accepted(table, labels.limit(0)).count() == len(texts) + len(ODD)


def test_license_templates_match_brute_force():
    index = license_scan.TemplateIndex({b"the": 90, b"license": 50}, 0.8)
    rng = random.Random(3)
    for _, template in license_scan.TEMPLATES * 20:
        block = set(rng.sample(template.split(), rng.randrange(len(template.split())) + 1)) | {rng.choice(["other", "lesser", "nc", "mit"])}
        sets = [(label, set(t.split())) for label, t in license_scan.TEMPLATES]
        # All words that name the license are there, and none that turns it into another.
        named = lambda t: all((g & t) <= block and (g == license_scan.TELLING[0] or not (g - t) & block) for g in license_scan.TELLING)
        expected = {label for label, t in sets if len(t & block) >= 0.8 * len(t) - 1e-9 and named(t)}
        assert index.matches({w.encode() for w in block}).keys() == expected
    assert license_scan.scan("X, MIT-License cc by-nc mit license", index)[:5] == (8, 3, 1, 6, "cc-by,mit")
    assert license_scan.scan(None, index) == (0, 0, None, None, "", "", 0.0)


@pytest.mark.parametrize("label, notice", [
    ("gpl-3.0", """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or"""),
    ("mit", """
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal"""),
    ("bsd-3-clause", """
// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions are
// met:"""),
])
def test_wrapped_license_notices(label, notice):
    index = license_scan.TemplateIndex({}, 0.8)
    found = license_scan.scan("int a;\n" * 30 + notice + "\nint b;" * 30, index)
    assert label in found[5].split(",") and found[6] == 1.0
    scattered = "\n".join(w + " x" * 9 for w in notice.split())
    assert label not in license_scan.scan(scattered, index)[5].split(",")


def test_main_text():
    page = (
        "<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies here</div>"
        "<article><h1>A &amp; B</h1><p>First\n <b>bold</b> part.<p>Second<br>line<div class=ad>Buy this now</div><ul><li>one<li>two</ul></article>"
        "<div id=comments><p>" + "reader says " * 50 + "</div><aside>more</aside><footer>&copy; us</footer></body></html>"
    )
    assert html_extraction.main_text(page, {}) == "A & B\nFirst bold part.\nSecond line\none\ntwo"
    assert [html_extraction.main_text(p, {}) for p in (None, "", "<p>", "<nav>x</nav>")] == [""] * 4


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    values = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, rows[0][1]), (2004, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "id bigint, vector array<double>")
    found = {}
    for r in vector_search.nearest(vectors, vectors.where("id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    scores = values @ values.T
    np.fill_diagonal(scores, -np.inf)
    assert sorted(found) == list(range(0, 1500, 50)) and all(len(ids) == 10 for ids in found.values())
    assert np.mean([len(set(ids) & set(np.argsort(-scores[q])[:10])) for q, ids in found.items()]) >= 9
    assert vector_search.nearest(vectors.limit(0), vectors, 10).count() == 0


def test_text_probability(docs):
    texts = [" ".join(words(i, 40)) for i in range(30)] + ODD[:5]
    out = language_model.score_texts(docs(texts), F.col("doc_id") % 7 == 2).orderBy("id").collect()
    split = [[*(t or "").split(), ""] for t in texts]
    counts = Counter(w for i, t in enumerate(split) if i % 7 != 2 for w in t)
    total = sum(counts.values())
    for row, tokens in zip(out, split):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(row.base_score, base) and row.score < 0


def test_byte_model_is_a_distribution():
    trie = language_model.Contexts()
    for step in language_model.steps(b"banana") + language_model.steps(b"bandana"):
        trie.add(step, 2)
    for context in (b" ban", b"xyz", b""):
        assert math.isclose(sum(10 ** trie.log_probability(context + bytes([s])) for s in range(256)), 1)
