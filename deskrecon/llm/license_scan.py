"""License notices in documents: named phrases and an exact set-similarity join of lines and passages with notice templates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskrecon.llm import corpus

# Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Usual wording of license notices, by SPDX identifier in lower case.
TEMPLATES = [
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3.0", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("agpl-3.0", "licensed under the gnu affero general public license version 3"),
    ("lgpl-3.0", "licensed under the gnu lesser general public license version 3"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd-3-clause", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-nc-4.0", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("cc-by-sa-4.0", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-4.0", "licensed under cc by 4 0"),
    ("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

# Notices of different licenses may differ in one word. These words name a license: a notice must have all of
# them that its template has, and no other one of their group.
TELLING = [
    {"apache", "mit", "gnu", "mozilla", "cc", "commons"},
    {"affero", "lesser", "library"},
    {"nc", "noncommercial", "sa", "sharealike", "nd", "noderivatives", "noderivs"},
]

# ASCII characters other than letters and digits separate words; all others belong to them.
_SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_LINES = bytes(10 if b == 10 else c for b, c in enumerate(_SEPARATORS))


class TemplateIndex:
    """Prefix index over the templates' token sets for containment of ``threshold`` or more.

    Tokens are ordered from globally rare to frequent. A block that holds the
    needed share of a template must hold one of its first tokens in that order, so
    only templates met there are checked. Blocks that name another license don't count.
    """

    def __init__(self, frequency: dict[bytes, int], threshold: float, templates=TEMPLATES):
        vocabulary = sorted({w for _, t in templates for w in t.encode().split()}, key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(vocabulary)}
        self.templates = []
        self.prefixes: dict[bytes, list[tuple[int, int]]] = {}
        for label, text in templates:
            tokens = sorted(set(text.encode().split()), key=self.rank.get)
            needed = ceil(threshold * len(tokens) - 1e-9)
            for at, token in enumerate(tokens[:len(tokens) - needed + 1]):
                self.prefixes.setdefault(token, []).append((len(self.templates), at))
            self.templates.append((label, frozenset(tokens), needed, ceil(len(text.split()) / threshold)))
        groups = [frozenset(w.encode() for w in group) for group in TELLING]
        # Licenses may stand side by side in a block, so only words that turn one into another are ruled out.
        self.named = [frozenset().union(*(g & t[1] for g in groups)) for t in self.templates]
        self.others = [frozenset().union(*(g - t[1] for g in groups[1:])) for t in self.templates]

    def _is_named(self, number: int, block) -> bool:
        return self.named[number].issubset(block) and self.others[number].isdisjoint(block)

    def matches(self, block: set[bytes]) -> dict[str, float]:
        """Labels of the templates that the block contains well enough, with their containment."""
        common = sorted(block & self.rank.keys(), key=self.rank.get)
        found: dict[str, float] = {}
        checked = set()
        for position, token in enumerate(common):
            for number, at in self.prefixes.get(token, ()):
                if number in checked:
                    continue
                checked.add(number)
                label, tokens, needed, _ = self.templates[number]
                # Length and position: what is left on either side must reach the needed overlap.
                if 1 + min(len(tokens) - at - 1, len(common) - position - 1) < needed:
                    continue
                overlap = len(tokens & block)
                if overlap >= needed and self._is_named(number, block):
                    found[label] = max(found.get(label, 0.0), overlap / len(tokens))
        return found

    def wrapped_matches(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the templates that a passage about as long contains well enough, wherever its lines break."""
        found: dict[str, float] = {}
        for place, word in enumerate(words):
            for number, _ in self.prefixes.get(word, ()):
                label, tokens, needed, span = self.templates[number]
                near = words[max(0, place - span + 1):place + span]
                if found.get(label) == 1.0 or len(tokens.intersection(near)) < needed:
                    continue
                passages = (near[i:i + span] for i in range(max(1, len(near) - span + 1)))
                overlap = max((len(tokens.intersection(p)) for p in passages if self._is_named(number, p)), default=0)
                if overlap >= needed:
                    found[label] = max(found.get(label, 0.0), overlap / len(tokens))
        return found


def token_frequency(docs: DataFrame, text_col: str = "text") -> dict[bytes, int]:
    """In how many lines of the corpus each template token stands; one small row per token and task."""
    vocabulary = {w for _, t in TEMPLATES for w in t.encode().split()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                for line in (text or "").encode("utf-8", "replace").lower().translate(_LINES).split(b"\n"):
                    seen.update(vocabulary.intersection(line.split()))
        yield pd.DataFrame({"token": [w.decode() for w in seen], "n": list(seen.values())}).astype({"token": object, "n": "int64"})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "token string, n bigint")
    return {r["token"].encode(): r["n"] for r in counted.groupBy("token").agg(F.sum("n").alias("n")).collect()}


def scan(text: str | None, index: TemplateIndex) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    data = (text or "").encode("utf-8", "replace").lower()
    words = data.translate(_SEPARATORS).split()
    joined = b" " + b" ".join(words) + b" "
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase.encode() + b" "
        at = joined.find(wanted)
        while at >= 0:
            starts.append(at)
            base.add(label)
            at = joined.find(wanted, at + 1)
    found: dict[str, float] = {}
    if not index.prefixes.keys().isdisjoint(words):
        blocks = [index.matches(set(line.split())) for line in data.translate(_LINES).split(b"\n")]
        for block in [index.wrapped_matches(words), *blocks]:
            for label, share in block.items():
                found[label] = max(found.get(label, 0.0), share)
    place = lambda at: joined.count(b" ", 0, at)
    return (
        len(words), len(starts), place(min(starts)) if starts else None, place(max(starts)) if starts else None,
        ",".join(sorted(base)), ",".join(sorted(base | found.keys())), max(found.values(), default=0.0),
    )


def licenses(text: Column, index: TemplateIndex) -> Column:
    """A struct with what :func:`scan` finds in the whole text; null counts as empty."""
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.pandas_udf("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t, index) for t in texts], columns=names).astype({"first_word": "Int64", "last_word": "Int64"})

    return scanned(text)


def licensed_documents(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """License phrases and notices of every document."""
    docs = corpus.read(spark, root, "documents").select("doc_id", "text")
    index = TemplateIndex(token_frequency(docs), threshold)
    return docs.select("doc_id", licenses(F.col("text"), index).alias("found")).select("doc_id", "found.*")
