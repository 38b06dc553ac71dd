"""Code length of documents under a byte model by partial matching (PPM), next to a word-count baseline."""

from __future__ import annotations

from collections import Counter
from math import log10

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskrecon.llm import corpus

# Longest context in bytes.
ORDER = 5
_LOG2 = log10(2)
# Text that one task scores together, and distinct words that it codes together.
BLOCK_BYTES, BLOCK_WORDS = 8 << 20, 250_000
# The token that ends every document. Words are never empty.
END = b""
# Opens the key of a whole line. No word can begin with it.
LINE = b"\n"


def symbols(token: bytes) -> bytes:
    """What the byte model codes for a token: the word and the space after it, or the end of the text.

    The first byte, a space, is context only. White space cannot stand in a word.
    """
    return b" " + token + b" " if token else b" \n"


def steps(token: bytes) -> list[bytes]:
    """Every coded byte of a token behind its context of up to ``ORDER`` bytes."""
    coded = symbols(token)
    return [coded[max(0, i - ORDER):i + 1] for i in range(1, len(coded))]


class Contexts:
    """A trie of contexts with the counts of the bytes that followed them."""

    def __init__(self):
        self.followers: dict[bytes, dict[int, int]] = {}

    def add(self, step: bytes, count: int, shortest: int = 0) -> None:
        """Count a byte behind all suffixes of its context that have ``shortest`` bytes or more."""
        for start in range(len(step) - shortest):
            node = self.followers.setdefault(step[start:-1], {})
            node[step[-1]] = node.get(step[-1], 0) + count

    def log_probability(self, step: bytes, below: Contexts | None = None) -> float:
        """log10 of the chance of a byte behind its context.

        The longest known context is asked first. A byte not seen there costs an
        escape, whose chance is the number of distinct followers against all
        counts, and the next shorter context is asked without the bytes already
        ruled out. Bytes never seen share what is left evenly. ``below`` holds the contexts
        too short for this trie.
        """
        symbol, total_log, ruled_out = step[-1], 0.0, {}
        for start in range(len(step)):
            context = step[start:-1]
            node = self.followers.get(context) or (below.followers.get(context) if below else None)
            if not node:
                continue
            # A shorter context has seen all followers of a longer one.
            seen = sum(node.values()) - sum(node[s] for s in ruled_out)
            distinct = len(node) - len(ruled_out)
            if symbol in node:
                return total_log + log10(node[symbol] / (seen + distinct))
            if distinct:
                total_log += log10(distinct / (seen + distinct))
            ruled_out = node
        return total_log - log10(256 - len(ruled_out))


def _code_lengths(counted: DataFrame) -> DataFrame:
    """``step, log_p`` for every step with its training count ``n``.

    Contexts of two bytes and more are dealt to tasks by their last two bytes, so a task has all
    that an escape can lead to but for the two shortest kinds of context. Those have 65,536 counts
    at most and go to every task.
    """
    spark = counted.sparkSession
    last = F.expr("substring(step, greatest(1, length(step) - 1), 2)")
    short = counted.where("n > 0").groupBy(last.alias("step")).agg(F.sum("n").alias("n")).collect()
    base = Contexts()
    for row in short:
        base.add(bytes(row["step"]), row["n"])
    base = spark.sparkContext.broadcast(base)

    def code(group: pd.DataFrame) -> pd.DataFrame:
        trie = Contexts()
        for step, n in zip(group["step"], group["n"]):
            if n and len(step) > 2:
                trie.add(step, n, shortest=2)
        return pd.DataFrame({"step": group["step"], "log_p": [trie.log_probability(s, base.value) for s in group["step"]]})

    suffix = F.expr("substring(step, greatest(1, length(step) - 2), least(2, length(step) - 1))")
    return counted.withColumn("suffix", suffix).groupBy("suffix").applyInPandas(code, "step binary, log_p double")


def _word_scores(words: DataFrame) -> DataFrame:
    """``token, n, log_p``: every distinct token with its training count and log10 probability under the byte model."""
    parts = max(1, -(-words.count() // BLOCK_WORDS))
    words = words.withColumn("part", F.pmod(F.xxhash64("token"), F.lit(parts)).cast("int"))

    def count_steps(group: pd.DataFrame) -> pd.DataFrame:
        counts: dict[bytes, int] = {}
        for token, n in zip(group["token"], group["n"].tolist()):
            for step in steps(token):
                counts[step] = counts.get(step, 0) + n
        return pd.DataFrame({"part": group["part"].iloc[0], "step": counts.keys(), "n": counts.values()})

    by_part = corpus.stored(words.groupBy("part").applyInPandas(count_steps, "part int, step binary, n bigint"), "steps")
    known = _code_lengths(by_part.groupBy("step").agg(F.sum("n").alias("n")))
    answers = by_part.select("part", "step").join(known, "step")

    def add_up(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        log_p = dict(zip(answers["step"], answers["log_p"].tolist()))
        sums = [sum(map(log_p.__getitem__, steps(token))) for token in group["token"]]
        return pd.DataFrame({"token": group["token"], "n": group["n"], "log_p": sums})

    return words.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(add_up, "token binary, n bigint, log_p double")


def _lines(text: str | None) -> list[tuple[bytes, list[bytes]]]:
    """Key and words of every line that has words."""
    split = (line.split() for line in (text or "").encode("utf-8", "replace").lower().split(b"\n"))
    return [(LINE + xxhash.xxh3_128_digest(b" ".join(words)), words) for words in split if words]


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability of every whole text under models learned from all rows that ``held_out`` (a column) leaves in.

    Tokens are the text's words, A-Z in lower case, and one end. The baseline
    adds one to every token's training count. The byte model codes a token letter by
    letter; its contexts begin with the space before the word, so equal words cost
    the same everywhere and each distinct one is coded once. Its longest context is a whole
    line: a line's probability blends that of its words with how often it stood in other
    training texts, by the share of training lines that repeat. All contexts of the
    training texts are kept, however many there are.

    Returns ``id, held_out, n_tokens, n_known, train_tokens, base_score, score``,
    the scores as log10. Null and empty texts are the end token alone. Texts meet
    their words' scores in blocks of bounded size; rows may repeat.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    texts = docs.select(
        F.pmod(F.xxhash64(F.col(id_col), F.octet_length(text_col)), F.lit(blocks)).cast("int").alias("block"),
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"),
    )

    def count_tokens(group: pd.DataFrame) -> pd.DataFrame:
        learned, other, lines = Counter(), set(), Counter()
        for text, held in zip(group["text"], group["held_out"]):
            for line, words in _lines(text):
                (other if held else learned).update(words)
                lines[line] += not held
        counts = {END: int((~group["held_out"].astype(bool)).sum())} | lines
        counts |= learned
        counts |= dict.fromkeys(other - learned.keys(), 0)
        return pd.DataFrame({"block": group["block"].iloc[0], "token": counts.keys(), "n": counts.values()})

    by_block = corpus.stored(texts.groupBy("block").applyInPandas(count_tokens, "block int, token binary, n bigint"), "tokens")
    counted = by_block.groupBy("token").agg(F.sum("n").alias("n"), F.count("*").alias("blocks"))
    is_line = F.startswith("token", F.lit(LINE))
    sums = F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count_if(F.col("n") > 0).alias("distinct")
    words = corpus.stored(_word_scores(counted.where(~is_line).drop("blocks")), "words")
    total, distinct = words.agg(*sums).first()
    # A line that stands in one block only is counted there again, so its count need not travel.
    all_lines = Observation()
    shared = counted.where(is_line & (F.col("n") > 0)).observe(all_lines, *sums).where("blocks > 1").drop("blocks")
    lines = corpus.stored(shared, "lines")
    total_lines, distinct_lines = all_lines.get["total"], all_lines.get["distinct"]
    repeats = min(max(1 - distinct_lines / max(1, total_lines), 1e-3), 0.999)
    scored = words.unionByName(lines, allowMissingColumns=True)
    answers = by_block.select("block", "token").join(scored, "token")

    def add_up(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        place = {token: i for i, token in enumerate(answers["token"])}
        n, log_p = answers["n"].to_numpy(), answers["log_p"].to_numpy()
        base = np.log10((n + 1) / (total + distinct + 1))
        end, rows = place[END], []
        own_lines, spelled_lines = Counter(), []
        for text, held in zip(group["text"], group["held_out"]):
            n_tokens, n_known, base_score, score = 1, int(n[end] > 0), base[end], log_p[end]
            for line, words in _lines(text):
                at = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
                n_tokens += len(at)
                n_known += int((n[at] > 0).sum())
                base_score += base[at].sum()
                own_lines[line] += not held
                spelled_lines.append((len(rows), line, held, log_p[at].sum() + log10(1 - repeats)))
            rows.append([n_tokens, n_known, total, base_score, score])
        for row, line, held, spelled in spelled_lines:
            # A training text does not count as its own model.
            elsewhere = (n[place[line]] if line in place else own_lines[line]) - (not held)
            whole = log10(repeats * elsewhere / total_lines) if elsewhere > 0 else -np.inf
            rows[row][-1] += np.logaddexp2(spelled / _LOG2, whole / _LOG2) * _LOG2
        scores = pd.DataFrame(rows, columns=["n_tokens", "n_known", "train_tokens", "base_score", "score"])
        return pd.concat([group[["id", "held_out"]].reset_index(drop=True), scores], axis=1)

    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        add_up, f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under the byte model and the word baseline."""
    docs = corpus.read(spark, root, "documents")
    return score_texts(docs, corpus.held_out("doc_id", 7)).withColumnRenamed("id", "doc_id")
