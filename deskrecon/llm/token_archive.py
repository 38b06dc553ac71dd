"""Token archives: a corpus as token ids, compressed by Re-Pair grammars and readable at any place.

An archive is a Parquet table with one row per shard. A shard holds whole documents:

* ``part, shard``: the shard's place in the archive's order, ``ids``: its documents;
* ``symbols``: all documents as little-endian unsigned numbers of ``symbol_bytes`` bytes. Numbers
  below ``first_rule`` are token ids, the others name rules: number ``first_rule + i`` stands for the
  pair ``rules[2 i], rules[2 i + 1]`` (unsigned, 4 bytes each), whose numbers are smaller than its own;
* ``rule_tokens``: how many tokens every rule expands to, so a reader can skip symbols unexpanded;
* ``symbol_ends, token_ends``: where every document ends in the symbols and in the tokens. No rule
  crosses a document's end.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskrecon.llm import corpus
from deskrecon.session import run_folder

# Tokens of one shard; a longer document is a shard of its own.
SHARD_TOKENS = 1 << 18
# Words whose tokens a task remembers.
KNOWN_WORDS = 1_000_000
# White space beyond the plain space and line feed, or what some library takes for it.
_RARE_SPACES = "\t\x00\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u180e" + "".join(map(chr, range(0x2000, 0x200C))) + (
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
# Runs of white space that a byte-level tokenizer doesn't split at every character.
_LONG_SPACES = ("   ", "\n\n\n", " \n", "\n ")
_LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+"
# Letters, then ASCII marks without the apostrophe, which can belong to letters after it.
_WORD = re.compile(f"(\x00?{_LETTERS})([!-&(-/:-@\\[-`{{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves, others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder(dict):
    """Token ids of texts, as little-endian 32-bit numbers.

    Byte-level tokenizers split a text at its white space first, so equal words have equal ids
    wherever they stand. Every distinct word is encoded once and remembered: the dictionary
    holds the ids of each word with the space before it, or without if the word starts with a zero
    character. Texts with unusual white space or the tokenizer's own marks are encoded in one go.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._letters = _byte_letters()
        self._whole = [*_RARE_SPACES, *_LONG_SPACES, *(str(t.content) for t in self._tokenizer.get_added_tokens_decoder().values())]
        self.vocabulary = self._tokenizer.get_vocab_size()
        self["\n"] = self._ids("\n")

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        text = word[1:] if word.startswith("\x00") else " " + word
        # Most words are plain letters; the general pattern takes longer.
        plain = word.isascii() and word.isalpha()
        parts = None if plain else _WORD.fullmatch(word)
        if parts and parts[2]:
            found = self[parts[1]] + self["\x00" + parts[2]]
        elif plain or parts:
            # Letters are one piece for the tokenizer, so its model can take them directly.
            piece = self._letters[32] + word if plain else text.encode().decode("latin-1").translate(self._letters)
            ids = [t.id for t in self._tokenizer.model.tokenize(piece)]
            found = struct.pack(f"<{len(ids)}I", *ids)
        else:
            found = self._ids(text)
        self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if text.endswith(("  ", "\n\n")) or any(map(text.__contains__, self._whole)):
            return self._ids(text)
        if len(self) > KNOWN_WORDS:
            self.clear()
            self["\n"] = self._ids("\n")
        return b"".join(map(self.__getitem__, ("\x00" + text.replace("\n", " \n \x00")).split(" ")))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


def compress(tokens: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: replace the most frequent pair by a rule until no pair occurs twice: ``symbols, symbol_ends, rules, rule_tokens``.

    A pair can be replaced before its turn if no more frequent pair overlaps it anywhere: nothing
    that comes first changes its places, and pairs with a new symbol are never more frequent than those
    they come from. So every round replaces all such pairs at once, with the same result as one by one.
    """
    n, once = len(tokens), 1 << 32
    # One symbol more than there are, so that the first and the last have neighbours. Replaced symbols are -1.
    symbols = np.append(tokens, 0).astype(np.int64)
    before, after = np.arange(-1, n), np.arange(1, n + 2)
    # The number of each symbol's pair with the next one; 0 for pairs that occur once, as they will never occur twice.
    pair, rank = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    # By pair number: its two symbols, and its turn. That is how often it occurs, then 31 bits that mix equally frequent
    # pairs, else a long ascending text would need a round for each, then whether its symbols are equal.
    both, turn, n_pairs = np.zeros(3 * n // 2 + 1, np.int64), np.zeros(3 * n // 2 + 1, np.int64), 1
    waits = np.zeros(len(turn), bool)
    rules, sizes, n_symbols = [np.empty(0, np.int64)], np.ones(first_rule + n // 2, np.int64), first_rule
    inner = np.ones(n, bool)
    inner[ends[ends > 0] - 1] = False
    new, at, least = np.flatnonzero(inner), np.empty(0, np.int64), n + 2
    while True:
        number, found = pd.factorize((symbols[new] << 32) | symbols[after[new]])
        uses = np.bincount(number)
        repeated = uses > 1
        pair[new] = np.where(repeated, n_pairs - 1 + np.cumsum(repeated), 0)[number]
        found, uses = found[repeated], uses[repeated]
        nr = np.arange(n_pairs, n_pairs + len(found))
        both[nr] = found
        turn[nr] = (uses << 32) | ((nr * 0x9E3779B1 & 0x7FFFFFFF) << 1) | (found >> 32 == found & 0xFFFFFFFF)
        n_pairs += len(found)
        # Only places of pairs that occur at least so often are looked at, until none of them is left.
        at = at[turn[pair[at]] >= least * once]
        while not len(at) and least > 2:
            least = max(2, min(least, int(turn[:n_pairs].max() >> 32)) // 2)
            at = np.flatnonzero(turn[pair] >= least * once)
        if not len(at):
            break
        numbers = pair[at]
        here = turn[numbers]
        twins = np.flatnonzero(here & 1)
        if len(twins):
            # Three equal symbols hold their pair once, so every second place of such a stretch doesn't count.
            nr = np.arange(len(twins))
            starts = before[at[twins]] != np.append(-2, at[twins[:-1]])
            second = twins[(nr - np.maximum.accumulate(np.where(starts, nr, 0))) % 2 == 1]
            np.subtract.at(turn, numbers[second], once)
            here = turn[numbers]
            np.add.at(turn, numbers[second], once)
            here[second] = 0
            here[here < least * once] = 0
        rank[at] = here
        free = (here > rank[before[at]]) & (here >= rank[after[at]])
        rank[at] = 0
        blocked = numbers[~free & (here > 0)]
        waits[blocked] = True
        taken, numbers = at[free], numbers[free]
        ready = ~waits[numbers]
        waits[blocked] = False
        taken, numbers = taken[ready], numbers[ready]
        if not len(taken):
            new = at = at[:0]
            continue
        number, chosen = pd.factorize(numbers)
        made = both[chosen]
        rules.append(made)
        sizes[n_symbols:n_symbols + len(made)] = sizes[made >> 32] + sizes[made & 0xFFFFFFFF]
        gone, left = after[taken], before[taken]
        symbols[taken], symbols[gone] = n_symbols + number, -1
        n_symbols += len(made)
        after[taken] = after[gone]
        before[after[gone]] = taken
        # The pairs on both sides of a replaced one are new, unless they can't occur again.
        left = left[(symbols[left] >= 0) & (turn[pair[left]] >= 2 * once)]
        follows = turn[pair[gone]] >= 2 * once
        np.subtract.at(turn, np.concatenate((pair[left], pair[gone[follows]])), once)
        turn[chosen] = 0
        pair[taken] = pair[gone] = 0
        new = np.concatenate((left, taken[follows]))
    kept, made = symbols[:n] >= 0, np.concatenate(rules)
    symbol_ends = np.append(0, np.cumsum(kept))[ends]
    return symbols[:n][kept], symbol_ends, np.stack((made >> 32, made & 0xFFFFFFFF), 1), sizes[first_rule:n_symbols]


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The tokens that ``symbols`` stand for."""
    sizes, known = np.ones(first_rule + len(rules), np.int64), False
    while not known:
        longer = sizes[rules].sum(axis=1)
        known = np.array_equal(sizes[first_rule:], longer)
        sizes[first_rule:] = longer
    # Both halves of a rule have their place in the tokens, so every use of a rule is looked at once.
    place = np.cumsum(sizes[symbols])
    tokens = np.empty(place[-1] if len(place) else 0, "<u4")
    place -= sizes[symbols]
    while len(symbols):
        plain = symbols < first_rule
        tokens[place[plain]] = symbols[plain]
        place, halves = place[~plain], rules[symbols[~plain] - first_rule]
        symbols, place = halves.T.ravel(), np.concatenate((place, place + sizes[halves[:, 0]]))
    return tokens


def token_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of a shard, counted from 0. Only symbols that reach into the range are expanded."""
    symbols, rules = _numbers(shard)
    first_rule = shard["first_rule"]
    sizes = np.concatenate((np.ones(first_rule, np.int64), np.frombuffer(shard["rule_tokens"], "<u4").astype(np.int64)))
    ends = np.cumsum(sizes[symbols])
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
    skipped = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], rules, first_rule)[start - skipped:max(stop, start) - skipped]


def _numbers(shard: dict) -> tuple[np.ndarray, np.ndarray]:
    rules = np.frombuffer(shard["rules"], "<u4").astype(np.int64).reshape(-1, 2)
    return np.frombuffer(shard["symbols"], f"<u{shard['symbol_bytes']}").astype(np.int64), rules


def _shard_type(id_type: str) -> str:
    return (
        f"part int, shard int, ids array<{id_type}>, n_tokens bigint, first_rule int, symbol_bytes int, symbols binary, "
        "rules binary, rule_tokens binary, symbol_ends array<bigint>, token_ends array<bigint>"
    )


def write_archive(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write the token ids of every whole text, each followed by ``end_id``, as an archive in ascending order of id.

    Null texts are empty. Null ids come first; rows of one id stand in the order of their text's hash.
    Other columns are ignored. The tokenizer is a file of the ``tokenizers`` library with a byte-level
    vocabulary, at the same path on every node.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = [c.split(" ")[0] for c in _shard_type(id_type).split(", ")]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        first_rule = max(encoder.vocabulary, end_id + 1)
        end = np.array([end_id], "<u4").tobytes()

        def packed(ids: list[pa.Array], texts: list[bytes]) -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(texts), "<u4")
            ends = np.cumsum([len(t) // 4 for t in texts])
            symbols, symbol_ends, rules, sizes = compress(tokens, ends, first_rule)
            size = 2 if first_rule + len(rules) <= 1 << 16 else 4
            listed = pa.concat_arrays(ids)
            row = [
                pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed), pa.array([len(tokens)]),
                pa.array([first_rule], pa.int32()), pa.array([size], pa.int32()), pa.array([symbols.astype(f"<u{size}").tobytes()]),
                pa.array([rules.astype("<u4").tobytes()]), pa.array([sizes.astype("<u4").tobytes()]),
                pa.array([symbol_ends], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
            ]
            return pa.RecordBatch.from_arrays(row, columns)

        ids: list[pa.Array] = []
        texts: list[bytes] = []
        held = 0
        for batch in batches:
            start = 0
            for i, text in enumerate(batch.column(1).to_pylist()):
                texts.append(encoder.encode(text) + end)
                held += len(texts[-1]) // 4
                if held >= shard_tokens:
                    yield packed(ids + [batch.column(0).slice(start, i + 1 - start)], texts)
                    number, ids, texts, held, start = number + 1, [], [], 0, i + 1
            ids.append(batch.column(0).slice(start))
        if texts:
            yield packed(ids, texts)

    # Rows that are equal in id and text may be many; their place in the table deals them out as well.
    order = ["id", "text_key", "row_place"]
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"),
        F.monotonically_increasing_id().alias("row_place"),
    )
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
    ordered.mapInArrow(shards, _shard_type(id_type)).write.option("compression", "zstd").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, tokens`` of every document of an archive.

    ``start`` counts the tokens of all documents before it. ``tokens`` are its ids as little-endian
    unsigned 32-bit numbers, its end id included.
    """
    shards = spark.read.parquet(path)
    id_type = shards.schema["ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                names = ("first_rule", "symbol_bytes", "symbols", "rules", "before")
                shard = {c: batch.column(batch.schema.get_field_index(c))[i].as_py() for c in names}
                tokens = expand(*_numbers(shard), shard["first_rule"]).tobytes()
                ends = np.append(0, batch.column(batch.schema.get_field_index("token_ends"))[i].values.to_numpy())
                ids = batch.column(batch.schema.get_field_index("ids"))[i].values
                for at in range(0, len(ids), corpus.BATCH_ROWS):
                    e = ends[at:at + corpus.BATCH_ROWS + 1]
                    bodies = [tokens[4 * a:4 * b] for a, b in zip(e[:-1].tolist(), e[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(at, len(bodies)), pa.array(e[:-1] + shard["before"]), pa.array(bodies, pa.binary())],
                        ["id", "start", "tokens"],
                    )

    # One row per writing task is enough to know where each part starts; shards are counted within their part.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    in_part = Window.partitionBy("part").orderBy("shard")
    sized = shards.select("part", "shard", (F.sum("n_tokens").over(in_part) - F.col("n_tokens")).alias("in_part")).join(starts, "part")
    before = sized.select("part", "shard", (F.col("in_part") + F.col("part_start")).alias("before"))
    body = shards.drop("n_tokens", "rule_tokens", "symbol_ends").join(before, ["part", "shard"])
    return body.drop("part", "shard").mapInArrow(documents, f"id {id_type}, start bigint, tokens binary")


def archived_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Archive all documents, read the archive back and return every document's place, length and checksum.

    The tokenizer defaults to the byte-level vocabulary of 50,257 ids in the folder that TOKENIZER_DIR names.
    """
    path = run_folder(spark, "token_archive")
    write_archive(corpus.read(spark, root, "documents"), path, tokenizer_file or corpus.tokenizer("byte_bpe_50k.json"))
    return read_archive(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )
