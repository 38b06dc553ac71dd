"""Removal of passages that repeat across or within documents, by winnowing over line hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskrecon.llm import corpus

# White space that may stand around a line, such as the carriage return of some line ends.
AROUND_LINES = " \t\x0b\x0c\r"


def repeated_runs(docs: DataFrame, passage_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of lines that already stood, word for word, at an earlier place.

    Every line opens a window, the shortest run of lines from it that has
    ``passage_words`` words or more, and closes one, the shortest such run up to
    it. The smallest line hash of a window is its fingerprint, so equal passages
    are sure to share one. Windows of one fingerprint and equal content meet at
    their first place (by id, then line); all later ones count as repeated. Every
    line of a repeated passage lies in a window that it opens or in the one that
    the passage's last line closes, so the repeated windows together are the
    maximal runs. No places are compared pair by pair: the work is linear in the
    lines, however often one passage occurs. Where a passage overlaps its own
    first place, as in a line that stands many times in a row, only what lies
    beyond that place counts as repeated.

    Returns ``id, text_key, runs`` with ``runs`` an array of line ranges
    ``(first, last)``, counted from 0, for documents that have any. Blank
    lines and white space around a line do not matter. Null or short texts
    have no runs. Rows equal in id and text count as one document.
    """
    lines = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .where(F.col("text").isNotNull())
        .select(
            "id",
            F.xxhash64("text").alias("text_key"),
            F.transform(
                F.split("text", "\n"),
                lambda x: F.struct(F.xxhash64(F.btrim(x, F.lit(AROUND_LINES))).alias("hash"), F.regexp_count(x, F.lit(corpus.WORD)).alias("words")),
            ).alias("lines"),
        )
        .dropDuplicates(["id", "text_key"])
        .select("id", "text_key", F.posexplode("lines").alias("line", "at"))
        .select("id", "text_key", "line", "at.*")
        .where("words > 0")
    )
    document = Window.partitionBy("id", "text_key")
    ahead = document.orderBy("offset").rangeBetween(0, passage_words - 1)
    back = document.orderBy("end").rangeBetween(1 - passage_words, 0)

    def window(reach):
        return F.struct(
            F.min("line").over(reach).alias("line"),
            F.max("line").over(reach).alias("last"),
            F.sum("words").over(reach).alias("n_words"),
            F.min("hash").over(reach).alias("fingerprint"),
            F.xxhash64(F.collect_list("hash").over(reach)).alias("content"),
        )

    # A closed window that is too short without its last line is also an opened one.
    closed = F.col("closed.n_words") - F.col("words") >= passage_words
    windows = (
        lines.withColumn("end", F.sum("words").over(document.orderBy("line")))
        .withColumn("offset", F.col("end") - F.col("words"))
        .select("id", "text_key", "words", window(ahead).alias("opened"), window(back).alias("closed"))
        .select("id", "text_key", F.inline(F.when(closed, F.array("opened", "closed")).otherwise(F.array("opened"))))
        .where(F.col("n_words") >= passage_words)
    )
    place = F.struct("id", "text_key", "line", "last")
    first = (
        windows.groupBy("fingerprint", "content").agg(F.min(place).alias("place"), F.count("*").alias("n"))
        .where("n > 1")
    )
    # Only passages that occur twice or more go on. The fingerprint alone may be
    # frequent, so first places are told apart by place, which is never hot.
    seen = windows.join(first.select("fingerprint", "content", "place"), ["fingerprint", "content"])
    same_text = F.col("id").eqNullSafe(F.col("place.id")) & (F.col("text_key") == F.col("place.text_key"))
    beyond = F.when(same_text, F.greatest("line", F.col("place.last") + 1)).otherwise(F.col("line"))
    later = seen.where(place != F.col("place")).select("id", "text_key", beyond.alias("line"), "last")
    by_line = document.orderBy("line")
    reached = F.max("last").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.withColumn("opens", F.when(F.col("line") <= reached, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(by_line))
        .groupBy("id", "text_key", "run")
        .agg(F.min("line").alias("first"), F.max("last").alias("last"))
        .groupBy("id", "text_key")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )


def drop_repeated_runs(
    docs: DataFrame, passage_words: int = 50, id_col: str = "doc_id", text_col: str = "text", removed_col: str | None = None
) -> DataFrame:
    """``docs`` with every repeated passage cut from its text but for its first place.

    All rows and columns stay; a text that repeats as a whole becomes empty and
    a null text stays null. ``removed_col`` names an extra column with the number
    of lines cut. Other columns may have any name.
    """
    runs = repeated_runs(docs, passage_words, id_col, text_col)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(F.col(text_col)).alias("key")
    )
    joined = rows.join(runs, F.col(f"row.{id_col}").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key")), "left")
    lines = F.split(F.col(f"row.{text_col}"), "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists("runs", lambda run: i.between(run["first"], run["last"])))
    text = F.when(F.col("runs").isNull(), F.col(f"row.{text_col}")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns]
    if removed_col:
        cut = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, run: n + run["last"] - run["first"] + 1)
        columns.append(F.coalesce(cut, F.lit(0).cast("bigint")).alias(removed_col))
    return joined.select(*columns)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text freed of repeated passages, and the number of lines cut."""
    docs = corpus.read(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_runs(docs, removed_col="removed_lines")
