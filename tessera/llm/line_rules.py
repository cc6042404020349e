"""Quality rules: basic word checks, and lines that too many documents of a host share.

A line that many documents of one host (here: source) carry is a menu, banner or footer rather
than prose.  Lines are hashed in normal form, the distinct documents per (host, line) are counted,
lines above the limit are removed, and a document that loses most of its words this way is
rejected.  Copies of a document count once, so a text is not thrown out for having been copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import WHITE_SPACE, documents_with, packed_row, stored, text_of, with_matches
from tessera.sources.readers import read_source

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = "#*$%&|<>"


def line_key(line: Column) -> Column:
    """A line's normal form: no white space at the ends, ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def words_of(text: Column) -> Column:
    """The text's words: runs of anything but ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def sorted_windows(words: Column) -> Column:
    """The hashes ``h`` of all three-word windows with their positions ``i``, equal ones side by side.

    ``words`` must be a plain column.  NULL if there is no window.
    """
    windows = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")
        ),
    ))
    return F.when(F.size(words) >= 3, windows)


def word_statistics(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` to ``doc_id`` and ``text``.

    Characters are code points.  ``n_dup_lines`` counts lines with a word that equal an earlier
    line; ``n_repeat_words`` the words in three-word windows found at least twice in the text.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    # A generator of one row keeps the optimizer from computing the arrays again for every use.
    split = docs.select("*", F.inline(F.array(F.struct(words_of(text).alias("words"), lines.alias("lines")))))
    sorted_ = split.select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.inline(F.array(F.struct(sorted_windows(F.col("words")).alias("windows")))),
    )
    windows = F.col("windows")
    found = F.filter(windows, lambda w, k: (
        (w["h"] == F.get(windows, k - 1)["h"]) | (w["h"] == F.get(windows, k + 1)["h"])
    ))
    covered = F.array_distinct(F.flatten(F.transform(found, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    repeated = F.when(windows.isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_repeat_words")
    # Behind a generator again: filters on the count would otherwise compute it once more.
    return sorted_.select(*[c for c in sorted_.columns if c != "windows"], F.inline(F.array(F.struct(repeated))))


def shared_lines(
    docs: DataFrame, host: str, min_documents: int = 20, max_share: float = 0.02
) -> DataFrame:
    """Find the lines that too many documents of a host carry, and where they stand.

    A line is shared if more than ``min_documents`` distinct texts of the host carry it and they
    are more than ``max_share`` of the host's distinct texts.  Returns a row per affected text:
    ``doc_id``, ``same`` (the text's hash), ``shared`` (the hashes of its shared lines) and
    ``shared_chars`` (their length together).  Blank lines are never shared.
    """
    keyed = stored(docs.select(
        "doc_id", F.xxhash64(host).alias("host_key"), "same", F.posexplode(F.split("text", "\n")).alias("position", "line"),
    ).select(
        "doc_id", "host_key", "same", "position", F.xxhash64(line_key(F.col("line"))).alias("line"),
        (F.length("line") + 1).alias("chars"),
    ), "line-keys")
    # Every text has at least one line, so the stored rows also count the host's texts.
    texts = keyed.groupBy("host_key").agg(F.count_distinct("same").alias("texts"))
    frequent = (
        keyed.where(F.col("line") != F.xxhash64(F.lit(""))).groupBy("host_key", "line")
        .agg(F.count_distinct("same").alias("n"))
        .where(F.col("n") > min_documents)
        .join(texts, "host_key")
        .where(F.col("n") > max_share * F.col("texts"))
        .select("host_key", "line")
    )
    return (
        keyed.join(frequent, ["host_key", "line"]).dropDuplicates(["doc_id", "same", "host_key", "position"])
        .groupBy("doc_id", "same", "host_key").agg(F.collect_set("line").alias("shared"), F.sum("chars").alias("shared_chars"))
    )


def apply_rules(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeated: float = 0.5,
    min_documents: int = 20,
    max_share: float = 0.02,
    max_removed: float = 0.5,
) -> DataFrame:
    """Judge every document by its words and by the lines that its host's documents share.

    Returns ``doc_id``, ``host``, ``text``, ``row`` (the other input columns), the word statistics, ``clean_text`` (the text without
    shared lines), ``base_failed`` (under ``min_words`` words, or more than ``max_repeated`` of
    them in repeated windows) and ``kept``.  A document is also rejected if shared lines held more
    than ``max_removed`` of its characters.  A NULL text counts as empty and fails; a NULL host is
    a host of its own.  Rows that repeat a ``doc_id`` are judged one by one.
    """
    own = docs.select("doc_id", F.col(host).alias("host"), text_of().alias("text"), packed_row(docs).alias("row"))
    own = own.withColumn("same", F.xxhash64("text")).withColumn("host_key", F.xxhash64("host"))
    found = shared_lines(own, "host", min_documents, max_share)
    judged = word_statistics(own.withColumn("chars", F.length("text")))
    marked = with_matches(judged, found, ["doc_id", "same", "host_key"], "left")
    clean = F.array_join(
        F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("shared", F.xxhash64(line_key(x)))), "\n"
    )
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        marked.withColumn("clean_text", F.when(F.col("shared").isNull(), F.col("text")).otherwise(clean))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (
            F.coalesce("shared_chars", F.lit(0)) <= max_removed * F.col("chars")
        ))
        .drop("shared", "shared_chars", "same", "host_key", "chars")
    )


def pass_rules(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, without the lines that their host's documents share."""
    judged = apply_rules(docs)
    return documents_with(judged.where("kept"), "clean_text", docs.columns)


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word statistics and the verdict of the quality rules for every document."""
    return apply_rules(read_source(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
