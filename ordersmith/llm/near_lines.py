"""Remove lines that repeat an earlier line, exactly or nearly: an exact set-similarity join.

A line is the set of its words. Two lines match if their Jaccard similarity
reaches a threshold. Words are ordered by rarity over the whole corpus; lines
that match share one of their first few words (prefix filter), at positions
and with lengths that allow enough common words (positional and length
filters). What passes is verified on the whole sets. A line is removed if it
matches any line that stands earlier, by document id and then by place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.rows import row_key
from ordersmith.llm.setjoin import candidates, further_pairs, least_matching, postings, prefix, profile, sorted_lists, token_sets, verify
from ordersmith.llm.words import distinct, word_hashes
from ordersmith.session import stored


CENTRES = 1024  # lines of a list that others are paired with at once


def line_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each line that has any, with the text's row and the line's place in it."""
    words, first, line = word_hashes(texts, breaks=10)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    start = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (line[1:] != line[:-1])])[: len(words)])
    tokens, ranges = distinct(words, np.append(start, len(words)))
    return tokens, ranges, row[start], line[start].astype(np.int32)


def _ordered(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of nodes (a, b) as (a, b, later, first): the one whose first line stands later, and the other's first line."""
    x, y = (classes.select(F.col("node").alias(c), F.col("first").alias(f"first_{c}")) for c in ("a", "b"))
    both = pairs.join(x, "a").join(y, "b")
    return both.select("a", "b", F.when(F.expr("first_a > first_b"), F.col("a")).otherwise(F.col("b")).alias("later"), F.least("first_a", "first_b").alias("first"))


def _matched(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The later nodes of ordered pairs that hold.

    One earlier match is enough, so each node is first compared with its
    earliest candidate, and with all others only if that one fails.
    """
    tried = pairs.groupBy("later").agg(F.min_by(F.struct("a", "b"), "first").alias("pair")).select("later", "pair.*")
    found = stored(verify(sets, tried, percent).select("later"))
    rest = stored(pairs.join(found, "later", "left_anti").join(tried, ["a", "b"], "left_anti"))
    if rest.isEmpty():
        return found
    return stored(found.union(verify(sets, rest, percent).select("later").distinct()))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) that have words, and which of them match an earlier one.

    Returns doc_id, place (from 0) and repeated. Lines without words never
    match. Rows that repeat an id are one document, so they keep the same
    lines; rows without an id stand before all others.
    """
    units, rarity = profile(docs, line_words)
    classes = stored(units.groupBy("node").agg(F.min(F.struct("doc_id", "place")).alias("first")))

    def keys(tokens: np.ndarray, first: np.ndarray):
        return prefix(tokens, first, rarity, percent)

    # Smaller sets can only match equal ones, which are one node already.
    found = stored(candidates(sorted_lists(postings(docs, line_words, keys, least_matching(percent))), percent, CENTRES))
    pairs = found.where("token is null").select("a", "b").distinct()
    ordered = stored(_ordered(pairs, classes))
    with token_sets(docs, line_words, pairs) as sets:
        later = _matched(sets, ordered, percent)

    # In crowded lists, the lines still without an earlier match are paired with all earlier ones.
    entries = found.where("token is not null").select("token", F.col("a").alias("node"), "size", "pos", "parity", "more")
    if not entries.isEmpty():
        entries = entries.join(classes, "node")
        more = further_pairs(entries.join(later, F.col("node") == F.col("later"), "left_anti"), entries, percent, "first_x > first_y")
        more = stored(_ordered(more.join(ordered, ["a", "b"], "left_anti"), classes))
        if not more.isEmpty():
            with token_sets(docs, line_words, more.select("a", "b")) as sets:
                later = later.union(_matched(sets, more, percent)).distinct()

    marked = classes.join(later, F.col("node") == F.col("later"), "left")
    again = F.col("later").isNotNull() | (F.struct("doc_id", "place") > F.col("first"))
    return units.join(marked, "node").select("doc_id", "place", again.alias("repeated"))


def _counted(lines: DataFrame) -> DataFrame:
    """Per id: n_lines, n_repeated and repeated_lines; rows without a place count for nothing."""
    places = lines.repartition("doc_id").groupBy("doc_id", "place").agg(F.max("repeated").alias("repeated"))
    return places.groupBy("doc_id").agg(
        F.count("place").alias("n_lines"),
        F.sort_array(F.collect_list(F.when(F.col("repeated"), F.col("place")))).alias("repeated_lines"),
    ).select("doc_id", "n_lines", F.size("repeated_lines").cast("long").alias("n_repeated"), "repeated_lines")


def line_report(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per id: n_lines with words, n_repeated, and the places of its repeated lines; zeros if it has no words."""
    every = docs.select("doc_id", F.lit(None).cast("int").alias("place"), F.lit(False).alias("repeated"))
    return _counted(repeated_lines(docs, percent).union(every))


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the lines that match an earlier one; ``n_chars`` follows the text.

    A document all of whose lines are removed goes too; one that had no words stays as it is.
    Each row is a document of its own, also without an id or with a repeated one; only rows equal in every column are one.
    """
    keyed = docs.withColumn("__row", row_key(docs))
    report = _counted(repeated_lines(keyed.select(F.col("__row").alias("doc_id"), "text"), percent)).where("n_repeated > 0")
    places = report.select(F.col("doc_id").alias("__id"), F.col("repeated_lines").alias("__places"), (F.col("n_lines") > F.col("n_repeated")).alias("__left"))
    joined = keyed.join(places, F.col("__row") == F.col("__id"), "left").where("__left is null or __left")
    kept = F.filter(F.split("text", "\n", -1), lambda line, place: ~F.array_contains("__places", place))
    text = F.when(F.col("__places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    changed = {"text": text, "n_chars": F.when(F.col("__places").isNull(), F.col("n_chars")).otherwise(F.length(text))} if "n_chars" in docs.columns else {"text": text}
    return joined.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def repeated_lines_query(spark, tables_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus."""
    return line_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
