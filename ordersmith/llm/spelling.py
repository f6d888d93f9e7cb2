"""Group spelling variants of words over a whole corpus.

Two words are near if one edit, a character inserted, deleted or replaced,
turns one into the other. Near words are found by asymmetric q-chunks: the
shorter word contributes two disjoint chunks, its halves, and the longer one
all its positional grams of that length. One edit leaves one of the halves
whole and moves it by at most one place, so near words share a chunk and a gram
at the same place or the next. What shares one is verified.

Words are counted per task before they are shuffled, and only the vocabulary is
joined, never the text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_WORDS = 200_000  # distinct words that a task counts before it sends them on
SLIP_EVERY = 199  # of the checksums of documents and words, one in so many makes a slip

_RUN = re.compile("[A-Za-zÀ-ÿ]+")


def word_counts(docs: DataFrame, slip_every: int = SLIP_EVERY) -> DataFrame:
    """(word, n): the words of ``docs`` (doc_id, text) with their occurrences.

    Words are runs of Latin letters with A-Z lower-cased. To have known slips to
    find again, one word in about ``slip_every`` loses a character: where the
    CRC-32 of ``<doc_id>:<word>`` can be divided by it, the one at the checksum
    modulo the length. 0 leaves all words as they are. A null text has no words;
    a null id counts as an empty one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = (text.as_buffer().to_pybytes() if text.is_valid else b"").lower().decode()  # bytes lower A-Z alone
                found = Counter(_RUN.findall(text))
                if slip_every:
                    start = zlib.crc32(f"{doc_id or ''}:".encode())
                    for word in list(found):
                        check = zlib.crc32(word.encode(), start)
                        if check % slip_every == 0:
                            at = check % len(word)
                            counts[word[:at] + word[at + 1 :]] += found.pop(word)
                counts.update(found)
                if len(counts) >= HELD_WORDS:
                    yield _sent(counts)
                    counts.clear()
        yield _sent(counts)

    keyed = docs.select(F.col("doc_id").cast("string"), "text")
    return keyed.mapInArrow(read, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _sent(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def _grams(word: str, width: Column) -> Column:
    """Every part of ``width`` characters with its place, from 0."""
    places = F.sequence(F.lit(0), F.length(word) - width)
    return F.transform(places, lambda at: F.struct(F.substring(F.col(word), at + 1, width).alias("part"), at.alias("place")))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct ``words`` (word) that one edit turns into each other, in both orders.

    Words of one character have no halves and are near nothing.
    """
    half = F.floor(F.length("word") / 2).cast("int")
    size = F.length("word")
    chunks = F.array(
        F.struct(F.substring(F.col("word"), F.lit(1), half).alias("part"), F.lit(0).alias("place")),
        F.struct(F.substring(F.col("word"), size - half + 1, half).alias("part"), (size - half).alias("place")),
    )
    some = words.where(size > 1)
    short = some.select(F.col("word").alias("short"), F.explode(chunks).alias("at"))
    short = short.select("short", "at.part", F.explode(F.array("at.place", F.expr("at.place + 1"))).alias("place"))
    # Its partner is as long as the chunked word or one longer, so its grams have one of two widths.
    widths = F.array_distinct(F.array(half, F.floor((size - 1) / 2).cast("int")))
    grams = F.flatten(F.transform(F.filter(widths, lambda w: w > 0), lambda w: _grams("word", w)))
    long = some.select(F.col("word").alias("long"), F.explode(grams).alias("at")).select("long", "at.*")
    longer = F.length("long") - F.length("short")
    fits = (longer == 1) | ((longer == 0) & (F.col("short") < F.col("long")))
    same = (F.col("s.part") == F.col("l.part")) & (F.col("s.place") == F.col("l.place"))
    met = short.alias("s").join(long.alias("l"), same & fits & (F.levenshtein("short", "long", 1) == 1))
    return met.select("short", "long").distinct().select(F.expr("stack(2, short, long, long, short) as (a, b)"))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) for each word of ``forms`` (word, form): where its forms lead in the end.

    Each round doubles the number of steps taken. Forms must not lead in circles.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if step.where("moved").isEmpty():
            return step.select("word", "root")
        reached = step.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The usual form of each word of ``words`` (word, n).

    A word's form is the most frequent of its near words (ties: the first in
    code-point order) if that one occurs at least ``times`` (2 or more) as often
    as the word. Returns a row for each word: word, form, root (the last word
    that forms lead to, itself if it has none), n, n_near (its near words) and
    form_n.
    """
    counted = words.select(F.col("word").alias("b"), F.col("n").alias("other_n"))
    near = near_words(words).join(counted, "b").groupBy(F.col("a").alias("word"))
    best = near.agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "b")).alias("best"))
    usual = -F.col("best.rank") >= F.lit(times) * F.col("n")
    known = words.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("best.b")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n"),
    ).checkpoint()
    roots = follow(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def frequent_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) of the words of ``docs`` with so many characters and occurrences at least."""
    return word_counts(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)).checkpoint()


def spelling_variants_query(spark, tables_dir: str) -> DataFrame:
    """Usual form, root and near words of every frequent word of the documents."""
    return spelling_variants(frequent_words(spark.read.parquet(f"{tables_dir}/documents.parquet")))
