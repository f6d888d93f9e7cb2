"""Find licences in files with a positional index of rare words.

The index holds, for each licence text or notice, its rarest words with their
places; how rare a word is, is measured over all documents. A text is proposed
where such words stand as far apart in a file as in the text, and accepted if
its key phrase stands there too. The rarest word of each key phrase is always in
the index, so no phrase is missed however common its words are. Everything is
built-in SQL functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.license_texts import TEXTS

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # on text with A-Z lower-cased
LOOKED_UP = 24  # words of a text in the index; of a short one, half its words
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that prove a label by themselves.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Short mentions: label, key phrase and notice; a notice contains its key phrase.
NOTICES = [
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("bsd", "bsd license", "released under the bsd license"),
    ("bsd", "clause bsd license", "released under the 3 clause bsd license"),
    ("cc-by", "licensed under cc by 4", "licensed under cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa", "licensed under cc by sa 4 0"),
    ("gpl", "general public license", "this work is licensed under the gnu general public license version 3"),
    ("lgpl", "lesser general public license", "licensed under the gnu lesser general public license version 3"),
    ("mit", "mit license", "released under the mit license"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license version 2 0"),
]

def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _places(spark) -> DataFrame:
    """A row for each word of each text: notice, label, key_words, key_place, place, word."""
    rows = []
    for number, (label, key, notice) in enumerate(NOTICES + TEXTS):
        words, phrase = _words(notice), _words(key)
        at = next(k for k in range(len(words)) if words[k : k + len(phrase)] == phrase)
        values = {"notice": number, "label": label, "key": " ".join(phrase), "key_place": at, "words": " ".join(words)}
        rows.append(F.struct(*[F.lit(value).alias(name) for name, value in values.items()]))
    texts = spark.range(1).select(F.inline(F.array(*rows)))
    return texts.select("notice", "label", F.split("key", " ").alias("key_words"), "key_place", F.posexplode(F.split("words", " ")).alias("place", "word"))


def _index(places: DataFrame, rarity: DataFrame) -> DataFrame:
    """The rarest words of each text, with ``idf``, and always the rarest one of its key phrase."""
    in_key = F.col("place").between(F.col("key_place"), F.col("key_place") + F.size("key_words") - 1)
    rarest = [F.desc("idf"), F.col("place")]
    ranked = places.join(F.broadcast(rarity), "word").select(
        "*",
        in_key.alias("in_key"),
        F.row_number().over(Window.partitionBy("notice").orderBy(*rarest)).alias("rank"),
        F.row_number().over(Window.partitionBy("notice", in_key).orderBy(*rarest)).alias("key_rank"),
        F.count("*").over(Window.partitionBy("notice")).alias("length"),
    )
    looked_up = (F.col("rank") <= F.least(F.lit(LOOKED_UP), F.ceil(F.col("length") / 2))) | (F.col("in_key") & (F.col("key_rank") == 1))
    return ranked.where(looked_up).select("notice", "label", "key_words", "key_place", "place", "word", "idf")


def _stands(words: Column, at: Column, phrase: list[str]) -> Column:
    """Whether a phrase's words stand one after the other from a place on."""
    found = F.lit(True)
    for k, word in enumerate(phrase):
        found = found & (F.get(words, at + k) == word)
    return F.coalesce(found, F.lit(False))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence mentions in whole texts of ``docs`` (doc_id, text), a row for each input row.

    Returns doc_id, n_words; n_base, first_word, last_word and base_labels for
    the places of the proving phrases; labels, which adds those of accepted
    notices; and score, the greatest share of a notice's telling words, weighted
    by rarity, that stand in place. A null text counts as empty.
    """
    places = _places(docs.sparkSession)
    known = [(_words(key), _words(notice)) for _, key, notice in NOTICES + TEXTS]
    vocabulary = sorted({word for _, notice in known for word in notice})
    # Every phrase that counts has one of these words; only files with one are searched.
    phrases = [key for key, _ in known] + [phrase.split() for phrase in PHRASES.values()]
    telling = sorted({max(phrase, key=lambda word: (len(word), word)) for phrase in phrases})

    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    read = docs.select("doc_id", F.monotonically_increasing_id().alias("file"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("all"))
    has_telling = F.arrays_overlap("all", F.array(*map(F.lit, telling)))
    files = read.select(
        "doc_id",
        "file",
        F.size("all").cast("long").alias("n_words"),
        F.when(has_telling, F.col("all")).alias("words"),
        F.array_intersect("all", F.split(F.lit(" ".join(vocabulary)), " ")).alias("known"),
    ).checkpoint()

    # Rarity of the texts' words over all documents; as many rows as the texts have words.
    held = files.select(F.explode("known").alias("word")).groupBy("word").agg(F.count("*").alias("held"))
    every = places.select("word").distinct().join(held, "word", "left").crossJoin(files.agg(F.count("*").alias("all")))
    rarity = every.select("word", F.log((F.col("all") + 1) / (F.coalesce("held", F.lit(0)) + 0.5)).alias("idf"))
    index = _index(places, rarity).checkpoint()
    looked_up = [row["word"] for row in index.select("word").distinct().collect()]

    split = files.where("words is not null").drop("known")
    marks = F.transform("words", lambda w, k: F.when(w.isin(looked_up), F.struct(w.alias("word"), k.alias("at"))))
    seen = split.select("file", F.explode(F.filter(marks, lambda m: m.isNotNull())).alias("mark")).select("file", "mark.*")
    votes = seen.join(F.broadcast(index), "word").groupBy(
        "file", "notice", "label", "key_place", "key_words", (F.col("at") - F.col("place")).alias("start")
    )
    full = index.groupBy("notice").agg(F.sum("idf").alias("weight"))
    proposed = votes.agg(F.sum("idf").alias("idf")).join(F.broadcast(full), "notice")
    key = F.slice("words", F.col("start") + F.col("key_place") + 1, F.size("key_words"))
    accepted = (
        proposed.where("start + key_place >= 0")
        .join(split.select("file", "words"), "file")
        .where(key == F.col("key_words"))
        .groupBy("file")
        .agg(F.collect_set("label").alias("more"), F.max(F.least(F.round(F.col("idf") / F.col("weight"), 9), F.lit(1.0))).alias("score"))
    )

    def base(words: Column) -> Column:
        places = []
        for label, phrase in PHRASES.items():
            first = phrase.split()[0]
            at = F.transform(words, lambda w, k: F.when((w == first) & _stands(words, k, phrase.split()), F.struct(k.alias("at"), F.lit(label).alias("label"))))
            places.append(F.filter(at, lambda p: p.isNotNull()))
        return F.concat(*places)

    found = split.select("file", base(F.col("words")).alias("base")).join(accepted, "file", "left")
    joined = files.select("doc_id", "file", "n_words").join(found, "file", "left")
    nothing = F.array().cast("array<string>")
    base_labels = F.coalesce(F.array_sort(F.array_distinct("base.label")), nothing)
    labels = F.array_sort(F.array_union(base_labels, F.coalesce("more", nothing)))
    return joined.select(
        "doc_id",
        "n_words",
        F.when(F.col("base").isNull(), 0).otherwise(F.size("base")).cast("long").alias("n_base"),
        F.array_min("base.at").cast("long").alias("first_word"),
        F.array_max("base.at").cast("long").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.size(labels) > 0, F.coalesce("score", F.lit(1.0))).otherwise(0.0).alias("score"),
    )


def license_mentions_query(spark, tables_dir: str) -> DataFrame:
    """Licences that every document mentions."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
