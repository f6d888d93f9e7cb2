"""Near words against comparing every two words. All words are made up for these tests."""

import random
import zlib

from ordersmith.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :]


def test_near_words_equal_all_comparisons(spark):
    draw = random.Random(5)
    words = sorted({"".join(draw.choice("abé") for _ in range(draw.randint(1, 9))) for _ in range(700)})
    got = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if min(len(a), len(b)) > 1 and one_edit(a, b)}


def test_forms_lead_to_the_most_frequent_word(spark):
    rows = [("colour", 500), ("colours", 90), ("color", 500), ("colourx", 18), ("colourxy", 3), ("colur", 40), ("other", 9)]
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got["colours"] == ("colour", "colour", 90, 2, 500)
    assert got["colourxy"] == ("colourx", "colour", 3, 1, 18)
    assert got["colur"] == ("color", "color", 40, 2, 500)  # a tie: the first word wins
    assert got["colour"] == (None, "colour", 500, 4, None) and got["other"] == (None, "other", 9, 0, None)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts(spark):
    texts = ["Straße STRASSE straße", None, "", "naïve—Naïve x9y ÀÉ àé", "long " * 300_000, "long"]
    schema = "doc_id long, text string, word string, n long"
    docs = spark.createDataFrame([(None if k == 5 else k, t, "w", 1) for k, t in enumerate(texts)], schema)
    counts = {"straße": 2, "strasse": 1, "naïve": 2, "x": 1, "y": 1, "ÀÉ": 1, "àé": 1, "long": 300_001}
    assert {r["word"]: r["n"] for r in word_counts(docs, 0).collect()} == counts
    slips = {r["word"]: r["n"] for r in word_counts(docs.where("doc_id = 4"), 1).collect()}
    at = zlib.crc32(b"4:long") % 4
    assert slips == {"long"[:at] + "long"[at + 1 :]: 300_000}
    assert word_counts(docs.where("false")).count() == 0
