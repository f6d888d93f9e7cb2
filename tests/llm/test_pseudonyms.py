"""Pseudonyms of numbers and dates in unusual forms. All numbers are made up for these tests."""

import datetime as dt
import re

from ordersmith.llm.pseudonyms import pseudonymise


def test_one_pseudonym_however_a_number_is_written(spark):
    forms = ["4539578763621486", "4539 5787 6362 1486", "4539-5787-6362-1486", "212-555-0147", "(212) 555-0147", "212.555.0147"]
    docs = spark.createDataFrame(list(enumerate(forms)), "doc_id long, text string")
    new = [r["text"] for r in sorted(pseudonymise(docs, "key").collect())]
    digits = [re.sub("[^0-9]", "", t) for t in new]
    assert len(set(digits[:3])) == len(set(digits[3:])) == 1 and not set(new) & set(forms)
    assert [re.sub("[0-9]", "0", t) for t in new] == [re.sub("[0-9]", "0", t) for t in forms]


def test_dates_stay_dates_and_apart(spark):
    days = [dt.date(1, 1, 1), dt.date(1, 1, 2), dt.date(1999, 12, 31), dt.date(2024, 2, 29), dt.date(9900, 5, 5), dt.date(9999, 12, 31)]
    days += [dt.date(9601, 1, 1) + dt.timedelta(days=97 * k) for k in range(1500)]
    texts = [d.isoformat() for d in days] + ["0000-01-01", "2023-02-30"]
    new = [r["text"] for r in sorted(pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect())]
    moved = [dt.date.fromisoformat(t) for t in new[:-2]]
    assert len(set(moved)) == len(set(days)) and new[-2:] == texts[-2:]
    assert all((a.year - 1) // 400 == (b.year - 1) // 400 for a, b in zip(days, moved))
