"""Repeated strings against a search of all windows. All texts are made up for these tests."""

import random

import numpy as np
import pytest

from ordersmith.llm import repeats
from ordersmith.llm.repeats import WIDTH, remove_repeats, repeated_windows

SCHEMA = "doc_id long, text string, row long, kept long"  # two names that the operator uses itself


def prose(seed, size):
    draw = random.Random(seed)
    return "".join(draw.choice("abcdefgh ,é漢") for _ in range(size))


def brute_force(texts):
    """(bytes, removed, runs, kept) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = {}
    for text in data:
        for k in range(len(text) - WIDTH + 1):
            seen[text[k : k + WIDTH]] = seen.get(text[k : k + WIDTH], 0) + 1
    results = []
    for text in data:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - WIDTH + 1):
            if seen[text[k : k + WIDTH]] > 1:
                gone[k : k + WIDTH] = True
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        results.append((len(text), int(gone.sum()), runs, bytes(np.frombuffer(text, np.uint8)[~gone])))
    return results


def texts():
    passage, exact = prose(1, 400), prose(2, WIDTH).encode()[:WIDTH].decode(errors="ignore")
    edited = passage[:180] + "#" + passage[181:]
    return [
        prose(3, 500) + passage + prose(4, 90), passage, edited + prose(5, 300), prose(6, 50) + passage[30:330],
        prose(7, 900), prose(7, 900), None, None, "", "short", exact, "x" + exact, exact[1:] + "y",
        "z" * 1500, "ab" * 700, prose(8, 100) * 5, prose(9, 260) + "-" + prose(9, 260),
        *[prose(100 + k, 150 + k) + passage[:250] + prose(200 + k, 40) for k in range(12)],
    ]


@pytest.mark.parametrize("most", [repeats.MOST_SNIPPETS, 4])
def test_equals_a_search_of_all_windows(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_SNIPPETS", most)  # a small one sends crowded anchors the other way
    rows = [(None if k % 5 == 0 else k // 2, t, k, k) for k, t in enumerate(texts())]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    want = [(r[0], *result) for r, result in zip(rows, brute_force(texts()))]
    assert sorted(map(repr, ((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got.collect()))) == sorted(map(repr, want))


def test_very_long_text_and_equal_rows(spark):
    start, passage = prose(11, 1_100_000), prose(12, 300)
    long = start + passage + prose(13, 1_000)
    docs = spark.createDataFrame([(1, long, 0, 0), (2, passage, 0, 0), (3, prose(14, 400), 0, 0), (3, prose(14, 400), 0, 0)], SCHEMA)
    got = sorted((r["doc_id"], r["n_removed"], r["n_bytes"]) for r in remove_repeats(docs).collect())
    size, whole = len(passage.encode()), len(prose(14, 400).encode())
    assert got == [(1, size, len(long.encode())), (2, size, size), (3, whole, whole), (3, whole, whole)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_windows_of_aligned_snippets():
    a, b = bytes(range(256)), bytes(range(1, 256)) + b"\x00"
    bodies = [a, a[:230] + b"?" * 26, b]
    found = repeated_windows(np.zeros(3, int), np.array([20, 20, 19]), np.cumsum([256] * 3), np.frombuffer(b"".join(bodies), np.uint8))
    assert [np.flatnonzero(c).tolist() for c in found.T] == [list(range(21)), list(range(21)), list(range(20))]
    assert not repeated_windows(np.arange(3), np.array([20, 20, 19]), np.cumsum([256] * 3), np.frombuffer(b"".join(bodies), np.uint8)).any()
