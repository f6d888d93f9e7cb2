"""Corpus operators on small tables with nulls, empty texts, ties and repeated rows.

All texts, addresses and numbers are made up for these tests.
"""

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordersmith.llm.components import connected_components
from ordersmith.llm.embeddings import RECALL, SEED, WIDTH, link_vectors, tables_for
from ordersmith.llm.fingerprints import bands, edit_documents, fingerprint_documents, link_by_bands
from ordersmith.llm.language import identify, learn
from ordersmith.llm.license_texts import BSD, GPL, ISC, MIT
from ordersmith.llm.licenses import scan_licenses
from ordersmith.llm.mixing import mix_sources, take_mix
from ordersmith.llm.near_documents import document_shingles, drop_near_copies, link_documents
from ordersmith.llm.near_lines import drop_repeated_lines, line_report, line_words
from ordersmith.llm.packing import first_fit_decreasing, pack_documents
from ordersmith.llm.pseudonyms import pseudonymise
from ordersmith.llm.setjoin import candidates, postings, profile, sorted_lists, token_sets, verify
from ordersmith.llm.tokens import WordTokenizer, tokenizer_json
from ordersmith.llm.wordpiece import PieceCounter, count_tokens, vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, file string, size long"
LONG = " ".join(f"word{k}" for k in range(60))
NEAR = LONG.replace("word30 ", "other ")
TEXTS = [LONG, LONG, NEAR, None, "", " \n\t", "short text", "short text", "Ünïcode — 漢字 line\nshort text", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with exact and near copies; two columns have names that operators use themselves."""
    rows = [(k, t, None, ["b", "a", None][k % 3], len(t or ""), "f", 1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_document_links(docs, empty):
    got = by_id(link_documents(docs))
    assert [got[k]["component_id"] for k in range(10)] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 9]
    assert [got[k]["n_shingles"] for k in (0, 3, 4, 5, 6)] == [56, 0, 0, 0, 1]
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(by_id(kept)) == [0, 3, 4, 5, 6, 8, 9]
    assert link_documents(empty).count() == 0


def test_repeated_lines(docs, empty):
    got = {k: r["repeated_lines"] for k, r in by_id(line_report(docs)).items() if r["repeated_lines"]}
    assert got == {1: [0], 2: [0], 7: [0], 8: [1]}
    left = by_id(drop_repeated_lines(docs))
    assert sorted(left) == [0, 3, 4, 5, 6, 8, 9] and left[8]["text"] == "Ünïcode — 漢字 line" and left[3]["text"] is None
    assert line_report(empty).count() == 0


def test_mix_reaches_targets(spark, docs, empty):
    rows = [(k, "w " * (1 + k * 7 % 90), f"s{k % 4}") for k in range(3000)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    sums = mix.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert len(mix) == 3000 and (abs(sums.taken / sums.target - 1) < 0.01).all()
    assert (mix.taken <= 3 * mix["size"]).all() and abs(sums.target.sum() - mix["size"].sum()) < 1
    assert mix_sources(docs).count() == len(TEXTS) and mix_sources(empty).count() == 0


def test_documents_without_an_id_or_with_a_repeated_one_stay(spark):
    def text(name):
        return "\n".join(" ".join(f"{name}{line}x{k}" for k in range(8)) for line in range(3))

    shared = text("a").split("\n")[0]
    rows = [(None, text("a")), (None, text("b")), (7, text("c")), (7, f"{text('d')}\n{shared}"), (7, f"{shared}\n{text('e')}"), (None, None)]
    docs = spark.createDataFrame([(k, t, "s", len(t or "")) for k, t in rows], "doc_id long, text string, source string, n_chars long")
    clean = sorted([(k or 0, text(name)) for k, name in zip((None, None, 7, 7, 7), "abcde")] + [(0, "")])

    def content(df):
        return sorted((r["doc_id"] or 0, r["text"] or "") for r in df.collect())

    lines = drop_repeated_lines(docs).checkpoint()
    assert content(lines) == clean
    left = drop_near_copies(lines.union(lines.where("text is not null"))).checkpoint()
    assert content(left) == clean
    assert content(take_mix(left)) == clean
    assert content(take_mix(left.union(left))) == sorted(clean * 2)


def test_tokens_and_packing(docs, empty):
    full, fast = Tokenizer.from_str(tokenizer_json()), WordTokenizer(tokenizer_json())
    for text in [t or "" for t in TEXTS] + ["don't SAY <|endoftext|> x\x1cy", "ÉA ́x ΑΣ İ ²½"]:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == full.encode(text, add_special_tokens=False).ids
    pieces = pack_documents(docs, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    for _, sequence in pieces.groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()][:-1] and sequence.length.sum() <= 64
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
    assert pieces.doc_id.nunique() == len(TEXTS) and pack_documents(empty).count() == 0
    assert first_fit_decreasing([3, 7, 5, 5], 10) == [(0, 7), (0, 0), (1, 0), (1, 5)]


def test_word_pieces(docs, empty):
    count = PieceCounter(["a", "abc", "b"], ["b", "c", "cd", "d", "bcd"])
    assert [count[w] for w in ("abc", "abcd", "abd", "acd", "")] == [1, 2, 3, 2, 0] and count["ax"] > 1 << 39
    got = by_id(count_tokens(docs))
    assert len(got) == len(TEXTS) and got[3]["n_words"] == 0 and got[0]["n_words"] == 60
    assert count_tokens(empty).count() == 0


def test_word_pieces_of_numbers_and_rare_letters():
    starts, rests, spelled = vocabulary()
    count = PieceCounter(starts, rests, spelled)
    known = {"▁" + p for p in starts} | set(rests)
    assert count["4111111111111111"] == 17

    def longest_match(rest: str) -> int:
        total = 0
        while rest:
            size = next((n for n in range(min(len(rest), 40), 0, -1) if rest[:n] in known), 0)
            total += 1 if size else len(rest[0].encode())
            rest = rest[size or 1 :]
        return total

    for word in ["7", "2024-02-29", "漢字かな交じり文", "\U0001f9ffx", "x\u1234the", "(word)", "ꙮ", "a▁the", "Übergrößenträger", "don’t"]:
        assert count[word] == longest_match("▁" + word), word
    plain = PieceCounter(["", "ab"], ["a", "c"])
    assert [plain[w] for w in ("a", "abc", "ca")] == [2, 2, 3] and plain["x"] > 1 << 39


def test_language(spark, docs, empty):
    words = {"aa": "the of and with this that", "bb": "der und mit nicht eine schon"}
    rows = [(k, " ".join(words[x].split()[k % 5 :]) * 3, x) for k in range(60) for x in words]
    model = learn(spark.createDataFrame([(i, t, x) for i, (_, t, x) in enumerate(rows)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "this and that"), (2, "nicht eine"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert [r["lang_pred"] for r in identify(asked, model).orderBy("doc_id").collect()] == ["aa", "bb", "und", "und"]
    assert learn(empty) is None and {r["lang_pred"] for r in identify(docs, None).collect()} == {"und"}


def test_fingerprints(docs, empty):
    got = by_id(edit_documents(docs, 3))
    texts = [t or "" for t in TEXTS]
    for k, text in enumerate(texts):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + texts[(k + 1) % len(texts)][:cut]
        assert got[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0]["fingerprint"] == got[1]["fingerprint"] and got[0]["near_next"] == 1 and got[1]["near_next"] > 0.6
    assert edit_documents(empty, 3).count() == 0


def test_fingerprints_come_with_components(spark, docs, empty):
    got = by_id(fingerprint_documents(docs))
    assert [got[k]["component_id"] for k in range(10)] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 9]
    odd = spark.createDataFrame([(None, LONG), (None, "a b"), (4, LONG), (4, "a b"), (7, NEAR)], "doc_id long, text string")
    rows = [(r["doc_id"], r["component_id"]) for r in fingerprint_documents(odd).collect()]
    assert sorted(rows, key=str) == [(4, 4), (4, 4), (7, 4), (None, None), (None, None)]
    assert fingerprint_documents(empty).count() == 0


def test_links_by_bands_equal_brute_force(spark, docs, empty):
    rng = np.random.default_rng(5)
    texts = []
    for k in range(40):
        words = [f"w{k}x{i}" for i in range(30 + 10 * (k % 9))]
        for _ in range(6):
            changed = list(words)
            for at in rng.integers(0, len(words), rng.integers(0, 4)):
                changed[at] = f"new{rng.integers(1 << 30)}"
            texts.append(" ".join(changed))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b - b % 6, b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = by_id(link_by_bands(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[k]["component_id"] for k in range(len(texts))] == root
    got = by_id(link_by_bands(docs))
    assert [got[k]["component_id"] for k in range(10)] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 9]
    assert link_by_bands(empty).count() == 0


def test_licenses(spark, empty):
    texts = ["Released under the MIT License.", "mit der license", None, "x Licensed under CC BY-NC 4.0.", "Apache\nLicense; General Public License"]
    got = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[k]["labels"] for k in range(5)] == ["mit", "", "", "cc-by-nc", "apache,gpl"]
    assert (got[0]["first_word"], got[0]["n_words"], got[2]["n_words"]) == (3, 5, 0)
    assert (got[4]["n_base"], got[4]["first_word"], got[4]["last_word"]) == (2, 0, 2)
    assert scan_licenses(empty).count() == 0


def test_license_texts_are_found_where_their_key_phrase_stands(spark):
    noise = "the use of this software in source form is subject to a license " * 20
    shouted = noise + BSD.upper() + " " + noise
    later = MIT[MIT.index("THE SOFTWARE IS") :]
    texts = [MIT, MIT[:130], shouted, later, "// SPDX-License-Identifier: MIT", GPL, noise, "Copyright (c) 2001\n" + ISC, MIT + "\n" + BSD]
    got = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[k]["labels"] for k in range(len(texts))] == ["mit", "mit", "bsd", "", "mit", "gpl", "", "isc", "bsd,mit"]
    assert got[0]["score"] == 1 and 0 < got[1]["score"] < 1 and got[0]["base_labels"] == ""


def test_all_licenses_of_a_file_with_many(spark):
    names = ["Mozilla Public License", "GNU Lesser General Public License", "3-clause BSD license"]
    many = f"Subject to the terms of the {names[0]}, version 2.0. Licensed under the {names[1]} version 3. Released under the {names[2]}. "
    texts = [many + "Licensed under CC BY-SA 4.0."] + ["Licensed under CC BY-SA 4.0."] * 30
    got = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert got[0]["labels"] == "bsd,cc-by-sa,gpl,lgpl,mpl" and got[1]["labels"] == "cc-by-sa" and got[1]["score"] == 1


def test_pseudonyms_next_to_other_digits(spark):
    # Made-up card and telephone numbers.
    card, phones = "4111 1111 1111 1111", ["555-123-4567", "555-987-6543"]
    texts = [card, f"{card} 12/27", f"{card} 123", f"12 {card} 12/27 123", f"{card} {phones[0]} {card}", " ".join(phones), *phones]
    texts += [f"{card} 10.20.30.40", f"{card} 12ab@site.example", "4111 1111 1111 1112 12/27", "3782 822463 10005 1234"]
    got = by_id(pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    new = [got[k]["text"] for k in range(len(texts))]
    assert new[0] != card and new[1:4] == [f"{new[0]} 12/27", f"{new[0]} 123", f"12 {new[0]} 12/27 123"]
    assert new[4] == f"{new[0]} {new[6]} {new[0]}" and new[5] == f"{new[6]} {new[7]}" and new[6] != phones[0]
    assert new[8].startswith(new[0]) and "10.20.30.40" not in new[8] and new[9].startswith(new[0]) and "12ab" not in new[9]
    assert new[10] == texts[10] and new[11].endswith(" 1234") and "3782 822463 10005" not in new[11]
    assert [got[k]["n_replaced"] for k in range(len(texts))] == [1, 1, 1, 1, 3, 2, 1, 1, 2, 2, 0, 1]


def test_pseudonyms(spark, empty):
    texts = ["mail jo.doe@site.example, card 4539578763621486, on 2024-02-29", "4539578763621486 or 4539578763621487", None, "10.20.30.40."]
    got = by_id(pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    card = got[1]["text"].split()[0]
    assert "jo.doe" not in got[0]["text"] and card in got[0]["text"] and card != "4539578763621486"
    assert got[1]["text"].endswith("4539578763621487") and got[2]["text"] is None
    assert all(int(p) < 256 for p in got[3]["text"][:-1].split(".")) and got[3]["text"] != texts[3]
    assert pseudonymise(empty, "key").count() == 0


def test_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 32))
    near = base[:40] + rng.normal(size=(40, 32)) * 0.05
    rows = [[float(v) for v in x] for x in np.vstack([base, near, near[:3]])]
    rows += [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    got = link_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")).toPandas().set_index("vec_id")
    x = np.array(rows[:343], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(1) - 1
    found = got.n_links.loc[range(343)].to_numpy()
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() and (got.n_links.loc[range(343, 349)] == 0).all()
    assert len(got) == 349


@pytest.mark.parametrize("directions", [1, 9, 13, 16])
def test_vectors_share_a_cell_however_many_directions(directions):
    rng = np.random.default_rng(SEED)
    tables, pairs = tables_for(directions, 0.95), 4000
    gap = rng.normal(size=(pairs, tables, directions)) * np.sqrt(2 - 2 * 0.95)
    place = rng.uniform(0, WIDTH, gap.shape)
    shared = (np.floor((place + gap) / WIDTH) == 0).all(2).any(1)
    assert shared.mean() > RECALL - 0.006


def test_crowded_bands_take_few_pairs_and_miss_nothing(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join([*words[:at], f"new{at}", *words[at + 1 :]]) for at in range(0, 300, 3)]  # near copies of one text
    shared = " ".join(f"s{i}" for i in range(200))
    texts += [f"{shared} " + " ".join(f"t{k}x{i}" for i in range(60 + k % 3)) for k in range(60)]  # much in common, yet too little
    texts += [f"{texts[159]} end", f"{texts[158]} end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(link_by_bands(docs))
    assert [got[k]["component_id"] for k in range(162)] == [0] * 100 + list(range(100, 160)) + [159, 158]
    lists = sorted_lists(postings(docs.where("doc_id < 100"), document_shingles, bands, 4))
    assert candidates(lists, 80, 16, 1).where("token is null").select("a", "b").distinct().count() < 8 * 100


def test_texts_are_hashed_once_for_all_comparisons(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e f"), (3, "a b x y z")], "doc_id long, text string")
    nodes = [r["node"] for r in profile(docs, line_words)[0].orderBy("doc_id").collect()]
    pairs = spark.createDataFrame([(nodes[0], nodes[1]), (nodes[0], nodes[2])], "a long, b long")
    with token_sets(docs, line_words, pairs) as sets:
        found = verify(sets, pairs, 80)
        assert [tuple(r) for r in found.collect()] == [(nodes[0], nodes[1])]
        assert "MapInArrow" not in found._jdf.queryExecution().toString()


def test_components_are_stored_and_whole(spark):
    edges = [(k, k + 1) for k in range(-40, 0)] + [(100, k) for k in range(101, 140)] + [(7, 7), (9, 8)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    wanted = {k: -40 for k in range(-40, 1)} | {k: 100 for k in range(100, 140)} | {8: 8, 9: 8}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(wanted) and dict(rows) == wanted
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()  # each use reads it without a shuffle


def test_components_of_stars_take_no_rounds_and_leave_one_table(spark):
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(context.getCheckpointDir())
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    tables = {e.getPath().getName() for e in files.listStatus(folder)}
    stars = spark.createDataFrame([(k % 5, k) for k in range(5, 100)], "a long, b long")
    context.setJobGroup("stars", "components of stars")
    try:
        found = connected_components(stars)
        jobs = len(context.statusTracker().getJobIdsForGroup("stars"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert {tuple(r) for r in found.collect()} == {(k, k % 5) for k in range(100)}
    assert jobs <= 4
    assert len({e.getPath().getName() for e in files.listStatus(folder)} - tables) == 1
