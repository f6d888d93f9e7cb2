"""The corpus pipeline and its operators on odd rows. All texts are made up for these tests."""

import time

import numpy as np
import pytest

import corpus_pipeline
from ordersmith.llm.mixing import mix_sources, take_mix
from ordersmith.llm.near_documents import link_documents
from ordersmith.llm.near_lines import line_report
from ordersmith.llm.packing import pack_documents
from ordersmith.session import file_names, stored, work_dir

BIG = 2**60
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, tags map<string,int>"


def sentence(draw, words):
    return " ".join(words[k] for k in draw.integers(0, len(words), 40))


@pytest.fixture(scope="module")
def docs(spark):
    draw = np.random.default_rng(4)
    tongues = {
        "en": [f"{a}{m}{b}" for a in ("the", "with", "thing", "wh", "sh") for m in "aeioubcdfghlmnpt" for b in ("ing", "ough", "er", "ly", "ock")],
        "fi": [f"{a}{m}{b}" for a in ("yö", "käy", "tuu", "hyvä", "ää") for m in "aeiouyklmnprstvj" for b in ("nen", "ssa", "kki", "llä", "tta")],
    }
    rows = []
    for k in range(200):
        lang = ("en", "fi")[k % 2]
        text = "\n".join(sentence(draw, tongues[lang]) for _ in range(3))
        rows.append((None if k % 10 == 0 else BIG + k, text, lang, ["a", "b", None][k % 3], len(text), k / 7, f"kept {k}", {"k": k}))
    rows += [rows[5], rows[6], (BIG, None, None, None, None, None, None, None), (BIG + 900, "", "en", "a", 0, None, None, None), (None, "12 34", "en", "b", 5, 0.0, None, {})]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def test_ids_come_back_as_they_were(spark, docs):
    ids = sorted((r["doc_id"] or 0) for r in docs.select("doc_id").collect())
    assert sorted((r["doc_id"] or 0) for r in mix_sources(docs).collect()) == ids
    pieces = pack_documents(docs).where("start = 0")
    assert sorted((r["doc_id"] or 0) for r in pieces.collect()) == ids
    taken = {r["doc_id"] for r in take_mix(docs).collect()}
    assert len(taken) > 150 and taken <= {r["doc_id"] for r in docs.collect()}


def test_stages_keep_columns_and_clean_documents(spark, docs):
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        left = stage(spark, docs, "").checkpoint()
        assert left.schema.simpleString() == docs.schema.simpleString(), name
        expected = {0: 202, 1: 205, 2: 203}[number]  # texts without letters go first, then equal rows
        assert left.count() == expected, name
        known = {r["lang_pred"]: (r["score"], r["tags"]) for r in docs.collect() if r["text"]}
        assert all(known[r["lang_pred"]] == (r["score"], r["tags"]) for r in left.collect() if r["text"])


def test_run_over_a_folder(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    ids = {r["doc_id"] for r in pieces}
    assert len(ids) > 120 and ids <= {r["doc_id"] for r in docs.collect()}
    filled = {}
    for r in pieces:
        filled[r["sequence_id"]] = filled.get(r["sequence_id"], 0) + r["length"]
    assert max(filled.values()) <= 4096
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("percent", [60, 100])
def test_links_at_other_thresholds_equal_brute_force(spark, percent):
    draw = np.random.default_rng(9)
    texts = [" ".join(f"w{k}" for k in draw.integers(0, 3, draw.integers(4, 12))) for _ in range(70)]
    texts += [" ".join(f"v{k}" for k in range(n)) for n in range(5, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))})
    root = list(range(len(texts)))
    for _ in texts:
        before = list(root)
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(docs, percent).collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in range(len(texts))}


def test_line_report_has_a_row_for_every_id(spark):
    rows = [(1, None), (2, ""), (3, "a b\nb a"), (4, " \n")]
    got = {r["doc_id"]: tuple(r)[1:] for r in line_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (0, 0, []), 2: (0, 0, []), 3: (2, 1, [1]), 4: (0, 0, [])}


def test_run_keeps_only_the_last_result(spark, docs, scratch):
    docs.limit(20).write.parquet(f"{scratch}/documents.parquet")
    before = set(file_names(spark, work_dir(spark)))
    corpus_pipeline.run(spark, scratch)
    (folder,) = [n for n in file_names(spark, work_dir(spark)) if n.startswith("corpus-") and n not in before]
    assert file_names(spark, f"{work_dir(spark)}/{folder}") == [str(len(corpus_pipeline.STAGES) - 1)]


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        return {name for name in (files.apply(k).getName() for k in range(files.size())) if name.startswith("shuffle_")}

    before = shuffles()
    kept = stored(spark.range(1000).repartition(4, "id"))
    until = time.monotonic() + 20  # they are removed in the background
    while shuffles() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffles() - before
    assert kept.count() == kept.distinct().count() == 1000
