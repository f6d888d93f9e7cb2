"""MinHash fingerprints of documents, and near-duplicate search with them.

A document is the set of its five-word shingles. Each of ``PERMUTATIONS``
universal hash functions orders all shingles anew; the fingerprint keeps every
function's smallest value over the set. The share of equal values in two
fingerprints estimates the Jaccard similarity of the two sets.

To find near duplicates, fingerprints are cut into ``BANDS``. Documents that
agree in a whole band are joined on it, and their true similarity is verified.
Of pairs with a similarity of 0.8, about 2 in 10,000 share no band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordersmith.llm.near_documents import link_documents
from ordersmith.llm.words import mix, plain, shingle_hashes, slices, word_hashes
from ordersmith.session import stored

PERMUTATIONS = 64
BANDS = 16
_rng = np.random.default_rng(97)
_TIMES = _rng.integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
_PLUS = _rng.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)


def smallest(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest value that each permutation gives to each range of shingles; all ones for an empty range."""
    rows = np.full((len(first) - 1, PERMUTATIONS), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        for k in range(PERMUTATIONS):
            order = (shingles * _TIMES[k] + _PLUS[k]) >> np.uint64(32)
            rows[full, k] = np.minimum.reduceat(order, first[full])
    return rows


def signatures(texts: pa.Array) -> np.ndarray:
    """Fingerprint of each text as a row of 32-bit values; all ones for a text without words."""
    texts = plain(texts)
    rows = np.empty((len(texts), PERMUTATIONS), np.uint32)
    for start, stop in slices(texts, 1 << 18):
        words, first, _ = word_hashes(texts.slice(start, stop - start))
        rows[start:stop] = smallest(*shingle_hashes(words, first))
    return rows


def bands(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key for each band of each set's fingerprint, the set it belongs to, and 0 as its position."""
    rows = smallest(shingles, first).astype(np.uint64).reshape(len(first) - 1, BANDS, PERMUTATIONS // BANDS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(rows), 1))
    for k in range(rows.shape[2]):
        keys = mix(keys * np.uint64(3) + rows[:, :, k])
    return keys.ravel(), np.repeat(np.arange(len(rows)), BANDS), np.zeros(keys.size, np.int64)


def link_by_bands(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Components of documents that share a band and have a Jaccard similarity of ``percent`` or more.

    Takes and returns what ``link_documents`` does, but reads far fewer keys of
    long documents, at the price of a rare missed pair. Where too many share a
    band to compare all, their rarest shingles find the rest."""
    return link_documents(docs, percent, bands)


def _hex(rows: np.ndarray) -> pa.Array:
    return pa.array([row.astype(">u4").tobytes().hex() for row in rows], pa.string())


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint column: eight hexadecimal digits for each permutation; a null text counts as empty."""
    return _hex(signatures(texts))


def _with_successors(docs: DataFrame, parts: int, groups: DataFrame | None) -> DataFrame:
    """Documents (doc_id, text) dealt into ``parts`` ranges of ids, sorted, each range followed by the next one's first.

    The borders are ids of the table itself, so only a range's first document
    is sent twice; the very first one also closes the last range. Returns
    doc_id, text, component_id and ``helper``, which marks the second copies.

    Rows of ``groups`` (doc_id, component_id) are dealt with them and stand
    before the documents of their id; only these have a component_id.
    """
    steps = [k / parts for k in range(1, parts)] or [0.5]
    low, borders = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", steps, 100_000)).first()
    borders = np.array(sorted({low, *borders}) if borders else [0], np.int64)

    @F.arrow_udf("array<struct<part: int, helper: boolean>>")
    def places(ids: pa.Array) -> pa.Array:
        found = []
        known = np.asarray(ids.fill_null(int(borders[0]) - 1))
        for doc_id, part in zip(known.tolist(), np.searchsorted(borders, known, "right").tolist()):
            own = {"part": max(part, 1), "helper": False}
            first = part > 0 and borders[part - 1] == doc_id
            found.append([own, {"part": (part - 2) % len(borders) + 1, "helper": True}] if first else [own])
        return pa.array(found, pa.list_(pa.struct([("part", pa.int32()), ("helper", pa.bool_())])))

    rows = docs.select("doc_id", "text", F.lit(None).cast("long").alias("component_id"), F.explode(places("doc_id")).alias("at"))
    if groups is not None:
        told = groups.where("doc_id is not null").select("doc_id", F.lit(None).cast("string"), "component_id", places("doc_id")[0])
        rows = rows.union(told)
    dealt = rows.select("doc_id", "text", "component_id", "at.*").repartition(parts, "part")
    return dealt.sortWithinPartitions("part", "helper", "doc_id", F.desc_nulls_last("component_id"), "text").drop("part")


def edit_documents(docs: DataFrame, parts: int | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) before and after an edit.

    The edit replaces the last quarter of a text's characters by as many first
    characters of the next document by id; the first document follows the last.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and
    the likeness of the fingerprint to the edited text's (near_edited) and to
    the next document's (near_next). A null text counts as empty, and rows
    without an id stand before all others. With ``groups`` (doc_id, component_id),
    one row for each id, the component_id follows; null for rows without an id.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, component = None, pa.nulls(1, pa.int64())
        for batch in batches:
            known = batch["component_id"]
            component = pc.fill_null_forward(pa.concat_arrays([component.slice(len(component) - 1), known])).slice(1)
            batch = batch.set_column(2, "component_id", pc.if_else(batch["doc_id"].is_valid(), component, None)).filter(known.is_null())
            for start in range(0, batch.num_rows, 500):
                rows = pa.Table.from_batches([batch.slice(start, 500)])
                rows = pa.concat_tables([kept, rows]) if kept is not None else rows
                kept = rows.slice(rows.num_rows - 1)
                texts = [t or "" for t in rows["text"].to_pylist()]
                own = [k for k, helper in enumerate(rows["helper"].to_pylist()[:-1]) if not helper]
                quarter = [len(t) // 4 for t in texts]
                edited = [texts[k][: len(texts[k]) - quarter[k]] + texts[k + 1][: quarter[k]] for k in own]
                before, after = signatures(rows["text"]), signatures(pa.array(edited, pa.string()))
                own = np.array(own, int)
                columns = {
                    "doc_id": rows["doc_id"].combine_chunks().take(pa.array(own)),
                    "n_chars": pa.array([len(texts[k]) for k in own], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    "fingerprint": _hex(before[own]),
                    "edited_fingerprint": _hex(after),
                    "near_edited": pa.array((before[own] == after).mean(1)),
                    "near_next": pa.array((before[own] == before[own + 1]).mean(1)),
                    "component_id": rows["component_id"].combine_chunks().take(pa.array(own)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"
    columns += ", near_edited double, near_next double, component_id long"
    edited = _with_successors(docs, parts, groups).mapInArrow(edit, columns)
    return edited if groups is not None else edited.drop("component_id")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """What ``edit_documents`` returns, with each document's near-duplicate component.

    ``component_id`` is the smallest id that links found by ``link_by_bands``
    reach; null for rows without an id.
    """
    # Stored, so that the files this takes are gone when the texts are shuffled.
    groups = stored(link_by_bands(docs).groupBy("doc_id").agg(F.min("component_id").alias("component_id")))
    return edit_documents(docs, groups=groups)


def fingerprints_query(spark, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, their likeness, and near duplicates found with them."""
    return fingerprint_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
