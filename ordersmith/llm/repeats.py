"""Remove passages that occur more than once anywhere in a corpus, byte by byte.

A byte goes if some string of ``WIDTH`` bytes over it also starts elsewhere. To
find these strings, documents are cut into short overlapping snippets, each
aligned at an anchor: of the short strings in a window of ``WIDTH`` bytes, the
one whose hash is least. Equal windows have equal anchors at equal places, so
they lie in snippets of one anchor, at one distance from it. Snippets that are
equal throughout are told by their hashes, anchors that occur once are done.

What is left is sorted column by column, as the Burrows-Wheeler transform of a
collection is built: each round puts one more symbol in front of every
snippet's suffix, in the order of the transform, and updates the common
prefixes of neighbours from those of the round before. As snippets are aligned,
only suffixes of one round can be equal, so a round needs nothing but its
symbols and the last round's order. A window is repeated if its suffix shares
``WIDTH`` bytes with a neighbour. Spark's sorted shuffle files hold the snippets
and are read through once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.rows import content_hash
from ordersmith.llm.words import SLICE_BYTES, mix, plain, slices

WIDTH = 200  # bytes of a repeated string
GRAM = 32  # bytes of an anchor
REACH = WIDTH - GRAM + 1  # places an anchor can have in a window
SORTED_SNIPPETS = 16_384  # snippets sorted at once
MOST_SNIPPETS = 65_536  # of one anchor, beyond which windows are compared by hash

_rng = np.random.default_rng(20250311)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_PLACES = SLICE_BYTES + WIDTH + 1
_INDEX_BITS = 21  # of a place in a block of text; the other bits of a hash decide which anchor is least
_SPAN_BITS, _LEAD_BITS = 9, 8  # for the bytes of a snippet, and for what comes before its anchor


class Hashes:
    """Hashes of all parts of a block of text."""

    def __init__(self, data: np.ndarray):
        if not hasattr(Hashes, "power"):
            Hashes.power, Hashes.inverse = (
                np.cumprod(np.append(np.uint64(1), np.full(_PLACES, b, np.uint64))) for b in (_BASE, pow(_BASE, -1, 2**64))
            )
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self.power[: len(data)], out=self.sums[1:])

    def parts(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start])

    def grams(self, size: int) -> np.ndarray:
        count = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:count]) * self.inverse[:count])


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Bytes of whole texts with their ends, the first one's row and 0; or of a part of a long text with its place there."""
    for first, stop in slices(texts):
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset + first : texts.offset + stop + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        if len(data) <= SLICE_BYTES:
            yield data, ends - ends[0], first, 0
            continue
        for at in range(0, len(data) - WIDTH + 1, SLICE_BYTES):
            part = data[at : at + SLICE_BYTES + WIDTH - 1]
            yield part, np.array([0, len(part)]), first, at


def least_anchors(grams: np.ndarray) -> np.ndarray:
    """The place of the least hash, or the first such, in each run of ``REACH`` hashes."""
    low = np.uint64((1 << _INDEX_BITS) - 1)
    marked = np.full(-(-len(grams) // REACH) * REACH, ~np.uint64(0))
    marked[: len(grams)] = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    blocks = marked.reshape(-1, REACH)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    windows = len(grams) - REACH + 1
    return (np.minimum(after[:windows], before[REACH - 1 : REACH - 1 + windows]) & low).astype(np.int64)


def snippets(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The snippets of texts that end at ``ends``: text, start, stop, anchor's place, and hashes of the anchor and the whole."""
    if len(data) < WIDTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = Hashes(data)
    grams = hashes.grams(GRAM)
    anchor = least_anchors(grams)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[: len(anchor)]
    window = np.flatnonzero(np.arange(WIDTH, len(data) + 1) <= ends[1:][text])
    new = np.ones(len(window), bool)
    new[1:] = (anchor[window[1:]] != anchor[window[:-1]]) | (text[window[1:]] != text[window[:-1]])
    start, last = window[new], window[np.append(new[1:], True)[: len(window)]]
    at = anchor[start]
    return text[start], start, last + WIDTH, at, grams[at], hashes.parts(start, last + WIDTH)


def _anchored(docs: DataFrame) -> DataFrame:
    """(anchor, snippet, row, entry) for each snippet of ``docs`` (row, text); ``entry`` packs its start, size and anchor's place."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, ends, first, shift in _blocks(plain(batch.column(1))):
                text, start, stop, at, anchor, whole = snippets(data, ends)
                entry = ((start - ends[text] + shift) << _SPAN_BITS | stop - start) << _LEAD_BITS | at - start
                rows = batch.column(0).take(pa.array(text + first))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), rows, pa.array(entry)],
                    ["anchor", "snippet", "row", "entry"],
                )

    return docs.mapInArrow(read, "anchor long, snippet long, row long, entry long")


def _told_by_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted snippets, the spans of those that occur again, and one of each kind whose anchor has others.

    What begins or ends a batch may go on in another, so one of each kind is kept there in any case.
    """
    for batch in batches:
        anchor, snippet, row, entry = (np.asarray(c) for c in batch.columns)
        if not len(anchor):
            continue
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new = new_anchor | np.append(True, snippet[1:] != snippet[:-1])
        kind, group = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
        repeated = (np.bincount(kind) > 1)[kind]
        shared = np.bincount(group[new]) > 1
        shared[[0, -1]] = True
        open_ = new & shared[group]
        some = repeated | open_
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(row[some]),
                pa.array(entry[some] >> _LEAD_BITS, mask=~repeated[some]),
                pa.array(anchor[some], mask=~open_[some]),
                pa.array(entry[some], mask=~open_[some]),
            ],
            ["row", "span", "anchor", "entry"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Snippets of whole texts (row, text, entries), and hashes of all windows of crowded ones."""
    for batch in batches:
        for row, text, entries in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            entries = entries.values
            anchor, entry, crowded = (np.asarray(entries.field(k)) for k in range(3))
            known = np.asarray(entries.field(3))
            span = entry >> _LEAD_BITS
            start, size = span >> _SPAN_BITS, span & ((1 << _SPAN_BITS) - 1)
            for k in np.flatnonzero(crowded).tolist():
                part = np.frombuffer(data, np.uint8, int(size[k]), int(start[k]))
                windows = Hashes(part).grams(WIDTH).view(np.int64)
                places = (start[k] + np.arange(len(windows))) << _SPAN_BITS | WIDTH
                yield _pieces(windows, np.full(len(windows), row), places << _LEAD_BITS, np.zeros(len(windows), bool), [None] * len(windows))
            some = np.flatnonzero(~crowded)
            bodies = [data[a : a + n] for a, n in zip(start[some].tolist(), size[some].tolist())]
            yield _pieces(anchor[some], np.full(len(some), row), entry[some], known[some], bodies)


def _pieces(*columns) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "row", "entry", "known", "body"])


def repeated_windows(group: np.ndarray, lead: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Which windows of snippets also occur in another snippet of the same group.

    Snippets, sorted by group, lie one after another in ``data`` and end at
    ``ends``; their anchors stand ``lead`` bytes after their starts. The result
    has a column for each snippet and a row for each distance of a window's
    start from the anchor, from 0 backwards.
    """
    count = len(group)
    begin = np.concatenate([[0], ends[:-1]])
    anchor = begin + lead
    order, shared = np.arange(count), np.zeros(count + 1, np.int32)  # shared[i]: common prefix of order[i - 1] and order[i]
    found = np.zeros((REACH, count), bool)
    padded = np.append(data, 0)
    for column in range(WIDTH - 1, -REACH, -1):
        place = anchor[order] + column
        inside = (place >= begin[order]) & (place < ends[order])
        symbol = np.where(inside, padded[np.where(inside, place, 0)], 256)
        key = group[order] * 257 + symbol
        ranks = np.argsort(key, kind="stable")
        order, key, inside = order[ranks], key[ranks], inside[ranks]
        # Neighbours with the same new symbol share one more byte than all between them shared before.
        same = np.flatnonzero((key[1:] == key[:-1]) & inside[1:]) + 1
        low, high = ranks[same - 1] + 1, ranks[same]
        least = shared[high]
        apart = np.flatnonzero(low < high)
        if len(apart):
            least[apart] = np.minimum.reduceat(shared, np.stack([low[apart], high[apart] + 1], 1).reshape(-1))[::2]
        shared = np.zeros(count + 1, np.int32)
        shared[same] = least + 1
        if column <= 0:
            full = shared >= WIDTH
            found[-column, order[full[:-1] | full[1:]]] = True
    return found


def _told_by_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows (row, span) in snippets that are sorted by anchor."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= SORTED_SNIPPETS:
            table = pa.Table.from_batches(held).combine_chunks()
            anchors = np.asarray(table["anchor"])
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if whole:
                yield _spans(table.slice(0, whole))
            held, rows = table.slice(whole).to_batches(), table.num_rows - whole
    if rows:
        yield _spans(pa.Table.from_batches(held))


def _spans(table: pa.Table) -> pa.RecordBatch:
    anchors = np.asarray(table["anchor"])
    new = np.append(True, anchors[1:] != anchors[:-1])
    alone = new & np.append(new[1:], True)
    table = table.filter(pa.array(~alone)).combine_chunks()
    group = (np.cumsum(new) - 1)[~alone]
    entry, known = np.asarray(table["entry"]), np.asarray(table["known"])
    bodies = table["body"].to_pylist()
    lead = entry & ((1 << _LEAD_BITS) - 1)
    ends = np.cumsum([len(b) for b in bodies], dtype=np.int64)
    found = repeated_windows(group, lead, ends, np.frombuffer(b"".join(bodies), np.uint8)) if len(group) else np.zeros((REACH, 0), bool)
    found[:, known] = False  # their spans are known as a whole
    # Runs of windows, from the one farthest before the anchor to the last.
    edges = np.zeros((len(group), REACH + 2), np.int8)
    edges[:, 1:-1] = found[::-1].T
    change = np.diff(edges, axis=1)
    (snippet, first), (_, stop) = np.nonzero(change == 1), np.nonzero(change == -1)
    start = (entry[snippet] >> _LEAD_BITS >> _SPAN_BITS) + lead[snippet] - (REACH - 1) + first
    spans = start << _SPAN_BITS | (stop - first - 1 + WIDTH)
    return pa.RecordBatch.from_arrays([table["row"].combine_chunks().take(pa.array(snippet)), pa.array(spans)], ["row", "span"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(row, span) for all repeated strings of ``docs`` (row, text); ``span`` packs a start and a number of bytes.

    Spans of a row may overlap. Rows with equal keys are one document.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges over all columns split even an anchor, or a snippet, that very many documents share.
    dealt = _anchored(docs).repartitionByRange(parts, "anchor", "snippet", "row", "entry").sortWithinPartitions("anchor", "snippet")
    told = dealt.mapInArrow(_told_by_hash, "row long, span long, anchor long, entry long").checkpoint()
    open_ = told.where("anchor is not null").select("row", "anchor", "entry", F.col("span").isNotNull().alias("known"))
    crowds = open_.groupBy("anchor").count().where(F.col("count") > MOST_SNIPPETS).select("anchor", F.lit(True).alias("crowded")).checkpoint()
    if crowds.isEmpty():
        open_ = open_.withColumn("crowded", F.lit(False))
    else:
        open_ = open_.join(crowds, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    entries = open_.groupBy("row").agg(F.collect_list(F.struct("anchor", "entry", "crowded", "known")).alias("entries"))
    pieces = docs.join(entries, "row").select("row", "text", "entries").mapInArrow(_cut, "anchor long, row long, entry long, known boolean, body binary")
    if not crowds.isEmpty():
        pieces = pieces.checkpoint()
    ordered = pieces.where("body is not null").repartition(parts, "anchor").sortWithinPartitions("anchor")
    spans = told.where("span is not null").select("row", "span").union(ordered.mapInArrow(_told_by_order, "row long, span long"))
    if not crowds.isEmpty():
        windows = pieces.where("body is null").select("anchor", "row", F.shiftright("entry", _LEAD_BITS).alias("span"))
        again = windows.groupBy("anchor").count().where("count > 1").select("anchor")
        spans = spans.union(windows.join(again, "anchor").select("row", "span"))
    return spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text of ``docs`` (doc_id, text) without repeated strings of ``WIDTH`` bytes.

    Returns a row for each input row: doc_id, n_bytes (of the whole text in
    UTF-8), n_removed, n_spans (runs of removed bytes) and kept, the remaining
    bytes, in which a character may be cut. Every occurrence goes, the first one
    included. A null text is an empty one. Rows with null or repeated ids are
    documents of their own, so equal rows repeat each other.
    """
    id_type = docs.schema["doc_id"].dataType
    keyed = docs.select(content_hash(docs).alias("row"), "doc_id", "text")
    spans = repeated_spans(keyed.select("row", "text")).groupBy("row").agg(F.collect_list("span").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                starts, stops = _merged(np.asarray(spans.values)) if spans.is_valid else ([], [])
                kept = b"".join([data[a:b] for a, b in zip([0, *stops], [*starts, len(data)])])
                results.append((len(data), len(data) - len(kept), len(starts), kept))
            columns = [pa.array(list(c), k) for c, k in zip(zip(*results), (*[pa.int64()] * 3, pa.binary()))]
            if results:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = keyed.join(spans, "row", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, f"doc_id {id_type.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def _merged(spans: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts and stops of what overlapping or touching spans cover."""
    spans = np.sort(spans)
    start = spans >> _SPAN_BITS
    stop = np.maximum.accumulate(start + (spans & ((1 << _SPAN_BITS) - 1)))
    new = np.append(True, start[1:] > stop[:-1])
    return start[new].tolist(), stop[np.append(new[1:], True)].tolist()


def unrepeated_text_query(spark, tables_dir: str) -> DataFrame:
    """How much of every document repeats, and a digest of what does not."""
    found = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
