"""Pack tokenized documents into sequences of a fixed length with little padding.

A document's ids, closed by an end token, are cut into full sequences and a
rest. The rests are packed first-fit decreasing, in random groups of documents
that are independent of each other, so no task ever sees more than one group.
A tournament tree over the free space of a group's sequences finds the first
sequence with room in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.rows import in_small_batches
from ordersmith.llm.tokens import shared_tokenizer, tokenizer_json

GROUP_DOCS = 1024
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each item; items go by falling length to the first bin with room."""
    leaves = 1
    while leaves < max(1, len(lengths)):
        leaves *= 2
    room = [capacity] * (2 * leaves)  # a node holds the most room below it
    places = [(0, 0)] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        need, node = lengths[item], 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        places[item] = (node - leaves, capacity - room[node])
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return places


def cut_documents(docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Tokenize whole texts and cut them: a row (start, length, CRC-32 of the ids, tokens of the document) per piece."""
    definition = tokenizer_json(tokenizer)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_tokenizer(definition).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = zip(*rows) if rows else [[]] * 5
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names)

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame, capacity: int = 4096, end_id: int = 2, tokenizer: str | None = None, seed: int = 11
) -> DataFrame:
    """Pack all documents of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset. Pieces of a sequence follow each other from offset
    0. A null or empty text is its end token alone; rows that repeat an id are
    packed each for itself.
    """
    groups = -(-docs.count() // GROUP_DOCS) or 1
    pieces = cut_documents(docs, capacity, end_id, tokenizer)
    # Contents spread pieces without an id, or with one that many share, over the groups.
    part = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.lit(seed)), F.lit(groups))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32")])
        places = first_fit_decreasing(group["length"].to_pylist(), capacity)
        base = group["part"][0].as_py() << 32
        columns = {"sequence_id": [base + b for b, _ in places], "offset": [o for _, o in places]}
        group = group.drop_columns("part")
        for name, values in columns.items():
            group = group.append_column(name, pa.array(values, pa.int64()))
        return group

    return pieces.withColumn("part", part).groupBy("part").applyInArrow(pack, PIECES + ", sequence_id long, offset long")


def packed_documents_query(spark, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
