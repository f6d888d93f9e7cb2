"""Building blocks of exact set-similarity joins over whole corpora.

Texts are split into units (whole documents or single lines), each a set of
64-bit tokens. A set is known by its node, a hash of its tokens, so equal sets
are one node from the start. Two sets can only reach the wanted Jaccard
similarity if they share a token among the first few in an order that is the
same for all sets; rare tokens come first, so the lists of sets that share one
stay short.

Rarity comes from counts over all units, hashed into a table of fixed size;
chance collisions there only change the order, never the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ordersmith.llm.rows import in_small_batches
from ordersmith.llm.words import plain, set_keys, slices
from ordersmith.session import freed_shuffles, remove_stored, stored

COUNT_BITS = 20  # size of the table of token counts
PARTS = 16  # in which tasks send it
FILTER_BITS = 21  # size of the filter for nodes that take part in a candidate pair
ONE_WORD, SKETCHED = 64, 256  # largest sets whose parities are sent as one and as two words
PARTNERS = 8  # pairs of a set within a list that are tried at once
SCANNED_ROWS = 100_000  # entries scanned at once
HASHED_BYTES = 1 << 18  # text hashed at once
REMEMBERED = 200_000  # nodes of which a task remembers that it has sent them

#: tokens of all units in a slice of texts -> tokens, their ranges, row of each unit, its place in the text
Units = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def least_matching(percent: int) -> int:
    """The size from which a set can reach ``percent`` with a different one; at it, that one has one token more.

    Sets that match share more than half of their tokens, so ``percent`` is above 50.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    return -(-percent // (100 - percent)) if percent < 100 else 2**31 - 1


def _each(batches: Iterator[pa.RecordBatch], units: Units) -> Iterator[tuple]:
    for batch in batches:
        texts = plain(batch.column(1))
        for start, stop in slices(texts, HASHED_BYTES):
            yield batch.column(0).slice(start, stop - start), *units(texts.slice(start, stop - start))


def profile(docs: DataFrame, units: Units) -> tuple[DataFrame, np.ndarray]:
    """The units of ``docs`` (doc_id, text) as (doc_id, place, node, size), and the rarity of hashed tokens.

    The rarity is the rank of a token's slot in the table of counts. Ids may
    have any type.
    """
    id_type = docs.schema["doc_id"].dataType
    no_id = to_arrow_type(id_type)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for ids, tokens, first, row, place in _each(batches, units):
            np.add.at(counts, (tokens >> np.uint64(64 - COUNT_BITS)).view(np.int64), 1)
            sizes = np.diff(first)
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids.take(pa.array(row)),
                "place": pa.array(place, pa.int32()),
                "node": pa.array(set_keys(tokens, first).view(np.int64)),
                "size": pa.array(sizes, pa.int32()),
                "part": pa.nulls(len(row), pa.int32()),
                "counts": pa.nulls(len(row), pa.binary()),
            })
        parts = counts.astype(np.uint32).reshape(PARTS, -1)
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(PARTS, no_id),
            "place": pa.nulls(PARTS, pa.int32()),
            "node": pa.nulls(PARTS, pa.int64()),
            "size": pa.nulls(PARTS, pa.int32()),
            "part": pa.array(range(PARTS), pa.int32()),
            "counts": pa.array([zlib.compress(p.tobytes(), 1) for p in parts], pa.binary()),
        })

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts.as_py()), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(list(sums), pa.int32()),
            "counts": pa.array([np.minimum(s, 2**32 - 1).astype(np.uint32).tobytes() for s in sums.values()], pa.binary()),
        })

    columns = f"doc_id {id_type.simpleString()}, place int, node long, size int, part int, counts binary"
    both = stored(in_small_batches(docs).select("doc_id", "text").mapInArrow(read, columns))
    table = np.zeros((PARTS, (1 << COUNT_BITS) // PARTS), np.uint32)
    summed = both.where("part is not null").select("part", "counts").repartition(PARTS, "part")
    for part, counts in summed.mapInArrow(add, "part int, counts binary").collect():
        table[part] = np.frombuffer(counts, np.uint32)
    rarity = np.empty(1 << COUNT_BITS, np.uint32)
    rarity[np.argsort(table.reshape(-1), kind="stable")] = np.arange(1 << COUNT_BITS)
    return both.where("part is null").select("doc_id", "place", "node", "size"), rarity


def by_rarity(tokens: np.ndarray, first: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The tokens of each range anew as numbers that sort by rarity, then by hash."""
    keys = rarity[tokens >> np.uint64(64 - COUNT_BITS)].astype(np.uint64) << np.uint64(64 - COUNT_BITS)
    keys |= tokens & np.uint64((1 << (64 - COUNT_BITS)) - 1)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        keys[a:b].sort()
    return keys


def postings(docs: DataFrame, units: Units, keys: Callable, least: int, nodes: DataFrame | None = None) -> DataFrame:
    """(token, node, size, pos, parity, more) for what ``keys(tokens, first)`` selects of sets with ``least`` tokens or more.

    ``keys`` returns the tokens, the index of the unit that each belongs to and
    its position there. Each task sends a node once. ``parity`` has a bit for
    each of 64 classes of tokens, set if the set has an odd number of them, and
    ``more``, for larger sets, 64 bits for other classes. Two sets differ in at
    least as many tokens as such bits. With ``nodes``, only these sets and a few
    others are read.
    """
    wanted = None if nodes is None else _slots(nodes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for _, tokens, first, _, _ in _each(batches, units):
            nodes, sizes = set_keys(tokens, first).view(np.int64), np.diff(first)
            new = np.array([n not in sent for n in nodes.tolist()], bool) & (sizes >= least)
            unique = np.zeros(len(nodes), bool)
            unique[np.unique(nodes, return_index=True)[1]] = True
            new &= unique
            if wanted is not None:
                new &= _pass(nodes, wanted)
            if len(sent) > REMEMBERED:
                sent.clear()
            sent.update(nodes[new].tolist())
            tokens = tokens[np.repeat(new, sizes)]
            nodes, sizes = nodes[new], sizes[new]
            first = np.concatenate([[0], np.cumsum(sizes)])
            # Of 128 classes, the first word has 0-63 and the second 64-127; small sets fold both into one.
            wide = np.repeat(sizes > ONE_WORD, sizes)
            bits = np.uint64(1) << (tokens & np.uint64(63))
            second = wide & (tokens & np.uint64(64) > 0)
            parity, more = (
                np.bitwise_xor.reduceat(np.where(part, bits, np.uint64(0)), first[:-1]) if len(sizes) else bits
                for part in (~second, second)
            )
            parity[sizes > SKETCHED] = 0
            more[sizes > SKETCHED] = 0
            token, unit, pos = keys(tokens, first)
            for a in range(0, len(token), 100_000):
                b = a + 100_000
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(token[a:b].view(np.int64)),
                        pa.array(nodes[unit[a:b]]),
                        pa.array(sizes[unit[a:b]], pa.int32()),
                        pa.array(pos[a:b], pa.int32()),
                        pa.array(parity[unit[a:b]].view(np.int64)),
                        pa.array(more[unit[a:b]].view(np.int64)),
                    ],
                    ["token", "node", "size", "pos", "parity", "more"],
                )

    return docs.select("doc_id", "text").mapInArrow(read, "token long, node long, size int, pos int, parity long, more long")


def prefix(tokens: np.ndarray, first: np.ndarray, rarity: np.ndarray, percent: int, more: int = 0):
    """The rarest tokens of each set, of which any similar set has one (or 1 + ``more``)."""
    keys = by_rarity(tokens, first, rarity)
    sizes = np.diff(first)
    some = np.minimum(sizes - -(-percent * sizes // 100) + 1 + more, sizes)
    unit = np.repeat(np.arange(len(sizes)), some)
    pos = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
    return keys[first[:-1][unit] + pos], unit, pos


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of several batches at a time."""
    rows, held = 0, []
    for batch in batches:
        held.append([np.asarray(c).astype(np.int64) for c in batch.columns])
        rows += batch.num_rows
        if rows >= SCANNED_ROWS:
            yield [np.concatenate(c) for c in zip(*held)]
            rows, held = 0, []
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def candidates(lists: DataFrame, percent: int, centres: int, most_partners: int = PARTNERS) -> DataFrame:
    """Scan the lists of sets that share a token for pairs that can be similar.

    Each set is paired with the first ``most_partners`` that can match it among the
    first ``centres`` of the list, those with the token nearest to the front.
    Returns the pairs as (a, b), and the entries of lists that have further
    pairs as (token, a, size, pos, parity, more).
    Positions, sizes and parities bound what a pair can share and rule out most.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 6
        long_run = False
        for columns in _gathered(batches):
            old = len(kept[0])
            columns = [np.concatenate(c) for c in zip(kept, columns)]
            token, node, _, pos, _, _ = columns
            new = np.ones(len(token), bool)
            new[1:] = (token[1:] != token[:-1]) | (node[1:] != node[:-1]) | (pos[1:] != pos[:-1])
            old = int(new[:old].sum())
            columns = token, node, size, pos, parity, more = [c[new] for c in columns]
            index = np.arange(len(token))
            start = np.ones(len(token), bool)
            start[1:] = token[1:] != token[:-1]
            begin = np.maximum.accumulate(np.where(start, index, 0))
            rank = index - begin
            later = index[(rank > 0) & (index >= old)]
            found = []
            partners = np.zeros(len(token), np.int64)
            lengthy = np.zeros(len(token), bool)  # by first entry: lists with further pairs
            lengthy[begin[rank > centres]] = True
            lengthy[0] |= long_run
            for c in range(centres):
                later = later[rank[later] > c]
                if not len(later):
                    break
                i, j = begin[later] + c, later
                most = np.minimum(size[i] - pos[i], size[j] - pos[j])
                most = np.minimum(most, (size[i] + size[j] - _differing(size, parity, more, i, j)) // 2)
                ok = (100 * most >= percent * (size[i] + size[j] - most)) & (node[i] != node[j])
                i, j = i[ok], j[ok]
                full = partners[j] >= most_partners
                lengthy[begin[j[full]]] = True
                i, j = i[~full], j[~full]
                partners[j] += 1
                found.append(np.stack([np.minimum(node[i], node[j]), np.maximum(node[i], node[j])]))
            pairs = np.unique(np.hstack(found), axis=1) if found else np.zeros((2, 0), np.int64)
            # Earlier entries of a list follow when it turns out to have further pairs.
            entry = lengthy[begin] & ((index >= old) | ((begin == 0) & (not long_run)))
            yield _found(pairs, [c[entry] for c in columns])
            last = int(begin[-1])
            long_run = bool(lengthy[last])
            kept = [c[last : last + centres + 1] for c in columns]

    columns = ("token", "node", "size", "pos", "parity", "more")
    return lists.select(*columns).mapInArrow(scan, "token long, a long, b long, size int, pos int, parity long, more long")


def _differing(size, parity, more, i, j) -> np.ndarray:
    """In how many tokens the sets i and j differ at least; 0 if one is too large to tell."""
    one, two = ((p[i] ^ p[j]).view(np.uint64) for p in (parity, more))
    folded = (size[i] > ONE_WORD) != (size[j] > ONE_WORD)  # fold the wider set's words, too
    other = np.where(size[i] > ONE_WORD, more[i], more[j]).view(np.uint64)
    bits = np.where(folded, np.bitwise_count(one ^ other), np.bitwise_count(one) + np.bitwise_count(two))
    return np.where(np.maximum(size[i], size[j]) > SKETCHED, 0, bits).astype(np.int64)


def _found(pairs: np.ndarray, entries: list[np.ndarray]) -> pa.RecordBatch:
    token, node, size, pos, parity, more = entries
    n, m = pairs.shape[1], len(token)
    kinds = ((size, pa.int32()), (pos, pa.int32()), (parity, pa.int64()), (more, pa.int64()))
    after = [pa.concat_arrays([pa.nulls(n, kind), pa.array(column, kind)]) for column, kind in kinds]
    return pa.RecordBatch.from_arrays(
        [
            pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(token)]),
            pa.array(np.concatenate([pairs[0], node])),
            pa.concat_arrays([pa.array(pairs[1]), pa.nulls(m, pa.int64())]),
            *after,
        ],
        ["token", "a", "b", "size", "pos", "parity", "more"],
    )


def sorted_lists(entries: DataFrame) -> DataFrame:
    """Entries with equal tokens side by side, the smallest position first."""
    parts = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return entries.repartition(parts, "token").sortWithinPartitions("token", "pos", "node")


def _slots(nodes: DataFrame) -> np.ndarray:
    """A filter of fixed size, as packed bits, that all nodes in any column of ``nodes`` pass and few others."""
    slots = F.array(*[F.pmod(c, F.lit(1 << FILTER_BITS)).cast("int") for c in nodes.columns])
    wanted = np.zeros(1 << FILTER_BITS, bool)
    with freed_shuffles(nodes.sparkSession):
        found = nodes.select(F.explode(slots).alias("slot")).where("slot is not null").distinct().toArrow()
    wanted[np.asarray(found["slot"])] = True
    return np.packbits(wanted)


def _pass(nodes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which nodes the packed filter lets pass."""
    slots = nodes & ((1 << FILTER_BITS) - 1)
    return (wanted[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 > 0


@contextmanager
def token_sets(docs: DataFrame, units: Units, nodes: DataFrame) -> Iterator[DataFrame]:
    """(node, tokens) for the nodes in the columns of ``nodes``, stored while in here, so that texts are hashed once for all uses.

    A filter of fixed size picks them, so some others come along. Several tasks may send the same node.
    """
    wanted = _slots(nodes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for _, tokens, first, _, _ in _each(batches, units):
            nodes = set_keys(tokens, first).view(np.int64)
            rows = []
            for k in np.flatnonzero(_pass(nodes, wanted) & (np.diff(first) > 0)).tolist():
                if int(nodes[k]) not in sent:
                    sent.add(int(nodes[k]))
                    rows.append(k)
            if len(sent) > REMEMBERED:
                sent.clear()
            values = [tokens[first[k] : first[k + 1]].view(np.int64) for k in rows]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[rows]), pa.array(values, pa.list_(pa.int64()))], ["node", "tokens"])

    sets = stored(docs.select("doc_id", "text").mapInArrow(read, "node long, tokens array<long>"))
    try:
        yield sets
    finally:
        remove_stored(sets)


def verify(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose nodes a and b have a Jaccard similarity of ``percent`` or more.

    ``sets`` are the ``token_sets`` of all these nodes.
    """
    sets = sets.groupBy("node").agg(F.first("tokens").alias("tokens"))
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("x")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("y")), "b")
        .where(shared * 100 >= (F.size("x") + F.size("y") - shared) * percent)
        .select(*pairs.columns)
    )


def further_pairs(some: DataFrame, every: DataFrame, percent: int, rule: str) -> DataFrame:
    """Pairs between entries of ``some`` and of ``every`` in the same list that positions and sizes allow.

    Both have (token, node, size, pos, parity, more) and the columns of ``rule``,
    an SQL condition on pairs that calls them ``_x`` in ``some`` and ``_y`` in ``every``.
    """
    x, y = (t.select("token", *[F.col(c).alias(f"{c}_{s}") for c in t.columns if c != "token"]) for t, s in ((some, "x"), (every, "y")))
    # Folding both words of each set gives the same classes whatever the sets' sizes.
    bits = "bit_count(parity_x ^ more_x ^ parity_y ^ more_y)"
    differ = F.expr(f"if(greatest(size_x, size_y) > {SKETCHED}, 0, {bits})")
    most = F.least(F.expr("size_x - pos_x"), F.expr("size_y - pos_y"), F.floor((F.expr("size_x + size_y") - differ) / 2))
    near = F.expr(rule) & (most * 100 >= (F.expr("size_x + size_y") - most) * percent)
    joined = x.join(y, (x["token"] == y["token"]) & near)
    return joined.select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()
