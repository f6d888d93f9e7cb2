"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Similar unit vectors have similar projections onto any direction. Vectors are
first dealt into cells of a few random directions, several times over. More
vectors need more directions to keep cells small, and more directions need more
such tables, so that a similar pair shares a cell at least once with a chance
of ``RECALL`` in a table of any size. Within a cell every one of
``WINDOWS`` further projections is sorted, and a window around each query
gives those it collides with. Pairs that collide as often as all but one in a
thousand pairs at the threshold would are verified by their exact cosine.

Pairs never leave their task: it returns each vector's number of links and the
smallest vector it reaches within the cell. Crowded cells are cut into blocks,
and every two blocks meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.components import connected_components

RECALL = 0.99  # chance that a pair just at the threshold shares a cell in some table
LEAST_TABLES = 10  # small collections afford a better chance
WIDTH = 2.0  # of a cell; projections of unit vectors have a standard deviation of 1
CELL_ROWS = 200  # wanted on average
BLOCK_ROWS = 1024
WINDOWS = 16
SEED = 23


def _directions(dimensions: int, count: int, use: int) -> np.ndarray:
    return np.random.default_rng((SEED, use, dimensions)).normal(size=(dimensions, count))


def tables_for(directions: int, cosine: float) -> int:
    """Tables needed for a pair at ``cosine`` to share a cell of ``directions`` directions with a chance of ``RECALL`` or more."""
    spread = math.sqrt(max(2 - 2 * cosine, 1e-12))  # standard deviation of the difference of two projections
    ratio = WIDTH / spread
    same = math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))
    return max(LEAST_TABLES, math.ceil(math.log(1 - RECALL) / math.log1p(-(same**directions))))


def window(cosine: float, missed: float = 0.001) -> tuple[float, int]:
    """Half-width of the windows, and the number of collisions that all but ``missed`` of pairs at ``cosine`` reach."""
    spread = math.sqrt(2 - 2 * cosine)
    width = 2.576 * spread  # holds 99% of such pairs in one projection
    chances = [math.comb(WINDOWS, k) * 0.99**k * 0.01 ** (WINDOWS - k) for k in range(WINDOWS + 1)]
    least = max(k for k in range(WINDOWS + 1) if sum(chances[:k]) <= missed)
    return width, least


def _unit(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    x = np.asarray(vectors.flatten()).astype(float).reshape(-1, dimensions)
    x = x / np.abs(x).max(1, keepdims=True)  # no overflow in the squares
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(vectors: DataFrame, directions: int, tables: int) -> DataFrame:
    """(id, copies, embedding) with ``cells``, the vector's cell in each table."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(2).value_lengths())
            cells = np.zeros((batch.num_rows, tables), np.int64)
            for size in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == size)
                x = _unit(batch.column(2).take(pa.array(rows)), size)
                shift = np.random.default_rng(SEED).uniform(0, WIDTH, tables * directions)
                places = np.floor((x @ _directions(size, tables * directions, 0) + shift) / WIDTH).astype(np.int64)
                for table in range(tables):
                    key = np.full(len(rows), size * tables + table, np.int64)
                    for place in places[:, table * directions : (table + 1) * directions].T:
                        key = key * 1_000_003 + place
                    cells[rows, table] = key
            flat = pa.array(cells.reshape(-1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1) * tables, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "copies", "embedding", "cells"])

    return vectors.select("id", "copies", "embedding").mapInArrow(
        deal, "id long, copies long, embedding array<float>, cells array<long>"
    )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with equal values in the first three columns, which are sorted."""
    kept: list[pa.Table] = []
    last = None
    for batch in batches:
        keys = np.stack([np.asarray(batch.column(k)).astype(np.int64) for k in range(3)], 1)
        if not len(keys):
            continue
        table = pa.Table.from_batches([batch])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            key = tuple(keys[start].tolist())
            if key != last and kept:
                yield pa.concat_tables(kept)
                kept = []
            kept.append(table.slice(start, stop - start))
            last = key
    if kept:
        yield pa.concat_tables(kept)


def _links(group: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a group that have links here, the copies they link to, and the smallest id each reaches."""
    group = group.combine_chunks()
    ids, copies, block = (np.asarray(group[c]) for c in ("id", "copies", "block"))
    vectors = group["embedding"].combine_chunks()
    dimensions = len(vectors[0])
    x = _unit(vectors, dimensions)
    width, least = window(cosine)
    hits = np.zeros((len(x), len(x)), np.int8)
    for line in (x @ _directions(dimensions, WINDOWS, 1)).T:
        order = np.argsort(line, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        low = np.searchsorted(line[order], line - width, "left")
        high = np.searchsorted(line[order], line + width, "right")
        hits += (rank >= low[:, None]) & (rank < high[:, None])
    linked = hits >= least
    if group["low"][0].as_py() != group["high"][0].as_py():
        linked &= block[:, None] != block
    np.fill_diagonal(linked, False)
    cells = np.asarray(group["cells"].combine_chunks().flatten()).reshape(len(x), -1)
    for table in range(group["table"][0].as_py()):  # pairs that an earlier table has found
        linked &= cells[:, table][:, None] != cells[:, table]
    if not linked.any():
        return ids[:0], ids[:0], ids[:0]
    linked &= x @ x.T >= cosine
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
        if (lower == root).all():
            break
        root = lower
    some = linked.any(1)
    return ids[some], (linked @ copies)[some], root[some]


def link_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links and components of vectors with a cosine of ``cosine`` or more.

    ``vectors`` has vec_id and embedding. Returns a row for each: vec_id,
    n_links (other vectors linked directly), component_id (the smallest vec_id
    that links reach) and kept (whether it is that vector). Vectors that are
    null, empty or zero or hold a null or a non-finite number are linked with
    nothing, nor are vectors of different lengths. No pair below ``cosine`` is
    linked; of the pairs just at it about 99% or more are found, of closer ones more,
    however many vectors there are.
    """
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = sound & F.exists("embedding", lambda v: v != 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    rows = rows.withColumn("set", F.when(sound, F.xxhash64("embedding"))).checkpoint()
    classes = rows.where("set is not null").groupBy("set").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    ).checkpoint()
    chance = 0.5  # that two unrelated vectors share a cell of one direction
    directions = max(1, math.ceil(math.log(max(classes.count() / CELL_ROWS, 1)) / -math.log(chance)))
    dealt = _cells(classes, directions, tables_for(directions, cosine)).checkpoint()

    placed = dealt.select("*", F.posexplode("cells").alias("table", "cell"))
    blocks = placed.groupBy("cell").count().where("count > 1")
    blocks = blocks.select("cell", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    crowded = placed.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    crowded = crowded.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = crowded.select(
        "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "table", "id", "copies", "embedding", "cells",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            found = _links(group, cosine)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["id", "links", "root"])

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = met.repartition(parts, "cell", "low", "high").sortWithinPartitions("cell", "low", "high")
    found = sides.mapInArrow(compare, "id long, links long, root long").checkpoint()
    roots = connected_components(found.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.select("set", "id", "copies").join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
    known = known.select("set", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("root"))
    component = F.coalesce("root", "vec_id")
    return rows.join(known, "set", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def vector_links_query(spark, tables_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
