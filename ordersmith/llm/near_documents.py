"""Exact Jaccard join of documents on word shingles: a size-aware heavy-light join.

Small documents are found by enumerating pairs of their rarest shingles: two
similar sets share at least two among the first few, and few other sets do.
The number of pairs grows with the square of a set's size, so large documents
are found by scanning the inverted lists of single rare shingles. The size at
which one becomes dearer than the other separates the two.

Documents with equal shingle sets are one node throughout. In long lists only
the most central sets are paired with all others; what these don't connect is
paired in a last step. A group of near copies thus costs about as many pairs
as it has members, and yet every link between components is tried.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.components import connected_components
from ordersmith.llm.rows import row_key
from ordersmith.llm.setjoin import (
    PARTNERS,
    candidates,
    further_pairs,
    least_matching,
    postings,
    prefix,
    profile,
    sorted_lists,
    token_sets,
    verify,
)
from ordersmith.llm.words import distinct, mix, shingle_hashes, word_hashes
from ordersmith.session import remove_stored, stored, stored_and_any

CENTRES = 16  # sets of a list that others are paired with at once
SCAN_COST = 4  # scanning a list's entry and checking its pairs, in units of writing one entry


def document_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct five-word shingles of each text."""
    words, first, _ = word_hashes(texts)
    tokens, first = distinct(*shingle_hashes(words, first))
    return tokens, first, np.arange(len(texts)), np.zeros(len(texts), np.int32)


def largest_small(percent: int) -> int:
    """The largest set size at which pairs of shingles cost no more than scanning single ones."""
    size = 1
    while percent < 100:
        single = size + 1 - -(-percent * (size + 1) // 100) + 1
        if single * (single + 1) // 2 > SCAN_COST * single:
            return size
        size += 1
    return 0


def heavy_light_keys(rarity: np.ndarray, percent: int):
    """What to index of each set: pairs of rare shingles if it is small, single ones if it is large or near that."""
    limit = largest_small(percent)

    def keys(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.diff(first)
        token, unit, pos = prefix(tokens, first, rarity, percent)
        heavy = sizes[unit] * 100 > limit * percent
        parts = [(token[heavy], unit[heavy], pos[heavy])]
        token, unit, pos = prefix(tokens, first, rarity, percent, 1)
        light = sizes[unit] <= limit
        token, unit, pos = token[light], unit[light], pos[light]
        for apart in range(1, int(pos.max(initial=0)) + 1):
            i = np.flatnonzero(unit[apart:] == unit[:-apart])
            both = mix(token[i] * np.uint64(3) + mix(token[i + apart]))
            parts.append((both, unit[i], np.zeros(len(i), np.int64)))
        return tuple(np.concatenate(column) for column in zip(*parts))

    return keys


def link_documents(docs: DataFrame, percent: int = 80, first_keys: Callable | None = None) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` has doc_id and text. Returns, for each row, doc_id, n_shingles and
    component_id, the smallest id that links reach. Documents without words are
    linked with nothing. Rows that repeat an id are one document; rows without
    an id give a component without an id unless a linked one has it.

    ``first_keys`` chooses what else to index of each set. Documents are then
    linked by these keys, and by rare shingles only those that share a key with
    so many others that not all of them were compared.
    """
    units, rarity = profile(docs, document_shingles)
    keys = heavy_light_keys(rarity, percent)
    if first_keys:
        groups, _, crowded = _linked(docs, first_keys, percent, 1)
        crowded, some = stored_and_any(crowded.select("node").distinct())
        if some:
            groups = _by_shingles(docs, keys, percent, groups, crowded)
    else:
        groups = _by_shingles(docs, keys, percent)

    # Documents without words have node 0; each keeps a component of its own.
    rooted = units.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    full = rooted.where("size > 0").join(lowest, "root").select("doc_id", "size", "component_id")
    every = full.union(units.where("size = 0").select("doc_id", "size", "doc_id"))
    return every.select("doc_id", F.col("size").cast("long").alias("n_shingles"), "component_id")


def _by_shingles(
    docs: DataFrame, keys: Callable, percent: int, groups: DataFrame | None = None, nodes: DataFrame | None = None
) -> DataFrame:
    """Components by rare shingles, of all sets or of ``nodes``, where crowded lists are compared to the end."""
    groups, pairs, open_ = _linked(docs, keys, percent, PARTNERS, groups, nodes)
    more = further_pairs(open_.where("group != main"), open_, percent, "group_x != group_y")
    return _merged(docs, groups, more.join(pairs, ["a", "b"], "left_anti"), percent)


def _linked(
    docs: DataFrame, keys: Callable, percent: int, partners: int, groups: DataFrame | None = None, nodes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Components after comparing each set with a few that share a key, the pairs, and entries of lists to compare further.

    Those are the crowded lists that still hold several components. ``groups``
    are components known before, ``nodes`` the sets to compare if not all.
    """
    lists = sorted_lists(postings(docs, document_shingles, keys, least_matching(percent), nodes))
    found = stored(candidates(lists, percent, CENTRES, partners))
    pairs = stored(found.where("token is null").select("a", "b").distinct())
    if groups is None:
        # One link is enough to join a component, so each document is first compared with one
        # candidate, then with those of other components. Few components are left for the crowded lists.
        tried = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
        with token_sets(docs, document_shingles, tried) as sets:
            groups = connected_components(verify(sets, tried, percent))
        apart = pairs.join(tried, ["a", "b"], "left_anti")
    else:
        apart = pairs
    named = [groups.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in ("a", "b")]
    apart = apart.join(named[0], "a", "left").join(named[1], "b", "left")
    apart = apart.where("coalesce(root_a, a) != coalesce(root_b, b)").select("a", "b")
    groups = _merged(docs, groups, apart, percent)

    # Lists that still hold several components can have further pairs that connect them.
    entries = found.where("token is not null").select("token", F.col("a").alias("node"), "size", "pos", "parity", "more")
    entries = entries.join(groups, "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root")
    entries = entries.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "token")  # for both uses
    mains = entries.groupBy("token").agg(
        F.min_by("group", F.struct("pos", "node")).alias("main"), F.min("group").alias("low"), F.max("group").alias("high")
    )
    return groups, pairs, stored(entries.join(mains.where("low < high"), "token"))


def _merged(docs: DataFrame, groups: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Components after joining those that similar ones among ``pairs`` connect."""
    pairs, some = stored_and_any(pairs)
    if not some:
        return groups
    with token_sets(docs, document_shingles, pairs) as sets:
        merged = connected_components(groups.toDF("a", "b").union(verify(sets, pairs, percent)))
    remove_stored(pairs)
    return merged


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each component, the one with the smallest id; documents without words all stay.

    Each row is a document of its own, also without an id or with a repeated one.
    """
    keyed = docs.withColumn("__row", row_key(docs))
    linked = link_documents(keyed.select(F.col("__row").alias("doc_id"), "text"), percent)
    kept = linked.where("doc_id = component_id").select(F.col("doc_id").alias("__row"), F.col("n_shingles").alias("__size")).distinct()
    ranked = keyed.join(kept, "__row").withColumn("__copy", F.row_number().over(Window.partitionBy("__row").orderBy("__row")))
    return ranked.where("__copy = 1 or __size = 0").select(*docs.columns)


def document_links_query(spark, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
