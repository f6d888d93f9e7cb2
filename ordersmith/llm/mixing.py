"""Mix sources to target weights by balanced sampling with the cube method.

Every source gets a target of words. Its documents are all taken
``floor(target / source words)`` times, and the remaining fraction is the
probability with which each is taken once more. The cube method draws these
extra documents so that their number and their words both come out almost
exactly as expected: it moves the probabilities along directions that leave
both totals unchanged until only a few documents are undecided.

Documents are dealt into small random groups of one source. What a group
leaves undecided meets in groups of the next level, until each source has one
group; only there the last few documents are rounded. A source of any size
therefore never meets in one task.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.rows import content_hash
from ordersmith.operators.sequence import dense_sequence

GROUP_ROWS = 512
LANDING_DOCS = 12  # undecided documents that are rounded together at the end
WORD = r"[^\\x20\\x09-\\x0D]+"


def source_targets(sizes: DataFrame, share: float = 1.0, most: float = 3.0, cycle: int = 3) -> DataFrame:
    """Target words per source: (source, n_docs, source_size, target).

    Sources in code-point order, the missing one last, weigh 1, 2, .., ``cycle``,
    1, .. and share ``share`` of all words. A target stops at ``most`` times its
    source's words; what exceeds that goes to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    ranked = dense_sequence(totals.withColumn("unknown", F.col("source").isNull()), ["unknown", "source"], "rank")
    weighted = ranked.withColumn("weight", F.col("rank") % cycle + 1).checkpoint()
    budget = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    limit = F.col("source_size") * F.lit(float(most))
    while level > before:  # words per unit of weight; each pass finds further sources at their limit
        before = level
        full = limit <= F.col("weight") * F.lit(before)
        held, weight = weighted.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        level = (budget * share - (held or 0.0)) / weight if weight else before
    target = F.least(limit, F.col("weight") * F.lit(level))
    return weighted.select("source", "n_docs", "source_size", target.alias("target"))


def flight(chances: list[float], sizes: list[int], land: bool, seed: int) -> list[float]:
    """Round chances to 0 or 1, keeping their sum and the expected words.

    Two may stay fractional. With ``land``, the flight stops while the last
    documents are undecided; of all ways to round these few, the one whose
    words come closest to what is expected wins, then the one whose number does.
    """
    draw = random.Random(seed).random
    chances = list(chances)
    waiting = [k for k, chance in enumerate(chances) if 0.0 < chance < 1.0]
    split = max(0, len(waiting) - LANDING_DOCS + 2) if land else len(waiting)
    held: list[int] = []
    for new in waiting[:split]:
        held.append(new)
        while len(held) == 3:
            a, b, c = held
            move = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
            if not any(move):
                move = (1, -1, 0)
            up = min(((1.0 - chances[k]) / m if m > 0 else -chances[k] / m) for k, m in zip(held, move) if m)
            down = min((chances[k] / m if m > 0 else (chances[k] - 1.0) / m) for k, m in zip(held, move) if m)
            step = up if draw() * (up + down) < down else -down
            for k, m in zip(held, move):
                moved = chances[k] + step * m
                chances[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            held = [k for k in held if 0.0 < chances[k] < 1.0]
    if land:
        last = held + waiting[split:]
        words, chance = np.array([float(sizes[k]) for k in last]), np.array([chances[k] for k in last])
        choices = np.arange(2 ** len(last))[:, None] >> np.arange(len(last)) & 1
        off = np.abs(choices @ words - chance @ words)
        best = np.lexsort((np.abs(choices.sum(1) - chance.sum()), off))[0]
        for k, taken in zip(last, choices[best]):
            chances[k] = float(taken)
    return chances


def _fly(land: bool):
    def group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "ascending"), ("mark", "ascending")])  # large documents land together
        flown = flight(rows["chance"].to_pylist(), rows["size"].to_pylist(), land, rows["mark"][0].as_py())
        return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(flown, pa.float64()))

    return group


def mix_sources(docs: DataFrame, share: float = 1.0, most: float = 3.0, cycle: int = 3, seed: int = 7) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target, copies and
    taken = copies * size, a row for each input row. A null text has size 0, a
    null source is a source of its own, and repeated rows are drawn one by one.
    The draw depends on ids, texts and ``seed`` alone, not on the partitioning.
    """
    size = F.coalesce(F.expr(f"regexp_count(text, '{WORD}')"), F.lit(0)).cast("long")
    sizes = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("row")).checkpoint()
    targets = source_targets(sizes, share, most, cycle).checkpoint()
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    same = F.col("source").eqNullSafe(F.col("named"))
    rows = (
        sizes.join(targets.withColumnRenamed("source", "named"), same)
        .drop("named")
        .withColumn("whole", F.floor(times + 1e-12))
        .withColumn("chance", F.greatest(times - F.col("whole"), F.lit(0.0)))
        .withColumn("groups", F.ceil(F.col("n_docs") / GROUP_ROWS))
    )
    decided = None
    while True:
        last = largest <= GROUP_ROWS
        key = F.xxhash64("row", F.lit(seed), F.lit(largest))
        dealt = rows.withColumn("mark", key).withColumn("part", F.pmod("mark", "groups"))
        flown = dealt.groupBy("source", "part").applyInArrow(_fly(last), dealt.schema).drop("mark", "part")
        if last:
            break
        flown = flown.checkpoint()
        open_ = F.col("chance").between(1e-9, 1 - 1e-9)
        done = flown.where(~open_)
        decided = done if decided is None else decided.unionByName(done)
        largest = 2 * -(-largest // GROUP_ROWS)
        rows = flown.where(open_).withColumn("groups", F.ceil(F.col("groups") * 2 / GROUP_ROWS))
    every = flown if decided is None else decided.unionByName(flown)
    copies = (F.col("whole") + F.round("chance")).cast("long")
    return every.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix of its sources takes it, whatever its id."""
    keyed = docs.withColumn("__row", content_hash(docs))
    mix = mix_sources(keyed.select(F.col("__row").alias("doc_id"), "text", "source"))
    drawn = mix.groupBy(F.col("doc_id").alias("__row")).agg(F.sum("copies").alias("__copies"), F.count("*").alias("__rows"))
    # Equal rows share what was drawn for them.
    place = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    own = F.floor((F.col("__copies") + F.col("__rows") - place) / F.col("__rows")).cast("int")
    taken = keyed.join(drawn.where("__copies > 0"), "__row").withColumn("__own", own).where("__own > 0")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("__own"))).alias("__copy")).drop("__copy")


def mixed_documents_query(spark, tables_dir: str) -> DataFrame:
    """Words the mix takes from every document, with its source's size and target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
