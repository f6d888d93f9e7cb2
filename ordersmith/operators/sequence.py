"""Dense sequences and prefix sums in a total order, without a one-task window.

``Window.orderBy`` with no partition key runs on a single task, and a window
partitioned by a business key puts a hot key in one task. Instead, rows are
range-partitioned on the ordering columns (a hot key spreads over several
partitions as long as the ordering columns go on varying), numbered inside
each partition, and shifted by the totals of all earlier partitions. The
per-partition totals table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.

The ordering columns must be unique per row. The numbered rows are
checkpointed to the shared ``spark.checkpoint.dir`` before they are read twice
(once to number, once to total): range bounds are sampled at run time, and two
evaluations of the same range exchange need not agree, so both passes must read
one stored copy. The result is then the same whatever the partitioning, and a
task recomputed after a lost executor reads the stored numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, order_cols: list[str], partitions: int | None) -> DataFrame:
    """Rows dealt by ranges of the ordering columns and numbered in order: ``__part``, and ``__mid`` within it."""
    return (
        df.repartitionByRange(_partitions(df, partitions), *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright("__mid", _PART_BITS))
        .checkpoint(eager=True)
    )


def prefix_sums(
    df: DataFrame,
    order_cols: list[str],
    weight: Column | None = None,
    name: str = "offset",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows before this one in
    ``order_cols`` order (exclusive prefix sum). With no weight each row counts 1,
    which gives a 0-based dense sequence."""
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    ranged = _ranged(df.withColumn("__w", F.coalesce(w, F.lit(0).cast("long"))), order_cols, partitions)
    if weight is None:
        index = F.col("__mid") - F.shiftleft(F.col("__part"), _PART_BITS)
        local = ranged.withColumn("__run", index + F.lit(1))
    else:
        within = Window.partitionBy("__part").orderBy("__mid").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local = ranged.withColumn("__run", F.sum("__w").over(within))
    totals = ranged.groupBy("__part").agg(F.sum("__w").alias("__total"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("__part", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__base"))
    return (
        local.join(F.broadcast(bases), "__part")
        .withColumn(name, F.col("__base") + F.col("__run") - F.col("__w"))
        .drop("__w", "__mid", "__part", "__run", "__base")
    )


def dense_sequence(df: DataFrame, order_cols: list[str], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """0-based position of each row in ``order_cols`` order, with no gaps."""
    return prefix_sums(df, order_cols, None, name, partitions)


def sequence_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    weight: Column | None = None,
    name: str = "offset",
    partitions: int | None = None,
) -> DataFrame:
    """Exclusive prefix sum of ``weight`` restarting at every group, in
    ``order_cols`` order within the group. A hot group is split across range
    partitions; the group's start is joined back by key (a skewed join that
    adaptive execution splits), never computed by a per-group window."""
    summed = prefix_sums(df, group_cols + order_cols, weight, "__global", partitions)
    starts = summed.groupBy(*group_cols).agg(F.min("__global").alias("__start"))
    return (
        summed.join(starts, group_cols)
        .withColumn(name, F.col("__global") - F.col("__start"))
        .drop("__global", "__start")
    )


def carry_forward(df: DataFrame, order_cols: list[str], columns: list[str], partitions: int | None = None) -> DataFrame:
    """Fill nulls of ``columns`` with the last value before them in ``order_cols``
    order, each column by itself; what stands before the first value stays null."""
    ranged = _ranged(df, order_cols, partitions)
    so_far = Window.partitionBy("__part").orderBy("__mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = ranged.groupBy("__part").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("__mid"))).alias(c) for c in columns])
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("__part", *[F.last(c, ignorenulls=True).over(before).alias(f"__before_{c}") for c in columns])
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"__before_{c}")) for c in columns}
    joined = ranged.join(F.broadcast(carried), "__part")
    return joined.select(*[filled.get(c, F.col(c)).alias(c) for c in df.columns])
