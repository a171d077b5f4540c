"""Global ordering without gathering rows in one task.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves the
whole table into a single partition. These helpers instead range-partition the
rows by the sort key, sort inside each partition, and number rows with
``monotonically_increasing_id`` (partition index in the high bits, position in
the low bits). The numbered rows are checkpointed once, so the per-partition
totals and the rows come from the same materialised partitioning; only one
row per partition reaches the offset table, whose size is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blogsift.workspace import ensure_checkpoint_dir

_MID = "__mid"
_PID = "__range_pid"
_OFFSET = "__partition_offset"
_LOW_BITS = 33


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _numbered(df: DataFrame, order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """Range-partitioned, sorted rows with partition id and 1-based local position.

    Reliable checkpointing (to ``spark.checkpoint.dir``) pins the partition
    boundaries: a recomputation after a lost executor reads the same files.
    """
    n = _num_partitions(df, num_partitions)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    mask = (1 << _LOW_BITS) - 1
    return ranged.withColumn(_PID, F.shiftright(F.col(_MID), _LOW_BITS)).withColumn(
        "__local", F.col(_MID).bitwiseAND(F.lit(mask)) + F.lit(1)
    ).drop(_MID)


def _offsets(numbered: DataFrame, total: Column) -> DataFrame:
    totals = numbered.groupBy(_PID).agg(total.alias("__part_total"))
    # One row per partition; the window over them is bounded by the partition count.
    return totals.select(
        _PID,
        F.coalesce(
            F.sum("__part_total").over(
                Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFFSET),
    )


def with_global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order`` over the whole DataFrame.

    ``order`` should be a total order (end it with a key) so positions are
    deterministic.
    """
    numbered = _numbered(df, order, num_partitions)
    offsets = _offsets(numbered, F.count(F.lit(1)))
    joined = numbered.join(F.broadcast(offsets), _PID, "inner")
    return joined.withColumn(out, F.col(_OFFSET) + F.col("__local")).drop(
        _PID, _OFFSET, "__local"
    )


def with_running_sums(df: DataFrame, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` by its sum over all rows up to this one in ``order`` (a total order)."""
    numbered = _numbered(df, order, None)
    # One row per partition; the window over them is bounded by the partition count.
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    before = numbered.groupBy(_PID).agg(*[F.sum(c).alias(f"__{c}") for c in columns]).select(
        _PID, *[F.coalesce(F.sum(f"__{c}").over(earlier), F.lit(0)).alias(f"__{c}") for c in columns]
    )
    here = Window.partitionBy(_PID).orderBy("__local").rowsBetween(Window.unboundedPreceding, 0)
    summed = numbered.withColumns({c: F.sum(c).over(here) for c in columns}).join(F.broadcast(before), _PID)
    return summed.withColumns({c: F.col(c) + F.col(f"__{c}") for c in columns}).select(*df.columns)


# Accuracy of the sketch that proposes values near a quantile.
SKETCH = 10_000


def exact_quantile(
    df: DataFrame, col: str, numerator: int = 98, denominator: int = 100
) -> DataFrame:
    """Exact lower quantile of ``col`` at p = numerator / denominator.

    With the n non-null values sorted ascending, returns one row ``(n, limit)``
    where ``limit`` is the value at 1-based rank ceil(p * n), computed with
    integer arithmetic so no rounding moves the rank.

    No values are sorted or ranked. A quantile sketch proposes one value just
    below and one just above the rank. Counting the rows around both shows that
    one of them is the answer, or leaves a range some thousand times smaller for
    the next step. ``df`` is read twice a step, so it should be durable.
    """
    inside = df.select(F.col(col).cast("double").alias("v")).where("v IS NOT NULL")
    total = n = inside.count()
    rank = max(1, -(-total * numerator // denominator))
    limit, v = None, F.col("v")
    while limit is None and n:
        near = [min(1.0, max(0.0, rank / n + side / SKETCH)) for side in (-2, 2)]
        low, high = inside.agg(F.percentile_approx("v", near, SKETCH)).first()[0]
        under_low, to_low, under_high, to_high = inside.agg(
            *[F.count_if(c) for c in (v < low, v <= low, v < high, v <= high)]
        ).first()
        if under_low < rank <= to_low:
            limit = low
        elif under_high < rank <= to_high:
            limit = high
        elif rank <= under_low:
            inside, n = inside.where(v < low), under_low
        elif rank <= under_high:
            inside, n, rank = inside.where((v > low) & (v < high)), under_high - to_low, rank - to_low
        else:
            inside, n, rank = inside.where(v > high), n - to_high, rank - to_high
    return df.sparkSession.createDataFrame([(total, limit)], "n long, limit double")


def dense_index(
    values: DataFrame,
    order: Sequence[Column],
    out: str = "index",
    num_partitions: int | None = None,
) -> DataFrame:
    """0-based index over the rows of ``values`` (distinct keys) in ``order``."""
    ranked = with_global_row_number(values, order, out="__pos", num_partitions=num_partitions)
    return ranked.withColumn(out, (F.col("__pos") - 1).cast("int")).drop("__pos")
