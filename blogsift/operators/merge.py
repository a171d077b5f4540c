"""Latest-version reduction per key and idempotent merges into a stored table.

``latest_per_key`` keeps one row per key with a single aggregation: ``max`` of
a struct whose leading fields are the ordering columns. The aggregate runs
partially on the map side, so a key repeated millions of times (a re-crawled
hot post) is reduced to one row per partition before it is shuffled.

``merge_into`` applies a batch to a table kept as immutable snapshots plus a
merge log. The reduction it applies is associative and commutative, so the
order of batches does not matter. The log names the files that were merged, so
re-running a merge on the same input changes nothing, and files added to a
table since then are merged on their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

_FILE = "__source_file"


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    extra_aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per ``key``: the row that is greatest in ``order`` (nulls lowest).

    Columns not in ``order`` follow as further tie-breakers, so exact copies
    collapse to one row and the result does not depend on row order.
    ``extra_aggs`` adds named aggregates over each key's rows.
    """
    extra_aggs = extra_aggs or {}
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__best")
    aggs = [best] + [agg.alias(name) for name, agg in extra_aggs.items()]
    reduced = df.groupBy(key).agg(*aggs)
    kept = [F.col(f"__best.{c}").alias(c) for c in df.columns if c != key]
    return reduced.select(key, *kept, *extra_aggs.keys())


def _log_path(target_dir: str) -> str:
    return f"{target_dir.rstrip('/')}/_merge_log"


def _read_log(spark: SparkSession, target_dir: str) -> list:
    try:
        log = spark.read.parquet(_log_path(target_dir))
    except AnalysisException:
        return []
    # One row per merge: bounded by the number of merges, not the data.
    return log.select("seq", "snapshot").distinct().collect()


def current_table(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The latest snapshot of a merged table, or None when nothing was merged yet."""
    log = _read_log(spark, target_dir)
    if not log:
        return None
    latest = max(log, key=lambda r: r.seq)
    return spark.read.parquet(latest.snapshot)


def merge_into(
    target_dir: str,
    batch: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    prepare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge the rows of ``batch``'s new files into the table at ``target_dir`` and return the new table.

    ``batch`` is a table as read from files that are added and never changed.
    ``prepare`` turns its rows into table rows; ``combine`` reduces the union
    of table rows to one row per key and must be associative and commutative.
    The new snapshot is written first and the log entry after it, so a stop
    between the two leaves the previous snapshot current and a re-run redoes
    the merge.
    """
    spark = batch.sparkSession
    log = _read_log(spark, target_dir)
    current = current_table(spark, target_dir)
    rows = batch.withColumn(_FILE, F.concat_ws(
        "|", "_metadata.file_path", F.col("_metadata.file_modification_time").cast("string")
    ))
    if log:
        merged_files = spark.read.parquet(_log_path(target_dir)).select(F.col("file").alias(_FILE))
        rows = rows.join(merged_files, _FILE, "left_anti")
    new_files = rows.select(F.col(_FILE).alias("file")).distinct()
    if log and new_files.isEmpty():
        return current
    added = prepare(rows.drop(_FILE))
    merged = combine(added if current is None else current.unionByName(added))
    seq = 1 + max((r.seq for r in log), default=0)
    snapshot = f"{target_dir.rstrip('/')}/snapshot-{seq:06d}-{uuid.uuid4().hex[:8]}"
    # Written before the log names the files, and read from the same files as the snapshot.
    entry = new_files.withColumns({"seq": F.lit(seq), "snapshot": F.lit(snapshot)}).coalesce(1).collect()
    merged.write.mode("errorifexists").parquet(snapshot)
    if not entry:  # an empty first batch still makes a table
        entry = [("", seq, snapshot)]
    spark.createDataFrame(entry, "file string, seq int, snapshot string").coalesce(1).write.mode("append").parquet(
        _log_path(target_dir)
    )
    return spark.read.parquet(snapshot)
