"""Running repeat counts of identical comments per author, as a stateful stream.

The comment table is read as a file stream; a streaming aggregation keeps, per
distinct (comment_content, author), the number of rows seen (no watermark: no
row is ever late). Each micro-batch emits the counts it changed (update mode)
into a new folder under its batch id, so the latest emitted count of every
pair equals a batch count over everything read, across restarts from the
checkpoint; a replayed batch only repeats identical rows. For large state, run the session with the
RocksDB state store provider.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMENT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("comment_content", T.StringType()),
        T.StructField("published_date", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def repeat_count_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming counts per (comment_content, author) over non-null contents."""
    reader = spark.readStream.schema(COMMENT_TABLE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    comments = reader.parquet(source_dir)
    return (
        comments.filter(F.col("comment_content").isNotNull())
        .groupBy("comment_content", "author")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def run_repeat_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every comment file not yet seen and emit the updated counts, then stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a second attempt with the same rows; readers
        # take the latest batch per pair, so a repeat changes nothing.
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(
            f"{out_dir}/updates/batch={batch_id}/attempt={uuid.uuid4().hex}"
        )

    counts = repeat_count_stream(spark, source_dir, file_glob, max_files_per_trigger)
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest emitted count of every pair."""
    try:
        updates = spark.read.parquet(f"{out_dir}/updates")
    except AnalysisException:
        return spark.createDataFrame([], "comment_content string, author string, count bigint")
    latest = updates.select("comment_content", "author", "batch_id", "count").groupBy("comment_content", "author").agg(
        F.max(F.struct("batch_id", "count")).alias("__l")
    )
    return latest.select("comment_content", "author", F.col("__l.count").alias("count"))
