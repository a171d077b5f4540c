"""Seed URL tables for a crawl: one URL per id of a half-open range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def seed_urls(spark: SparkSession, template: str, start: int, stop: int) -> DataFrame:
    """``(seed_id, url)`` for every id in [start, stop), with ``{}`` in ``template`` replaced by the id.

    Built with ``spark.range``, so a range of millions of blog ids is
    generated in parallel rather than listed on the driver.
    """
    if "{}" not in template:
        raise ValueError("template needs a {} placeholder for the id")
    prefix, suffix = template.split("{}", 1)
    ids = spark.range(start, stop).withColumnRenamed("id", "seed_id")
    return ids.select(
        "seed_id", F.concat(F.lit(prefix), F.col("seed_id").cast("string"), F.lit(suffix)).alias("url")
    )
