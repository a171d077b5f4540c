"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.workspace import write_table


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """Table (node, component) for every node of ``edges`` (long columns a, b).

    ``component`` is the smallest node of the component. Alternates large-star
    and small-star steps until no edge changes: each links the neighbours of a
    node to their minimum, so chains shrink quickly and a node with very many
    neighbours only costs rows, never one large group in memory. Every step is
    a table below ``work_dir``, which must be a new shared folder.
    """

    def linked_to_least(rows: DataFrame) -> DataFrame:
        """For rows (a, b): the pairs (b, least) and (a, least), least being the minimum of a and its b."""
        least = rows.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        near = rows.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return near.unionByName(least.select("a", F.col("least").alias("b")))

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())

    now = write_table(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
        f"{work_dir}/edges-0",
    )
    before, after, step = None, state(now), 0
    while after != before:
        step += 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()
        small = linked_to_least(large).where("a > b").distinct()
        now = write_table(small, f"{work_dir}/edges-{step}")
        before, after = after, state(now)
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
