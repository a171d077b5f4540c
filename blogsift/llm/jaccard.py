"""Near-duplicate texts: an exact Jaccard join on word n-grams by parity sketches.

A text is the set of its distinct runs of ``ngram`` words. Its parity sketch
hashes every run to one of P wide cells and XORs it in; each run in which two
sets differ changes one cell at most, so the number of cells that differ never
exceeds the size of their symmetric difference. Two sets of similarity s whose
smaller one has h runs differ in at most h(1-s)/s runs. With that many cells
and a few more, some cells must be equal (pigeonhole), so texts are joined on
single cells, separately for each band of set sizes. Candidates pass a short
bit sketch with the same bound, and then the sets themselves are compared.

Equal sets count as one node from the start, and each cell's texts are first
compared only with one pivot. Where they have not all ended up in one component,
each is compared with a few that have similar sketches. All pairs are looked at
only between the components that are still apart in a cell, so groups of copies
cost rows in proportion to their size and still no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogsift.llm.components import connected_components
from blogsift.llm.words import hash_words, mix, window_hashes
from blogsift.workspace import job_dir, load_table, ship_package, write_table

#: Ratio of the largest to the smallest size in a band, before its overlap with the next.
_BAND = 1.5
_BIT_WORDS = 16
_LEVELS = 12
#: How often, and in how many orders each time, neighbours are compared before all pairs that are left.
_TURNS, _ORDERS = 3, 4
_ROW_KEY = "__row_key"


@dataclass(frozen=True)
class Likeness:
    """Texts are linked when 100 * |A and B| >= percent * |A or B|, over runs of ``ngram`` words."""

    ngram: int
    percent: int

    def bands(self, size: int) -> Iterator[tuple[int, int, int]]:
        """The bands that a set of ``size`` runs belongs to.

        With each, the most runs in which linked sets there differ, and a
        number of cells that few sets there leave empty.

        Two sets that can be linked are both in the band of the smaller one,
        which also holds the larger sets that it can be linked with.
        """
        last = int(math.log(size) / math.log(_BAND))
        for band in range(max(last - 1, 0), last + 2):
            low = math.ceil(_BAND**band)
            high = math.ceil(_BAND ** (band + 1)) - 1
            if low <= size <= high * 100 // self.percent:
                differing = high * (100 - self.percent) // self.percent
                cells = 1.1 * (differing + 1)
                empty = cells * math.exp(-low / cells)
                yield band, differing, int(empty + 3 * math.sqrt(empty))


def ngram_set(text: bytes | None, ngram: int) -> np.ndarray:
    """Distinct hashes of the runs of ``ngram`` words, A-Z lower-cased; shorter texts are one run."""
    hashes = hash_words((text or b"").lower().split())
    if 0 < len(hashes) < ngram:
        return mix(window_hashes(hashes, len(hashes)) + np.uint64(len(hashes)))
    return np.unique(window_hashes(hashes, ngram))


def cells(runs: np.ndarray, like: Likeness) -> np.ndarray:
    """Keys of the sketch cells on which a set is joined.

    Two sets that can be linked agree in more than ``spare`` cells of a level.
    Should all of those be empty in both, both have more than ``spare`` empty
    cells there, and the next level deals the runs out anew.
    """
    keys = []
    for band, differing, spare in like.bands(len(runs)):
        n_cells = differing + 1 + spare
        for level in range(_LEVELS):
            dealt = mix(runs + np.uint64(0x1000193 * (level + 1)))
            at = (dealt % np.uint64(n_cells)).astype(np.int64)
            order = np.argsort(at, kind="stable")
            at = at[order]
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            parity = np.bitwise_xor.reduceat(mix(dealt ^ np.uint64(0x5BD1E995))[order], first)
            keys.append(mix(parity + at[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                            + np.uint64((band * _LEVELS + level) * 0x632BE59BD9B4E019 % (1 << 64))))
            if n_cells - len(first) <= spare:
                break
    return np.concatenate(keys)


def bit_sketch(runs: np.ndarray) -> np.ndarray:
    """Parity of the runs dealt to 1,024 bits, as 16 long values."""
    counts = np.bincount((mix(runs + np.uint64(77)) % np.uint64(64 * _BIT_WORDS)).astype(np.int64),
                         minlength=64 * _BIT_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _node(runs: np.ndarray) -> int:
    """One value for a set, the same for equal sets."""
    both = np.bitwise_xor.reduce(runs, keepdims=True) + mix(runs).sum(keepdims=True)
    return int(mix(both).view(np.int64)[0])


def _node_rows(like: Likeness):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(text, like.ngram) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([bit_sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                 pa.array([cells(s, like).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "row_key", "n_runs", "node", "bits", "cells"],
            )
        pa.default_memory_pool().release_unused()  # the worker goes on to other stages

    return run


def _similar_rows(like: Likeness):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for texts in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()):
                one, two = (ngram_set(text, like.ngram) for text in texts)
                common = len(np.intersect1d(one, two, assume_unique=True))
                similar.append(100 * common >= like.percent * (len(one) + len(two) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))
        pa.default_memory_pool().release_unused()

    return run


def _may_link(like: Likeness, a: str, b: str) -> Column:
    """False where sizes or bit sketches rule a link out (columns n_a, bits_a, n_b, bits_b)."""
    n_a, n_b, bits_a, bits_b = (F.col(f"{c}_{side}") for c in ("n", "bits") for side in (a, b))
    differing = sum((F.bit_count(bits_a[i].bitwiseXOR(bits_b[i])) for i in range(_BIT_WORDS)), F.lit(0))
    return (
        (100 * F.least(n_a, n_b) >= like.percent * F.greatest(n_a, n_b))
        & (differing * (100 + like.percent) <= (100 - like.percent) * (n_a + n_b))
    )


def _verified(pairs: DataFrame, holders: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough; ``holders`` has a text for each node.

    Texts are sent to their pairs, and not the sets: a compressed text takes less than half the room of its hashes.
    """
    one, two = (holders.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _similar_rows(like), "a long, b long"
    )


def _neighbours(cells_left: DataFrame, turn: int) -> DataFrame:
    """Pairs of texts of one cell but different components that have similar sketches, a few for each text.

    In several orders, each text is paired with the one before it, and with the
    last one before it that belongs to the cell's most frequent component.
    """
    fields = ("node", "component", "n", "bits")
    here = F.struct(*fields)
    rows = cells_left.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("cell", "component")))
    main = F.max_by("component", F.struct("size", "component")).over(Window.partitionBy("cell"))
    rows = rows.withColumn("main", F.when(F.col("component") == main, here))
    before = []
    for k in range(_ORDERS):
        word = F.col("bits")[turn * _ORDERS + k]
        order = Window.partitionBy("cell").orderBy(word.desc() if k % 2 else word, "node")
        before += [F.lag(here).over(order), F.last("main", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))]
    found = rows.select(*[F.col(c).alias(f"{c}_a") for c in fields], F.array(*before).alias("others"))
    return found.withColumn("other", F.explode(F.array_distinct("others"))).where("other IS NOT NULL AND other.component != component_a").select(
        *[f"{c}_a" for c in fields], *[F.col(f"other.{c}").alias(f"{c}_b") for c in fields]
    )


def near_duplicates(documents: DataFrame, work_dir: str, like: Likeness) -> DataFrame:
    """Per row of ``documents``: doc_id, row_key, n_runs, component and component_id.

    ``component`` is the same number for all rows that links connect and
    ``component_id`` the smallest doc_id among them. ``row_key`` is a hash of
    doc_id and text. Null and empty texts have no runs and are linked with nothing.
    Repeated rows are linked with each other. A null doc_id gets the smallest
    id of its component. Other columns are ignored. ``work_dir`` is a new
    shared folder for intermediate tables.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )
    rows = write_table(
        texts.mapInArrow(
            _node_rows(like),
            "doc_id long, row_key long, n_runs long, node long, bits array<long>, cells array<long>",
        ),
        f"{work_dir}/nodes",
    )
    nodes = rows.where("node IS NOT NULL")

    # Cells that hold more than one set, each row with the cell's smallest node as pivot.
    in_cell = Window.partitionBy("cell")
    shared = write_table(
        nodes.select("node", F.explode("cells").alias("cell")).select(
            "*", F.min("node").over(in_cell).alias("pivot"), F.max("node").over(in_cell).alias("last")
        ).where("pivot < last").select("cell", "node", "pivot").distinct(),
        f"{work_dir}/cells",
    )
    holder = nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"))
    sketches = nodes.select("node", "n_runs", "bits").dropDuplicates(["node"])
    side = {
        s: sketches.select(F.col("node").alias(s), F.col("n_runs").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}"))
        for s in "ab"
    }

    def links(likely: DataFrame, name: str) -> DataFrame:
        members = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        # As a written table its size is known, so Spark shuffles the texts only where it is too large to send.
        held = write_table(holder.select("node", "row_key").join(members, "node"), f"{work_dir}/{name}-texts")
        holders = texts.select("row_key", "text").join(held, "row_key").select("node", "text")
        return write_table(_verified(likely, holders, like), f"{work_dir}/{name}-links")

    with_pivot = write_table(
        shared.where("pivot < node").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
        .join(side["a"], "a").join(side["b"], "b").where(_may_link(like, "a", "b")).select("a", "b"),
        f"{work_dir}/first-pairs",
    )
    first = links(with_pivot, "first")
    grouped = connected_components(first, f"{work_dir}/first")

    # What the pivots left open: cells whose other texts are not all in one component.
    def open_cells(grouped: DataFrame) -> DataFrame:
        placed = shared.where("pivot < node").join(grouped, "node", "left").select(
            "cell", "node", F.coalesce("component", "node").alias("component")
        )
        return placed.select(
            "*", F.min("component").over(in_cell).alias("low"), F.max("component").over(in_cell).alias("high")
        ).where("low < high").select("cell", "node", "component").join(
            sketches.select("node", F.col("n_runs").alias("n"), "bits"), "node"
        )

    # Few texts beside each other in the order of their sketches are compared first. In a large group
    # that joins most texts, so that hardly any pairs are left to look at one by one.
    edges, compared = first, with_pivot
    for turn in range(_TURNS):
        near = write_table(
            _neighbours(open_cells(grouped), turn).where(_may_link(like, "a", "b"))
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
            .join(compared, ["a", "b"], "left_anti"),
            f"{work_dir}/near-pairs-{turn}",
        )
        if near.isEmpty():
            break
        compared = compared.unionByName(near)
        edges = edges.unionByName(links(near, f"near-{turn}"))
        grouped = connected_components(edges, f"{work_dir}/near-{turn}")

    left = write_table(open_cells(grouped), f"{work_dir}/open-cells")
    x, y = (left.select("cell", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "component", "n", "bits")]) for s in "ab")
    rest = write_table(
        x.join(y, "cell").where(
            (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b"))
            & _may_link(like, "a", "b")
        ).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct().join(compared, ["a", "b"], "left_anti"),
        f"{work_dir}/rest-pairs",
    )
    edges = edges.unionByName(links(rest, "rest"))
    components = connected_components(edges, f"{work_dir}/all")

    placed_nodes = holder.join(components, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component")
    )
    least = placed_nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = placed_nodes.join(least, "component").select("node", "component", "component_id")
    return rows.select("doc_id", "row_key", "n_runs", "node").join(ids, "node", "left").select(
        "doc_id", "row_key", "n_runs", F.coalesce("component", "row_key").alias("component"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def one_of_each(documents: DataFrame, work_dir: str, like: Likeness) -> DataFrame:
    """``documents`` with one row for each group of near duplicates: that with the smallest doc_id.

    Rows without an id stay only where their group has no other. Repeated rows
    are reduced to one, also where the text is null or empty.
    """
    last = F.lit((1 << 63) - 1)
    found = write_table(
        near_duplicates(documents, work_dir, like).select("doc_id", "row_key", "component"), f"{work_dir}/found"
    )
    groups = found.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"),
        F.min_by("row_key", F.struct(F.coalesce("doc_id", last), "row_key")).alias("first"),
    ).where("size > 1")
    # Only the keys of rows that go, and of repeated ones, are looked up. There are few, and as a written table
    # their size is known, so Spark sends them to the texts and leaves those where they are.
    looked_up = write_table(
        found.join(groups, "component").groupBy(F.col("row_key").alias(_ROW_KEY), "first").count()
        .select(_ROW_KEY, (F.col(_ROW_KEY) == F.col("first")).alias("stays"), "count").where("count > 1 OR NOT stays"),
        f"{work_dir}/looked-up",
    )
    keyed = documents.withColumn(_ROW_KEY, F.xxhash64("doc_id", F.col("text").cast("binary")))
    repeated = keyed.join(looked_up.where("stays"), _ROW_KEY, "left_semi").dropDuplicates([_ROW_KEY])
    return keyed.join(looked_up, _ROW_KEY, "left_anti").unionByName(repeated).drop(_ROW_KEY)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, at 85 % of distinct four-word runs in common."""
    found = near_duplicates(
        load_table(spark, data_dir, "documents"), job_dir(spark, "near_duplicates"), Likeness(ngram=4, percent=85)
    )
    return found.select("doc_id", F.col("n_runs").alias("n_shingles"), "component_id")
