"""Removal of long passages that also stand elsewhere in the corpus.

Every text is cut into blocks at places that its content alone determines, and
equal blocks are counted over the whole corpus. All of a copied passage's inner
blocks are cut alike wherever it stands, so they are found with one row per
block. Only at the ends of a passage do blocks differ; there the single windows
are compared.

In detail: each window of ``size`` words has a smallest seed (hash of half a
window). Neighbouring windows that share it form a block. Two equal windows
share their seed, so only blocks with the same seed need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogsift.llm.words import hash_words, mix, window_hashes
from blogsift.workspace import job_dir, load_table, ship_package, write_table

WINDOW_WORDS = 35

_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` values."""
    length = 1
    while length * 2 <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def blocks_of(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of one text: seed, content hash, first window and number of windows.

    Empty arrays where the text has no whole window.
    """
    if len(hashes) < size:
        none = np.empty(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    seed = (size + 1) // 2
    lowest = _sliding_min(window_hashes(hashes, seed), size - seed + 1)
    start = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
    count = np.diff(np.concatenate([start, [len(lowest)]]))
    # Sums of hashes times powers give the hash of any run of words by one subtraction.
    powers = np.cumprod(np.full(len(hashes) + 1, _MULTIPLIER))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
    end = start + count + size - 1
    # Align both ends by multiplying up to a common power, from the far end of the text.
    content = (sums[end] - sums[start]) * powers[len(hashes) - start]
    shift = np.uint64(pow(int(_MULTIPLIER), -len(hashes), 1 << 64))
    return lowest[start], mix(content * shift + count.astype(np.uint64)), start, count


def _block_rows(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for key, text in zip(batch["row_key"].to_pylist(), batch["text"].to_pylist()):
                found.append(blocks_of(hash_words((text or b"").split()), size))
                keys.append(np.full(len(found[-1][0]), key, np.int64))
            if keys:
                seed, content, start, count = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(seed.view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                    names=["row_key", "seed", "content", "start", "windows"],
                )

    return run


def _window_rows(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, starts, hashes, copies = [], [], [], []
            for key, text, blocks in zip(*(batch[c].to_pylist() for c in ("row_key", "text", "blocks"))):
                windows = window_hashes(hash_words((text or b"").split()), size).view(np.int64)
                for block in blocks:
                    at = np.arange(block["start"], block["start"] + block["windows"])
                    keys.append(np.full(len(at), key, np.int64))
                    starts.append(at.astype(np.int32))
                    hashes.append(windows[at])
                    copies.append(np.full(len(at), block["copies"], np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (keys, starts, hashes, copies)],
                    names=["row_key", "start", "window", "copies"],
                )

    return run


def covered_words(n_words: int, windows: np.ndarray, size: int) -> np.ndarray:
    """Mask of the words that lie in at least one of the windows (given by their starts)."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, windows, 1)
    np.add.at(edges, windows + size, -1)
    return np.cumsum(edges[:-1]) > 0


def _kept_rows(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                words = (text or b"").split()
                n_words.append(len(words))
                own = window_hashes(hash_words(words), size)
                _, which, times = np.unique(own, return_inverse=True, return_counts=True)
                starts = [np.flatnonzero(times[which] > 1)]
                starts += [np.arange(s["start"], s["start"] + s["windows"]) for s in spans or ()]
                gone = covered_words(len(words), np.unique(np.concatenate(starts)), size)
                n_removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if n_removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return run


def without_repeats(documents: DataFrame, work_dir: str, size: int = WINDOW_WORDS) -> DataFrame:
    """Texts without the words of any ``size``-word window that also starts elsewhere.

    Returns doc_id, n_words, n_removed and kept (the remaining words joined by
    one space), one row per row of ``documents``. Null and empty texts have no
    words. All occurrences of a repeated window go, the first included;
    repeated rows are repeats of each other. Other columns are ignored.
    ``work_dir`` is a new shared folder for intermediate rows.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )
    blocks = texts.select("row_key", "text").mapInArrow(
        _block_rows(size), "row_key long, seed long, content long, start int, windows int"
    )
    by_seed, by_content = Window.partitionBy("seed"), Window.partitionBy("seed", "content")
    # Both windows are met by one shuffle on the seed.
    repeated = write_table(
        blocks.withColumn("sharing", F.count(F.lit(1)).over(by_seed)).where("sharing > 1").select(
            "*",
            F.count(F.lit(1)).over(by_content).alias("copies"),
            F.row_number().over(by_content.orderBy("row_key", "start")).alias("copy"),
        ).drop("seed"),
        f"{work_dir}/blocks",
    )
    # A seed whose blocks are not all alike: compare the windows of one block of each kind.
    edge_blocks = repeated.where("copies < sharing AND copy = 1").groupBy("row_key").agg(
        F.collect_list(F.struct("start", "windows", "copies")).alias("blocks")
    )
    edge_windows = texts.select("row_key", "text").join(edge_blocks.hint("shuffle_hash"), "row_key").mapInArrow(
        _window_rows(size), "row_key long, start int, window long, copies long"
    )
    edges = edge_windows.withColumn(
        "times", F.sum("copies").over(Window.partitionBy("window"))
    ).where("copies = 1 AND times > 1").select("row_key", "start", F.lit(1).alias("windows"))
    spans = repeated.where("copies > 1").select("row_key", "start", "windows").unionByName(edges)
    by_row = spans.groupBy("row_key").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return texts.join(by_row.hint("shuffle_hash"), "row_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _kept_rows(size), "doc_id long, n_words long, n_removed long, kept string"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts before and after the removal of repeated passages, and a digest of the rest."""
    documents = load_table(spark, data_dir, "documents")
    return without_repeats(documents, job_dir(spark, "repeats")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
