"""Packing of documents into training sequences by cutting-stock column generation.

Documents are tokenized once. One that is longer than a sequence gives as many
whole sequences as it fills, and a rest. How the pieces share sequences is a
cutting-stock problem over the histogram of their lengths: a linear program
over patterns (which lengths fill one sequence), whose patterns a knapsack
dynamic program finds as they are needed. The rounded patterns say how many
sequences of each kind there are; pieces, ranked by length, take their places
in them. Only the histogram, whose size is fixed, reaches Spark's driver.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blogsift.operators.ranking import with_global_row_number
from blogsift.workspace import job_dir, load_table, ship_package, write_table

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Lengths are planned in steps of this many tokens.
STEP = 8

_CACHED_WORDS = 600_000
_ENCODED_WORDS = 2_000
_SLICE_BYTES = 2_000_000


class _Known(dict):
    """Ids of words: the first ones seen, to a fixed number, and in ``rest`` those of the texts at hand."""

    rest: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        return self.rest[word]


class WordTokenizer:
    """Token ids of texts, word by word, as little-endian 32-bit values.

    For tokenizers that lower-case, drop white space and never join text
    across it. Every distinct word is encoded once for many texts; the first
    ones, to a fixed number, are kept for later calls.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            self._tokenizer = Tokenizer.from_str(file.read())
        self._known = _Known()

    def _encode(self, texts: list[bytes]) -> Iterator[bytes]:
        # A few at a time: what the tokenizer returns takes far more room than the ids.
        for first in range(0, len(texts), _ENCODED_WORDS):
            part = [t.decode() for t in texts[first : first + _ENCODED_WORDS]]
            for found in self._tokenizer.encode_batch_fast(part, add_special_tokens=False):
                yield np.array(found.ids, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Make all of these words known. ASCII words that differ in case or in final stops share one encoding."""
        known = self._known
        found = known.rest = {}
        cores = {}
        for word in words.difference(known):
            core = word.lower().rstrip(b".,") if word.isascii() else word
            cores[word] = core if core[-1:].isalnum() else word
        ends = {word[len(core) :] for word, core in cores.items()}
        new = list(ends.union(cores.values()).difference(known))
        found.update(zip(new, self._encode(new)))
        for word, core in cores.items():
            if word != core:
                found[word] = known[core] + known[word[len(core) :]]
        if len(known) < _CACHED_WORDS:
            known.update(found)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [t.split() for t in texts]
        self._learn(set().union(*split))
        ids = self._known.__getitem__
        # "<|" may begin the name of a special token, which can span words.
        return [next(self._encode([t])) if b"<|" in t else b"".join(map(ids, words)) for t, words in zip(texts, split)]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, a few megabytes at a time; only those are copied out of Arrow's memory."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or b"")
        size += len(part[-1])
        if size >= _SLICE_BYTES:
            yield part
            part, size = [], 0
    yield part


def _piece_rows(path: str, size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = END_ID.to_bytes(4, "little")
        # A worker serves many stages; what Arrow kept for an earlier one is not needed here.
        pa.default_memory_pool().release_unused()
        for batch in batches:
            rows, doc_ids = [], iter(batch["doc_id"].to_pylist())
            for texts in _slices(batch["text"]):
                for ids, doc_id in zip([i + end for i in _tokenizer(path).encode(texts)], doc_ids):
                    total = len(ids) // 4
                    for start in range(0, total, size):
                        piece = ids[4 * start : 4 * (start + size)]
                        rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    return run


def _best_pattern(value: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable multiset of sizes that fits, as counts."""
    best = np.zeros(room + 1)
    took = np.full(room + 1, -1)
    for space in range(1, room + 1):
        fit = np.searchsorted(sizes, space, side="right")
        best[space], took[space] = best[space - 1], -1
        if fit:
            worth = value[:fit] + best[space - sizes[:fit]]
            top = int(worth.argmax())
            if worth[top] > best[space] + 1e-12:
                best[space], took[space] = worth[top], top
    counts, space = np.zeros(len(sizes), np.int64), room
    while space > 0:
        if took[space] < 0:
            space -= 1
        else:
            counts[took[space]] += 1
            space -= int(sizes[took[space]])
    return float(best[room]), counts


def _relaxed(sizes: np.ndarray, demand: np.ndarray, room: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often each is used in the linear program's optimum."""
    patterns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand
    for _ in range(60 * len(sizes)):
        value, counts = _best_pattern(inverse.sum(axis=0), sizes, room)
        if value <= 1 + tolerance:
            break
        change = inverse @ counts
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        used = np.maximum(used - step * change, 0)
        used[out] = step
        patterns[:, out] = counts
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return patterns.astype(np.int64), used


def plan(histogram: dict[int, int], room: int, tolerance: float = 1e-4) -> list[tuple[int, dict[int, int]]]:
    """How often to use which pattern (length -> count) so that every piece has a place.

    Rounds the linear program's solution down and fills what is left over by
    first-fit decreasing; that rest has at most a few pieces per pattern.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    left = np.array([histogram[s] for s in sizes.tolist()])
    patterns, used = _relaxed(sizes, left.astype(float), room, tolerance)
    chosen: Counter = Counter()
    for column, times in zip(patterns.T, np.floor(used + 1e-6).astype(np.int64)):
        need = column > 0
        times = int(min(times, (left[need] // column[need]).min()))
        if times > 0:
            chosen[tuple(column.tolist())] += times
            left = left - times * column
    while left.sum():
        column, space = np.zeros_like(left), room
        for i in range(len(sizes) - 1, -1, -1):
            column[i] = min(left[i], space // sizes[i])
            space -= column[i] * sizes[i]
        times = int((left[column > 0] // column[column > 0]).min())
        chosen[tuple(column.tolist())] += times
        left = left - times * column
    return [
        (times, {int(s): int(c) for s, c in zip(sizes, column) if c}) for column, times in sorted(chosen.items())
    ]


def _places(spark: SparkSession, patterns: list[tuple[int, dict[int, int]]]) -> DataFrame:
    """Per length: arrays of the ranges of ranks that each pattern takes (bounded by the lengths planned)."""
    taken: Counter = Counter()
    ranges: dict[int, list] = {}
    first = 0
    for times, column in patterns:
        slot = 0
        for size, count in sorted(column.items(), reverse=True):
            ranges.setdefault(size, []).append((taken[size], taken[size] + times * count, count, first, slot))
            taken[size] += times * count
            slot += count
        first += times
    return spark.createDataFrame(
        [(size, found) for size, found in ranges.items()],
        "steps int, ranges array<struct<low:long,high:long,per:long,first:long,slot:long>>",
    )


def pack(documents: DataFrame, work_dir: str, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Places for all pieces of all documents in sequences of at most ``size`` tokens.

    Returns per piece: doc_id, start (the document's ids before it), length,
    ids_crc32, doc_tokens, sequence_id and offset. Pieces of a sequence follow
    each other without gaps. Null and empty texts are a single end id; repeated
    rows are packed each on their own. Other columns are ignored. ``work_dir``
    is a new shared folder; ``tokenizer`` is a file that workers can read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    pieces = write_table(
        documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
            _piece_rows(tokenizer, size),
            "doc_id long, start long, length long, ids_crc32 long, doc_tokens long",
        ),
        f"{work_dir}/pieces",
    ).withColumn("steps", F.ceil(F.col("length") / STEP).cast("int"))
    histogram = {r["steps"]: r["count"] for r in pieces.groupBy("steps").count().collect()}
    places = _places(spark, plan(histogram, size // STEP))
    before, ahead = 0, []
    for steps in sorted(histogram):
        ahead.append((steps, before))
        before += histogram[steps]
    ranked = with_global_row_number(pieces, [F.col(c) for c in ("steps", "doc_id", "start", "ids_crc32")], "place")
    # Both tables have one row per planned length: at most size / STEP.
    known = places.join(spark.createDataFrame(ahead, "steps int, before long"), "steps")
    at = F.filter("ranges", lambda r: (r["low"] <= F.col("rank")) & (F.col("rank") < r["high"]))[0]
    placed = ranked.join(F.broadcast(known), "steps").withColumn(
        "rank", F.col("place") - 1 - F.col("before")
    ).withColumn("at", at).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("at.first") + F.floor((F.col("rank") - F.col("at.low")) / F.col("at.per"))).alias("sequence_id"),
        (F.col("at.slot") + (F.col("rank") - F.col("at.low")) % F.col("at.per")).alias("slot"),
    )
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop("slot")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens.

    ``tokenizer`` defaults to the word-level BPE file in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    return pack(
        load_table(spark, data_dir, "documents"), job_dir(spark, "packing"),
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
