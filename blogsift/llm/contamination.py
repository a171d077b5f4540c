"""Benchmark items that stand in training texts.

The items form a BM25 index. Every passage of every text is a query against
it, and all items whose score reaches a share of their highest possible score
are retrieved; the index skips blocks of items that cannot reach it (block-max
WAND). A retrieved item counts as a leak if enough of the word triples of both
its question and its answer stand in the passage. A short one may also have one
changed word, which can take all of its triples.

Only the benchmark is sent to the tasks, in slices of limited size; texts are
read once for each slice and never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.workspace import load_table, ship_package

#: Share of an item's own BM25 score that a passage must reach.
LEAST_SCORE = 0.6
#: Share of the word triples of question and of answer that a passage must hold.
LEAST_OVERLAP = 0.5
#: Items of fewer words are too short to tell a leak from chance and are left out.
LEAST_WORDS = 5
#: Largest text of the items that are indexed at once.
SLICE_CHARS = 16_000_000

#: With fewer words than this, one changed word can take more than half of the triples.
_LEAST_TRIPLED = 8
_BLOCK = 16
_K1, _B = 1.2, 0.75
#: Least share of an item's score that its rare terms hold beyond what LEAST_SCORE leaves open.
_RARE_SHARE = 0.3

_TO_SPACE = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text without ASCII punctuation; case does not count in any alphabet."""
    # Bytes that are no UTF-8 stay as they are.
    folded = text.decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
    return folded.translate(_TO_SPACE).split()


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's question and answer: the answer is its last line, or else its last sentence."""
    parts = re.split(r"\n+", text.strip())
    if len(parts) == 1:
        parts = re.split(r"(?<=[.?!])\s+", parts[0])
    return " ".join(parts[:-1]) or parts[0], parts[-1]


class BenchmarkIndex:
    """BM25 weights of items, scaled so that an item scores 1 against itself."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(i, text, words_of(text.encode())) for i, text in items]
        split = [x for x in split if len(x[2]) >= LEAST_WORDS]
        self.item_ids = [i for i, _, _ in split]
        self.passage = 2 * max((len(w) for _, _, w in split), default=1)
        counts = [Counter(words) for _, _, words in split]
        spread = Counter(word for c in counts for word in c)
        self.ids = {word: k for k, word in enumerate(sorted(spread))}
        mean = sum(len(w) for _, _, w in split) / max(len(split), 1)
        self.terms, self.weights = [], []
        rare = np.zeros(len(self.ids) + 1, bool)
        for count, (_, _, words) in zip(counts, split):
            length = _K1 * (1 - _B + _B * len(words) / mean)
            terms = np.array([self.ids[t] for t in count])
            weights = np.array([
                math.log(1 + (len(split) - spread[t] + 0.5) / (spread[t] + 0.5)) * n * (_K1 + 1) / (n + length)
                for t, n in count.items()
            ])
            weights /= weights.sum()
            # An item can only reach the threshold with some of its heaviest terms.
            order = np.argsort(-weights)
            held = np.cumsum(weights[order])
            rare[terms[order[: int(np.searchsorted(held, 1 - LEAST_SCORE + _RARE_SHARE)) + 1]]] = True
            self.terms.append(terms)
            self.weights.append(weights)
        self.rare = rare
        n_blocks = -(-len(split) // _BLOCK)
        self.block_max = np.zeros((len(self.ids) + 1, max(n_blocks, 1)), np.float32)
        self.least_rare = np.full(max(n_blocks, 1), np.inf, np.float32)
        for k, (terms, weights) in enumerate(zip(self.terms, self.weights)):
            known = rare[terms]
            block = k // _BLOCK
            at = terms[known]
            self.block_max[at, block] = np.maximum(self.block_max[at, block], weights[known])
            self.least_rare[block] = min(self.least_rare[block], LEAST_SCORE - weights[~known].sum() - 1e-5)
        self.parts = [tuple(self.word_ids(words_of(p.encode())) for p in question_and_answer(text)) for _, text, _ in split]

    def word_ids(self, words: list[bytes]) -> np.ndarray:
        """Term numbers of words; the number after the last term stands for all others."""
        return np.fromiter(map(self.ids.get, words, repeat(len(self.ids))), np.int64, len(words))

    def _triples(self, ids: np.ndarray) -> np.ndarray:
        size = len(self.ids) + 1
        if len(ids) < 3:
            ids = np.concatenate([ids, np.full(3 - len(ids), size - 1)]) if len(ids) else ids
            return np.array([-1 - ids[0] * size - ids[1]]) if len(ids) else np.empty(0, np.int64)
        return np.unique((ids[:-2] * size + ids[1:-1]) * size + ids[2:])

    def _overlap(self, part: np.ndarray, passage: np.ndarray, triples: np.ndarray, pairs: np.ndarray) -> float:
        if not len(part):
            return 1.0
        share = float(np.isin(self._triples(part), pairs if len(part) < 3 else triples).mean())
        if share < LEAST_OVERLAP and 3 <= len(part) < _LEAST_TRIPLED:
            words = self._words_in_place(part, passage)
            if words >= len(part) - 1:
                return words / len(part)
        return share

    @staticmethod
    def _words_in_place(part: np.ndarray, passage: np.ndarray) -> int:
        """Most words of the part that stand in the passage at their distances from each other."""
        padded = np.pad(passage, len(part), constant_values=-1)
        return int((np.lib.stride_tricks.sliding_window_view(padded, len(part)) == part).sum(axis=1).max())

    def leaks(self, texts: list[bytes | None]) -> Iterator[tuple[int, int, float, float, float]]:
        """(index of text, item_id, score, question overlap, answer overlap) of every leak, best passage each."""
        if not self.item_ids:
            return
        half = self.passage // 2
        ids = [self.word_ids(words_of(t or b"")) for t in texts]
        # Each text is cut into halves of passages; an empty one keeps texts apart.
        n_halves = np.array([-(-len(i) // half) + 1 for i in ids])
        first = np.concatenate([[0], np.cumsum(n_halves)])
        where = np.concatenate([np.arange(len(i)) // half + f for i, f in zip(ids, first)] or [np.empty(0, int)])
        flat = np.concatenate(ids or [np.empty(0, np.int64)])
        known = self.rare[flat]
        size = len(self.ids) + 1
        keys = np.unique(where[known] * size + flat[known])
        if not len(keys):
            return
        at, terms = np.divmod(keys, size)
        start = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        bounds = np.zeros((int(first[-1]) + 1, self.block_max.shape[1]), np.float32)
        bounds[at[start]] = np.add.reduceat(self.block_max[terms], start)
        live = bounds[:-1] + bounds[1:] >= self.least_rare
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for place in np.flatnonzero(live.any(axis=1)).tolist():
            text = int(np.searchsorted(first, place, side="right")) - 1
            begin = (place - int(first[text])) * half
            passage = ids[text][begin : begin + self.passage]
            for item, found in self._retrieve(passage, np.flatnonzero(live[place])):
                key = (text, item)
                best[key] = max(best.get(key, found), found)
        for (text, item), found in best.items():
            yield text, self.item_ids[item], *found

    def _retrieve(self, passage: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[int, tuple[float, float, float]]]:
        present = np.zeros(len(self.ids) + 1, bool)
        present[passage] = True
        present[-1] = False
        triples = pairs = None
        for block in blocks.tolist():
            for item in range(block * _BLOCK, min((block + 1) * _BLOCK, len(self.item_ids))):
                score = float(self.weights[item] @ present[self.terms[item]])
                if score < LEAST_SCORE:
                    continue
                if triples is None:
                    size = len(self.ids) + 1
                    triples = self._triples(passage)
                    pairs = np.concatenate([-1 - passage[:-1] * size - passage[1:], -1 - passage * size - (size - 1)])
                question, answer = (self._overlap(part, passage, triples, pairs) for part in self.parts[item])
                if min(question, answer) >= LEAST_OVERLAP:
                    yield item, (score, question, answer)


def _indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes over slices of the benchmark, each of a size that every task can hold."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_slices = chars // SLICE_CHARS + 1
    for part in range(n_slices):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_slices)) == part).orderBy("item_id", "text").collect()
        yield BenchmarkIndex([tuple(r) for r in rows])


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Table (doc_id, item_id, score, question_overlap, answer_overlap) of leaked items.

    ``benchmark`` has item_id and text. Null and empty texts, and items of
    fewer than ``LEAST_WORDS`` words, match nothing. Repeated rows of
    ``documents`` give repeated rows. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    parts = [
        texts.mapInArrow(
            _leak_rows(documents.sparkSession.sparkContext.broadcast(index)),
            "doc_id long, item_id long, score double, question_overlap double, answer_overlap double",
        )
        for index in _indexes(benchmark)
    ]
    return reduce(DataFrame.unionByName, parts)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows whose text holds a benchmark item (see ``find_leaks``)."""
    ship_package(documents.sparkSession)
    for index in _indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)
        documents = documents.mapInArrow(_clean_rows(shared), documents.schema)
    return documents


def _clean_rows(index):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            clean[[text for text, *_ in index.value.leaks(texts)]] = False
            yield batch.filter(pa.array(clean))

    return run


def _leak_rows(index):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            rows = [(doc_ids[text], *leak) for text, *leak in index.value.leaks(batch["text"].to_pylist())]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return run


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return find_leaks(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
