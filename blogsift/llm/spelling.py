"""Grouping of spelling variants through a bit-sliced index of letter positions.

Words are near when one inserted, deleted or replaced letter turns one into the
other. Such an edit leaves the front or the back half of the shorter word as it
was, so near words share a half. Words are dealt into cells by a hash of each
half, and every cell has an index of bitsets: for each position and letter, which
of its words have that letter there. One pass over the letters of a word then
keeps, for all words of the cell at once, the set that agrees so far and the
sets that agree but for one edit; an inserted letter shifts the positions by one.

Each word then takes as its form the near word that is most frequent, if it is
far more frequent than the word itself, and forms are followed to the last one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsift.workspace import ship_package, write_table

#: Letters of words: ASCII and the Latin-1 range from À to ÿ.
LETTER = r"[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 10

#: Words that a cell holds on average, and at most from one half of a word.
_CELL_WORDS = 2_048
_BLOCK_WORDS = 16_384
#: Bytes of one set of words, for all words looked up together.
_SET_BYTES = 1 << 21

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(text: Column, least: int = LEAST_LETTERS) -> Column:
    """Runs of at least ``least`` letters, A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"({LETTER}{{{least},}})"), F.lit(1))
    return F.transform(runs, lambda w: F.translate(w, _UPPER, _UPPER.lower()))


def document_words(documents: DataFrame) -> DataFrame:
    """(doc_id, word) for every word of every text; null and empty texts have none."""
    return documents.select("doc_id", F.explode(text_words(F.col("text"))).alias("word"))


def word_counts(words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words that occur at least ``least`` times in column ``word``; nulls do not count."""
    return words.where("word IS NOT NULL").groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def _bitsets(codes: np.ndarray, letters: int) -> np.ndarray:
    """Per letter, the set of rows of ``codes`` that have it, as bits of 64-bit numbers."""
    has = codes[None, :] == np.arange(1, letters + 1, dtype=codes.dtype)[:, None]
    wide = np.zeros((letters, -(-len(codes) // 64) * 8), np.uint8)
    packed = np.packbits(has, axis=1, bitorder="little")
    wide[:, : packed.shape[1]] = packed
    return wide.view(np.uint64)


def _codes(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of code points, padded with 0, and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    out = np.zeros((len(words), width), np.uint32)
    out[np.arange(width)[None, :] < lengths[:, None]] = points
    return out, lengths


def one_edit_pairs(asked: list[str], held: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (of asked, of held) of words one edit apart.

    All of ``asked`` have one length; words of ``held`` have that length or one more.
    """
    if not asked or not held:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    size = len(asked[0])
    points, lengths = _codes(held, size + 1)
    letters = np.unique(points[points > 0])
    codes = np.where(points > 0, np.searchsorted(letters, points) + 1, 0)
    index = [_bitsets(codes[:, at], len(letters)) for at in range(size + 1)]
    own, _ = _codes(asked, size)
    # A letter that no held word has is the index's last row, which is empty.
    at_letter = np.searchsorted(letters, own)
    known = at_letter < len(letters)
    known &= letters[np.minimum(at_letter, len(letters) - 1)] == own
    rows = np.where(known, at_letter, len(letters))
    index = [np.vstack([bits, np.zeros_like(bits[:1])]) for bits in index]
    longer = _bitsets((lengths == size + 1).astype(np.int64), 1)
    step = max(1, _SET_BYTES // (8 * index[0].shape[1]))
    found = []
    for first in range(0, len(asked), step):
        part = rows[first : first + step]
        same = np.full((len(part), index[0].shape[1]), ~np.uint64(0))
        replaced, inserted = np.zeros_like(same), same.copy()
        for at in range(size):
            here = index[at][part[:, at]]
            replaced = (replaced & here) | (same & ~here)
            same &= here
            inserted = (inserted & index[at + 1][part[:, at]]) | same
        hits = (inserted & longer) | (replaced & ~longer)
        word, block = np.nonzero(hits)
        bits = np.unpackbits(hits[word, block][:, None].view(np.uint8), axis=1, bitorder="little")
        which, bit = np.nonzero(bits)
        other = block[which] * 64 + bit
        inside = other < len(held)
        found.append((word[which][inside] + first, other[inside]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _near_in_cell(key: tuple, rows: pa.Table) -> pa.Table:
    """Per word of a cell: how many near words it has there, and the most frequent of them."""
    size, front = key[0].as_py(), key[1].as_py()
    words, counts = rows["word"].to_pylist(), rows["n"].to_numpy()
    asked, held = (np.flatnonzero(rows[side].to_numpy()) for side in ("asked", "held"))
    one, two = one_edit_pairs([words[i] for i in asked], [words[i] for i in held])
    half, found = size // 2, []
    for a, b in zip(asked[one].tolist(), held[two].tolist()):
        # Both halves of a pair may agree; it then belongs to the front half. Equal hashes can mix halves.
        same_front = words[a][:half] == words[b][:half]
        if same_front if front else not same_front and words[a][half - size :] == words[b][half - size :]:
            found.append((a, b))
            if len(words[b]) > size:  # words of equal length find each other, longer ones only hold
                found.append((b, a))
    best: dict[int, tuple[int, int, str]] = {}
    for a, b in found:
        n_near, least_n, near = best.get(a, (0, 1, ""))
        best[a] = n_near + 1, *min((least_n, near), (-int(counts[b]), words[b]))
    return pa.table(
        [pa.array([words[a] for a in best], pa.string()), pa.array([b[0] for b in best.values()], pa.int64()),
         pa.array([b[2] for b in best.values()], pa.string()), pa.array([-b[1] for b in best.values()], pa.int64())],
        names=["word", "n_near", "near", "near_n"],
    )


def near_words(counts: DataFrame, work_dir: str) -> DataFrame:
    """(word, n_near, near, near_n) of the words of (word, n) that have others one edit away.

    ``near`` is the most frequent of those, in a tie the first by code points.
    Words must be distinct and have two letters or more.
    """
    ship_package(counts.sparkSession)
    length = F.length("word")

    def place(size: Column, front: bool) -> Column:
        half = F.floor(size / 2).cast("int")
        part = F.substring("word", F.lit(1), half) if front else F.right("word", size - half)
        return F.struct(size.alias("size"), F.lit(front).alias("front"), F.xxhash64(part).alias("half"))

    # A word is looked up among those of its own length and the next, and held for its own length and the one before.
    places = F.array(*[place(size, front) for size in (length, length - 1) for front in (True, False)])
    dealt = counts.select("word", "n", F.explode(places).alias("at")).select("word", "n", "at.*")
    sizes = dealt.where("front").groupBy("size").agg(F.ceil(F.count(F.lit(1)) / _CELL_WORDS).alias("cells"))
    # One row per word length.
    celled = dealt.join(F.broadcast(sizes), "size").withColumn("cell", F.pmod("half", "cells")).drop("half", "cells")
    celled = write_table(celled, f"{work_dir}/cells")
    blocks = celled.groupBy("size", "front", "cell").agg(F.ceil(F.count(F.lit(1)) / _BLOCK_WORDS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    asks = F.length("word") == F.col("size")
    # Looked-up words go to every block of their cell, held ones to one.
    rows = celled.join(blocks, ["size", "front", "cell"]).select(
        "size", "front", "cell", "word", "n", asks.alias("asked"), own.alias("own"),
        F.explode(F.when(asks, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))).alias("block"),
    ).withColumn("held", F.col("own") == F.col("block")).drop("own")
    found = rows.groupBy("size", "front", "cell", "block").applyInArrow(
        _near_in_cell, "word string, n_near long, near string, near_n long"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.n")).alias("near_n")
    )


def followed(links: DataFrame, work_dir: str) -> DataFrame:
    """(word, root): where the links (word, form) of a word end. There must be no cycles.

    Every round doubles the number of links that have been followed.
    """
    now, step = write_table(links.select("word", F.col("form").alias("root")), f"{work_dir}/roots-0"), 0
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = now.join(further, "root", "left")
        if ahead.where("next IS NOT NULL").isEmpty():
            return now
        step += 1
        now = write_table(ahead.select("word", F.coalesce("next", "root").alias("root")), f"{work_dir}/roots-{step}")


def spelling_forms(counts: DataFrame, work_dir: str, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of (word, n).

    ``form`` is the most frequent near word if it occurs at least ``ratio`` times
    as often as the word, else null; ``root`` is the last form, or the word
    itself. Words must be distinct and not null. ``work_dir`` is a new shared
    folder for intermediate tables.
    """
    near = near_words(counts, f"{work_dir}/near")
    is_form = F.col("near_n") >= ratio * F.col("n")
    joined = write_table(
        counts.select("word", "n").join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        f"{work_dir}/forms",
    )
    roots = followed(joined.where("form IS NOT NULL"), work_dir)
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
