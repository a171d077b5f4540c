"""Subword encoding and decoding with a SentencePiece BPE model, in vectorised merge rounds.

The library's encoder merges, again and again, the neighbouring symbols whose
joined piece scores best, the leftmost where scores tie. No piece holds a space
after another character, so the words of a text never influence each other.
Here all distinct words of many texts lie in one flat array of symbols. Each
round finds the best pair of every word and merges all its places, from left to
right, in every word at once. Words without a pair left drop out and the rest
closes ranks. A merge can create a pair that would come before the next equal
merge of its word. The round then ends there for that word, so ids equal the
library's one-at-a-time order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from blogsift.workspace import load_table, ship_package

MODEL_FILE = "piece_bpe_32k.model"

#: How SentencePiece writes a space.
SPACE = "▁"
_SPACE_BYTES = SPACE.encode()
_SPACED_WORD = re.compile(rb" +[^ ]*")
_NEVER = np.iinfo(np.int32).max
_SLICE_BYTES = 8_000_000


class PieceCodec:
    """Pieces of one model file: texts (UTF-8) to ids and back.

    For BPE models that keep texts as they are, put a space in front and write
    unknown characters as bytes; others raise ValueError.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = SentencePieceProcessor(model_proto=file.read())
        size = model.get_piece_size()
        self._pieces = [model.id_to_piece(i) for i in range(size)]
        normal = {
            p: i for i, p in enumerate(self._pieces)
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        }
        self._bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self._size = size
        self._of_char = np.full(0x110000, -1, np.int32)
        for piece, i in normal.items():
            if len(piece) == 1:
                self._of_char[ord(piece)] = i
        scores = np.array([model.get_score(i) for i in range(size)])
        # Equal scores share a rank: their order is that of their places.
        self._rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self._widest = max((len(p) for p in normal if not p.strip(SPACE)), default=1)
        whole = all(model.is_byte(int(i)) for i in self._bytes) and all(
            self._of_char[ord(c)] >= 0 and (c != SPACE or not piece[:at].strip(SPACE) == piece[:at] != "")
            for piece in normal for at, c in enumerate(piece)
        )
        if not whole or model.encode("  Åﬁ") != model.encode(SPACE + " Åﬁ") or model.encode(" " * (self._widest - 1)) != [
            normal.get(SPACE * self._widest)
        ]:
            raise ValueError(f"{path} is not a BPE model of the supported kind")
        self._pairs(normal)
        self._text_of = [p.replace(SPACE, " ").encode() for p in self._pieces]
        self._control = np.array([model.is_control(i) for i in range(size)])
        for i in range(size):
            if self._control[i]:
                self._text_of[i] = b""
            elif model.is_unknown(i):
                self._text_of[i] = model.decode([i]).encode()
        for value, i in enumerate(self._bytes.tolist()):
            self._text_of[i] = bytes([value])

    def _pairs(self, normal: dict[str, int]) -> None:
        """Hash table from two neighbouring symbols to the piece that they make."""
        found = {}
        for piece, i in normal.items():
            for at in range(1, len(piece)):
                left, right = normal.get(piece[:at]), normal.get(piece[at:])
                if left is not None and right is not None:
                    found[left * self._size + right] = i
        bits = max(4, (4 * len(found)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, -1, np.int64)
        self._made = np.full(1 << bits, -1, np.int32)
        slots = self._slot(np.fromiter(found, np.int64, len(found)))
        for slot, (key, piece) in zip(slots.tolist(), found.items()):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._made[slot] = key, piece

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        keys = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * self._size + right, -2)
        slots = self._slot(keys)
        held = self._keys[slots]
        out = np.where(held == keys, self._made[slots], -1)
        open_ = np.flatnonzero((held != keys) & (held >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self._keys)
            held = self._keys[slots[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = self._made[slots[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
        return out

    def _ranks(self, merged: np.ndarray) -> np.ndarray:
        return np.where(merged >= 0, self._rank[merged], _NEVER)

    def _in_turn(self, at: np.ndarray, symbols: np.ndarray, words: np.ndarray, merged: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Of the merges at ``at``, those that come before any pair which they create."""
        owner, made = words[at], merged[at]
        again = np.concatenate([[False], owner[1:] == owner[:-1]])
        if not again.any():
            return at
        rank = ranks[at]
        after = np.minimum(at + 2, len(symbols) - 1)
        has_after = (at + 2 < len(symbols)) & (words[after] == owner)
        early = has_after & (self._ranks(self._merged(made, symbols[after])) <= rank)
        before = np.maximum(at - 1, 0)
        left = np.where(np.concatenate([[False], at[1:] - at[:-1] == 2]), np.concatenate([made[:1], made[:-1]]), symbols[before])
        has_before = (at > 0) & (words[before] == owner)
        early |= has_before & (self._ranks(self._merged(left, made)) <= rank)
        earlier = np.cumsum(early) - early
        first = np.maximum.accumulate(np.where(again, 0, np.arange(len(at))))
        return at[earlier == earlier[first]]

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word's begin (one more entry than words)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int32)
        out = np.full(len(points), _NEVER, np.int32)
        symbols = self._of_char[points]
        symbols = np.where(symbols >= 0, symbols, -1 - points)
        owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        owner_of = owner
        place = np.arange(len(points))
        while len(symbols):
            merged = np.full(len(symbols), -1, np.int32)
            merged[:-1] = np.where(owner[1:] == owner[:-1], self._merged(symbols[:-1], symbols[1:]), -1)
            ranks = self._ranks(merged)
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
            done = best == _NEVER
            out[place[done]] = symbols[done]
            at = np.flatnonzero((ranks == best) & ~done)
            # Of overlapping places, every other one from the left.
            fresh = np.concatenate([[True], at[1:] - at[:-1] > 1])[: len(at)]
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = self._in_turn(at[(np.arange(len(at)) - first) % 2 == 0], symbols, owner, merged, ranks) if len(at) else at
            symbols[at] = merged[at]
            stay = ~done
            stay[at + 1] = False
            symbols, owner, place = symbols[stay], owner[stay], place[stay]
        kept = out != _NEVER
        out, owner_of = out[kept], owner_of[kept]
        out, owner_of = self._with_bytes(out, owner_of)
        return out, np.concatenate([[0], np.cumsum(np.bincount(owner_of, minlength=len(words)))])

    def _with_bytes(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids with the bytes of characters that have no piece in their place."""
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids, owner
        points, which = np.unique(-1 - ids[unknown], return_inverse=True)
        parts = [self._bytes[list(chr(p).encode())] for p in points.tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown] = np.array([len(p) for p in parts])[which]
        spread = np.repeat(ids, sizes)
        begin = (np.cumsum(sizes) - sizes)[unknown]
        for width in range(4):
            has = np.array([len(p) > width for p in parts])[which]
            value = np.array([p[width] if len(p) > width else 0 for p in parts], np.int32)[which]
            spread[begin[has] + width] = value[has]
        return spread, np.repeat(owner, sizes)

    def _words(self, text: bytes) -> list[bytes]:
        """The words of a text, each without the first of the spaces in front of it."""
        if not text:
            return []
        text = text.replace(_SPACE_BYTES, b" ")
        if b"  " not in text and not text.startswith(b" ") and not text.endswith(b" "):
            return text.split(b" ")
        words = []
        for word in _SPACED_WORD.findall(b" " + text):
            spaces = len(word) - len(word.lstrip(b" "))
            # Full-width runs of spaces are pieces of their own, since space pairs merge last and from the left.
            full = (spaces - 1) // self._widest
            words += [b" " * (self._widest - 1)] * full
            words.append(word[full * self._widest + 1 :])
        return words

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids (int32) of each text, without begin and end ids."""
        split = [self._words(t) for t in texts]
        distinct = list(set().union(*split))
        ids, at = self.word_ids([SPACE + w.decode().replace(" ", SPACE) for w in distinct])
        flat, at = ids.tobytes(), (4 * at).tolist()
        known = {w: flat[a:b] for w, a, b in zip(distinct, at, at[1:])}.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; without the space that encoding puts in front."""
        # Control pieces have no text, but part the bytes on both sides.
        parts = np.split(ids, np.flatnonzero(self._control[ids])) if self._control[ids].any() else [ids]
        text = "".join(_lenient(b"".join(map(self._text_of.__getitem__, p.tolist()))) for p in parts)
        if text.startswith(" "):
            first = next(i for i in ids.tolist() if self._text_of[i])
            text = text[self._pieces[first].startswith(SPACE) :]
        return text


def _lenient(text: bytes) -> str:
    """UTF-8 text with one replacement character for every byte that does not fit."""
    out = []
    while text:
        try:
            out.append(text.decode())
            break
        except UnicodeDecodeError as error:
            out.append(text[: error.start].decode() + "\ufffd")
            text = text[error.start + 1 :]
    return "".join(out)


@lru_cache(maxsize=2)
def _codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, a few megabytes at a time."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or b"")
        size += len(part[-1])
        if size >= _SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _encoded_rows(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _slices(batch["text"]):
                ids = _codec(path).encode(texts)
                sizes = np.cumsum([0] + [len(i) for i in ids])
                lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(texts)), lists], names=["doc_id", "ids"])
                done += len(texts)

    return run


def _decoded_rows(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_codec(path).decode(ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32)) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                names=["doc_id", "ids", "text"],
            )

    return run


def encode(documents: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids) of every row: the piece ids of its whole text.

    Null and empty texts have no ids. Repeated rows stay, and other columns are
    ignored. ``model`` is a SentencePiece file that workers can read.
    """
    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        _encoded_rows(model), "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, text) of every row of (doc_id, ids); null ids give an empty text."""
    ship_package(encoded.sparkSession)
    return encoded.select("doc_id", "ids").mapInArrow(_decoded_rows(model), "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text they decode to.

    ``model`` defaults to the BPE model in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    decoded = decode(encode(load_table(spark, data_dir, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
