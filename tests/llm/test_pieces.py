"""Subword pieces against the SentencePiece library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from blogsift.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
PARTS = ["the", "er", "in", "t", "h", "e", " ", "  ", "a", "n", "ing", "é", "▁", "\n", ".", ",", "0", "1", "漢", "s", "😀"]
ODD = [
    "", " ", "  ", "   a", " a ", "a  ", "a" + " " * 17 + "b", " " * 15, " " * 16, " " * 17, " " * 40 + "the", "▁", " ▁ x",
    "<s> <0x41> </s>", "\x00\n\t x", "é漢字😀 😀😀", "er" * 500, "a" * 1000, "the" * 400, "�", "x▁▁y", "." * 100,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    return pieces.PieceCodec(MODEL)


def test_ids_equal_the_library(codec, library):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choices(PARTS, k=draw.randint(1, 200))) for _ in range(3000)]
    assert [i.tolist() for i in codec.encode([t.encode() for t in texts])] == library.encode(texts)


def test_any_ids_decode_as_in_the_library(codec, library):
    draw = random.Random(6)
    for top in (265, library.get_piece_size()):
        for _ in range(3000):
            ids = [draw.randrange(top) for _ in range(draw.randint(0, 9))]
            assert codec.decode(np.array(ids, np.int32)) == library.decode(ids), ids


def test_other_models_are_refused(tmp_path):
    path = tmp_path / "not-a-model"
    path.write_bytes(b"made up for the test")
    with pytest.raises(Exception):
        pieces.PieceCodec(str(path))


def test_documents_make_the_round_trip(make_documents, odd_rows):
    encoded = pieces.encode(make_documents(odd_rows), MODEL)
    assert encoded.columns == ["doc_id", "ids"]
    got = pieces.decode(encoded, MODEL).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == sorted((i or 0, t or "") for i, t in odd_rows)
    assert pieces.encode(make_documents([]), MODEL).collect() == []


def test_document_digests(spark, make_documents, odd_rows, scratch_dir, library):
    make_documents(odd_rows).write.parquet(f"{scratch_dir}/documents.parquet")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = []
    for doc_id, text in odd_rows:
        ids = library.encode(text or "")
        want.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    got = [tuple(r) for r in pieces.document_pieces(spark, scratch_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
