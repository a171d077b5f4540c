"""Small document tables with the odd rows that every text operator must bear."""

from __future__ import annotations

import random

import pytest
from llm.invented_text import sentence

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    # Names that operators use for columns of their own.
    "row_key string, spans string, blob string, features string, score string, node string, label string"
)
CLASH = ("x",) * 7


@pytest.fixture()
def make_documents(spark):
    """Function from [(doc_id, text)] or [(doc_id, text, lang, source)] to a table with clashing extra columns."""

    def make(rows):
        full = [(*r, "en", "web")[:4] if len(r) == 2 else r for r in rows]
        return spark.createDataFrame(
            [(i, t, lang, source, len(t) if t is not None else None, *CLASH) for i, t, lang, source in full], SCHEMA
        )

    return make


@pytest.fixture()
def odd_rows():
    """Null, empty, blank, very long and repeated texts, null and repeated ids (made up for the tests)."""
    draw = random.Random(3)
    long_text = sentence(draw, 20_000)
    plain = sentence(draw, 80)
    return [
        (None, None), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, plain), (5, plain), (6, plain), (5, "other text"),
        (7, long_text), (8, "the " * 300), (None, plain), (9, "é " * 50 + "漢字   \x1c x"),
    ]
