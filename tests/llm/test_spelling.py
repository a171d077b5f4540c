"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random

import pytest

from blogsift.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_forms(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    out = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return out


def invented_counts(seed: int) -> dict[str, int]:
    """Few letters and small changes give many near words, chains of forms and ties."""
    draw = random.Random(seed)
    counts: dict[str, int] = {"é" * 9: 1, "é" * 10: 10, "é" * 11: 100, "ab" * 500: 7, "ab" * 499 + "b": 70}
    for _ in range(60):
        word = "".join(draw.choices("abé", k=draw.randint(7, 12)))
        for _ in range(6):
            counts.setdefault(word, draw.choice([2, 3, 20, 30, 200, 2000]))
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "b", "ba"]) + word[at + 1 :]
            word = word.ljust(7, "a")
    return counts


@pytest.mark.parametrize("small_blocks", [False, True])
def test_forms_match_brute_force(spark, scratch_dir, monkeypatch, small_blocks):
    if small_blocks:  # several cells per length, and several blocks per cell
        monkeypatch.setattr(spelling, "_CELL_WORDS", 40)
        monkeypatch.setattr(spelling, "_BLOCK_WORDS", 16)
    counts = invented_counts(4)
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {tuple(r) for r in spelling.spelling_forms(rows, scratch_dir).collect()}
    assert got == brute_forms(counts, spelling.FORM_RATIO)


def test_no_words(spark, scratch_dir):
    rows = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_forms(rows, scratch_dir).collect() == []


def test_words_of_documents(make_documents, odd_rows):
    rows = odd_rows + [(20, "Überall ÀBCDEFG abc_defghij, x9abcdefg\nabcdefg")]
    words = spelling.document_words(make_documents(rows))
    assert [r["word"] for r in words.where("doc_id = 20").collect()] == ["Überall", "Àbcdefg", "defghij", "abcdefg", "abcdefg"]
    counts = {r["word"]: r["n"] for r in spelling.word_counts(words).collect()}
    assert counts["abcdefg"] == 2 and "defghij" not in counts
