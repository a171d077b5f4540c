"""Repeated passages and near duplicates against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from llm.invented_text import sentence

from blogsift.llm import jaccard, repeats


def brute_kept(rows, size):
    split = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for (doc_id, _), words in zip(rows, split):
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            if seen[tuple(words[i : i + size])] > 1:
                gone[i : i + size] = [True] * size
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out.append((doc_id, len(words), sum(gone), kept))
    return Counter(out)


@pytest.mark.parametrize("size", [5, 35])
def test_repeats_match_brute_force(make_documents, scratch_dir, odd_rows, size):
    draw = random.Random(size)
    passages = [sentence(draw, n) for n in (4, 5, 6, 34, 35, 36, 60, 120)]
    rows = [
        (100 + k, " ".join([sentence(draw, draw.randint(0, 30)), draw.choice(passages), sentence(draw, 3), draw.choice(passages)]))
        for k in range(60)
    ] + odd_rows
    got = repeats.without_repeats(make_documents(rows), scratch_dir, size).collect()
    assert Counter(tuple(r) for r in got) == brute_kept(rows, size)


def test_repeats_of_an_empty_table(make_documents, scratch_dir):
    assert repeats.without_repeats(make_documents([]), scratch_dir).collect() == []


def brute_components(rows, like):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        n = min(like.ngram, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= like.percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for k, (doc_id, _) in enumerate(rows):
        ids = [d for (d, _), g in zip(rows, group) if g == group[k] and d is not None]
        out.append((doc_id, len(sets[k]), min(ids, default=None)))
    return Counter(out)


@pytest.mark.parametrize("like", [jaccard.Likeness(4, 85), jaccard.Likeness(5, 80)])
def test_near_duplicates_match_brute_force(make_documents, scratch_dir, odd_rows, like):
    draw = random.Random(like.percent)
    rows = list(odd_rows)
    for size in (6, 12, 40, 150, 400):
        base = sentence(draw, size).split()
        for k in range(14):
            words = list(base)
            for _ in range(draw.randint(0, max(1, size // 25))):
                words[draw.randrange(size)] = sentence(draw, 1)
            rows.append((1000 * size + k, " ".join(words)))
    found = jaccard.near_duplicates(make_documents(rows), scratch_dir, like)
    got = found.select("doc_id", "n_runs", "component_id").collect()
    assert Counter(tuple(r) for r in got) == brute_components(rows, like)


def test_one_row_of_each_group_stays(make_documents, scratch_dir, odd_rows):
    documents = make_documents(odd_rows)
    stay = jaccard.one_of_each(documents, scratch_dir, jaccard.Likeness(5, 80))
    assert stay.columns == documents.columns
    assert Counter(r["doc_id"] for r in stay.collect()) == Counter([None, 1, 2, 3, 4, 5, 5, 7, 8, 9])


def test_large_group_of_near_copies(make_documents, scratch_dir):
    """Copies that drift apart link through others only, and hardly any pairs are left to compare one by one."""
    draw, like = random.Random(21), jaccard.Likeness(4, 85)
    base = sentence(draw, 200).split()
    rows = []
    for k in range(300):
        words = list(base)
        for at in draw.sample(range(200), draw.randint(0, 9)):
            words[at] = sentence(draw, 1)
        rows.append((k, " ".join(words)))
    found = jaccard.near_duplicates(make_documents(rows), scratch_dir, like)
    assert Counter(tuple(r) for r in found.select("doc_id", "n_runs", "component_id").collect()) == brute_components(rows, like)
    spark = found.sparkSession
    assert spark.read.parquet(f"{scratch_dir}/rest-pairs").count() <= 10 * len(rows)


def test_texts_stay_in_place_where_few_are_duplicates(spark, make_documents, scratch_dir):
    """The texts are joined with the few keys that go, which Spark sends to them, and not with all that stay."""
    draw = random.Random(12)
    rows = [(k, sentence(draw, 12)) for k in range(1500)]
    documents = make_documents(rows + [(2000, rows[0][1])] + rows[-1:])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8000")
    try:
        kept = jaccard.one_of_each(documents, scratch_dir, jaccard.Likeness(5, 80))
        assert sorted(r.doc_id for r in kept.collect()) == list(range(1500))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
