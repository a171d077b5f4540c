"""Hard negatives against scoring every row."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from blogsift.llm import negatives


def brute(rows, every=5, positives=5, count=3, low=50, high=95):
    out = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted(
            (-sum(x * y for x, y in zip(vector, other)), i, kind) for i, kind, other in rows if i != anchor
        )
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -low * p <= -100 * s[0] <= -high * p][:count]
            out += [(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_negatives_match_brute_force(spark, scratch_dir, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(negatives, "_BLOCK_ROWS", 40)
        monkeypatch.setattr(negatives, "_BLOCK_ANCHORS", 20)
    draw = random.Random(8)
    middles = [[draw.randint(-9, 9) for _ in range(20)] for _ in range(4)]
    rows = []
    for i in range(300):  # half of all rows have one label; small numbers give ties, also with the score 0
        middle = draw.choice(middles)
        size = draw.choice([20, 20, 20, 7])
        rows.append((i, draw.choice([0, 0, 0, 1, 2]), [m + draw.randint(-3, 3) for m in middle][:size]))
    rows += [(1000, 1, rows[3][2]), (1001, 2, rows[3][2]), (1005, 9, [1] * 20), (1010, 1, [0] * 20), (1015, 0, [])]
    odd = [(2000, None, [1] * 20), (2005, 1, None), (None, 1, [1] * 20)]
    table = spark.createDataFrame(rows + odd, "id long, label int, vector array<int>").withColumn("score", F.lit("x"))
    got = negatives.hard_negatives(table, F.col("id") % 5 == 0, scratch_dir).collect()
    assert sorted(tuple(r) for r in got) == brute(rows)


def test_no_rows(spark, scratch_dir):
    table = spark.createDataFrame([], "id long, label int, vector array<int>")
    assert negatives.hard_negatives(table, F.lit(True), scratch_dir).collect() == []


def test_whole_steps(spark):
    rows = [([0.5, -0.001, 0.0],), ([float("nan")],), ([float("-inf")],), ([None, 1.0],), (None,), ([],)]
    table = spark.createDataFrame(rows, "v array<float>").select(negatives.whole_steps(F.col("v")))
    assert [r[0] for r in table.collect()] == [[128.0, -1.0, 0.0], None, None, None, None, []]
