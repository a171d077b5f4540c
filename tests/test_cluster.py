"""K-means: the worked example, laws of the runs and agreement with SQL."""

from __future__ import annotations

import glob
import math
import random

from blogsift.functions import vectors


def test_vector_expressions(spark):
    """Over the shorter of two vectors."""
    df = spark.createDataFrame([([3.0, 4.0], [1.0, 2.0, 9.0])], "a array<double>, b array<double>")
    row = df.select(vectors.vector_sum("a"), vectors.l2_norm("a"), vectors.dot_product("a", "b"), vectors.euclidean_distance("a", "b")).first()
    assert tuple(row) == (7.0, 5.0, 11.0, 8.0**0.5)
