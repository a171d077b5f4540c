"""Dense vector expressions over ``array<double>`` columns.

Pairwise functions truncate to the shorter vector (``zip_with`` alone would
pad the shorter one with nulls).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _zip_shorter(a: Column, b: Column, fn) -> Column:
    n = F.least(F.size(a), F.size(b))
    return F.zip_with(F.slice(a, 1, n), F.slice(b, 1, n), fn)


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def vector_sum(vec: Column | str) -> Column:
    """Sum of a vector's values."""
    return _sum(_col(vec).cast("array<double>"))


def l2_norm(vec: Column | str) -> Column:
    """sqrt of the sum of squares."""
    v = _col(vec).cast("array<double>")
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def dot_product(a: Column | str, b: Column | str) -> Column:
    """Sum of a_i * b_i over the shorter length."""
    a, b = _col(a).cast("array<double>"), _col(b).cast("array<double>")
    return _sum(_zip_shorter(a, b, lambda x, y: x * y))


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum of (a_i - b_i)^2 over the shorter length."""
    a, b = _col(a).cast("array<double>"), _col(b).cast("array<double>")
    return _sum(_zip_shorter(a, b, lambda x, y: (x - y) * (x - y)))


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """sqrt of the sum of (a_i - b_i)^2 over the shorter length."""
    return F.sqrt(squared_distance(a, b))
