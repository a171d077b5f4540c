"""Quality rules: basic counts, and robust multivariate outliers per language and source.

Every text becomes a vector of transformed statistics. For each language and
source the minimum covariance determinant method estimates centre and scatter
from the half of the vectors that lie closest together, so junk does not bend
its own yardstick; texts too far from the centre (Mahalanobis distance) are
rejected. The estimates use all rows: each concentration step is a pair of
Spark aggregations over the small table of vectors, and only per-group numbers
are inverted in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogsift.llm.words import hash_words, window_hashes
from blogsift.workspace import job_dir, load_table, ship_package, write_table

#: Statistics of a vector, and for each the least spread that counts as one standard deviation.
FEATURES = {
    "log_words": 0.7,
    "word_length": 0.25,
    "symbols": 0.04,
    "dup_lines": 0.15,
    "repeats": 0.12,
    "upper": 0.05,
    "stops": 0.05,
}
_SIZE = len(FEATURES)
_STEPS = 4
#: Share of the rows that the estimates rest on.
_CORE = 0.6
#: Groups with fewer usable texts use the estimates of their whole language, or else those of all texts.
LEAST_GROUP = 100
#: Squared distance beyond which a text is rejected.
CUT = 45.0

_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in _SYMBOLS)
_CONTINUATION = bytes(range(0x80, 0xC0))


def text_statistics(text: bytes | None) -> tuple[int, int, int, int, int, list[float]]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the vector of a text."""
    text = text or b""
    words = text.split()
    n = len(words)
    joined = b"".join(words)
    chars = len(joined) - (0 if joined.isascii() else len(joined) - len(joined.translate(None, _CONTINUATION)))
    symbols = len(text.translate(None, _NOT_SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.split()]
    dup_lines = len(lines) - len(set(lines))
    repeated = 0
    if n >= 3:
        windows = window_hashes(hash_words(words), 3)
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        twice = np.flatnonzero(times[which] > 1)
        covered = np.zeros(n, bool)
        for ahead in range(3):
            covered[twice + ahead] = True
        repeated = int(covered.sum())
    many = max(n, 1)
    upper = sum(map(bytes.isupper, words))
    vector = [
        float(np.log1p(n)), chars / many, (symbols / max(chars, 1)) ** 0.5, (dup_lines / max(len(lines), 1)) ** 0.5,
        (repeated / many) ** 0.5, (upper / many) ** 0.5, (text.count(b".") / many) ** 0.5,
    ]
    return n, chars, symbols, dup_lines, repeated, vector


def _statistics_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for batch in batches:
        *counts, vectors = zip(*map(text_statistics, batch["text"].to_pylist())) if batch.num_rows else ((),) * 6
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["lang"], batch["source"], *[pa.array(c, pa.int64()) for c in counts],
             pa.array(vectors, pa.list_(pa.float64()))],
            names=["doc_id", "lang", "source", *names, "x"],
        )


def _distance(x: Column, centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance from arrays: vector, centre, inverse scatter (row by row)."""
    off = [x[i] - centre[i] for i in range(_SIZE)]
    return sum((inverse[i * _SIZE + j] * off[i] * off[j] * (1 if i == j else 2)
                for i in range(_SIZE) for j in range(i, _SIZE)), F.lit(0.0))


def _estimates(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse scatter from sums and sums of products, one row per group."""
    least = np.diag(np.square(list(FEATURES.values())))
    for frame in frames:
        centres, inverses = [], []
        for n, sums, products in zip(frame["n"], frame["sums"], frame["products"]):
            centre = np.asarray(sums, float) / n
            scatter = np.asarray(products, float).reshape(_SIZE, _SIZE) / n - np.outer(centre, centre)
            centres.append(centre)
            inverses.append(np.linalg.inv(scatter + least).ravel())
        yield pd.DataFrame({"part": frame["part"], "centre": centres, "inverse": inverses})


def robust_estimates(vectors: DataFrame, work_dir: str) -> DataFrame:
    """Table (part, centre, inverse) for a table (part, x), by concentration steps over all rows.

    Starts from the coordinates' medians with fixed spreads.
    """
    medians = vectors.groupBy("part").agg(
        F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(_SIZE)]).alias("centre")
    )
    start = np.diag(1 / np.square(list(FEATURES.values()))).ravel().tolist()
    now = medians.withColumn("inverse", F.array(*map(F.lit, start)))
    for step in range(_STEPS):
        near = vectors.join(now, "part").select("part", "x", _distance(F.col("x"), F.col("centre"), F.col("inverse")).alias("d"))
        limit = near.groupBy("part").agg(F.percentile_approx("d", _CORE, 1000).alias("limit"))
        core = near.join(limit, "part").where("d <= limit")
        sums = core.groupBy("part").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(F.col("x")[i]) for i in range(_SIZE)]).alias("sums"),
            F.array(*[F.sum(F.col("x")[min(i, j)] * F.col("x")[max(i, j)]) for i in range(_SIZE) for j in range(_SIZE)]).alias("products"),
        )
        now = write_table(
            sums.mapInPandas(_estimates, "part string, centre array<double>, inverse array<double>"),
            f"{work_dir}/step-{step}",
        )
    return now


def _parts(usable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which estimates apply to each language and source, and which texts they rest on.

    First table (own, part): a group with enough usable texts has estimates of
    its own; others are judged by those of their whole language, and where that
    is small too, of all texts. Second table (own, part): the estimates that the
    texts of a group take part in.
    """
    sizes = usable.groupBy("own", F.to_json(F.struct("lang")).alias("language")).agg(F.count(F.lit(1)).alias("n"))
    levels = [F.concat(F.lit("group "), "own"), F.concat(F.lit("language "), "language"), F.lit("all")]
    in_language = F.sum("n").over(Window.partitionBy("language"))
    sizes = sizes.select(
        "own", F.array(*levels).alias("levels"),
        F.when(F.col("n") >= LEAST_GROUP, levels[0]).when(in_language >= LEAST_GROUP, levels[1]).otherwise(levels[2]).alias("part"),
    )
    rests_on = sizes.select("own", F.explode("levels").alias("part")).join(sizes.select("part").distinct(), "part", "left_semi")
    return sizes.select("own", "part"), rests_on.select("own", "part")


def quality_verdicts(documents: DataFrame, work_dir: str) -> DataFrame:
    """Per row of ``documents``: its counts, base_failed, distance and kept.

    Null and empty texts have no words and fail the basic rules. A null
    language or source is a group of its own. Repeated rows count each. The
    distance is null where no text of the group passes the basic rules.
    Columns other than doc_id, text, lang and source are ignored. ``work_dir``
    is a new shared folder.
    """
    ship_package(documents.sparkSession)
    rows = write_table(
        documents.select("doc_id", "lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
            _statistics_rows,
            "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
            "n_dup_lines long, n_repeat_words long, x array<double>",
        ),
        f"{work_dir}/statistics",
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = rows.withColumn("base_failed", base_failed).withColumn("own", F.to_json(F.struct("lang", "source")))
    usable = judged.where(~F.col("base_failed"))
    parts, rests_on = (
        write_table(table, f"{work_dir}/{name}") for table, name in zip(_parts(usable), ("parts", "rests-on"))
    )
    estimates = robust_estimates(usable.join(rests_on, "own").select("part", "x"), work_dir)
    distance = _distance(F.col("x"), F.col("centre"), F.col("inverse"))
    return judged.join(parts.join(estimates, "part"), "own", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        distance.alias("distance"),
        (~F.col("base_failed") & (F.coalesce(distance, F.lit(0.0)) <= CUT)).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality_verdicts(load_table(spark, data_dir, "documents"), job_dir(spark, "quality"))
