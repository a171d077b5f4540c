"""Hard-negative mining: for an anchor and each of its best matches, other-label rows that score a little lower.

Scores are inner products. Every vector is cut into segments, of which its mean
and its deviation (the length of what the mean leaves over) are stored. Over a
segment, two vectors' product lies within the product of their deviations of
the product of their means. The sum over all segments therefore bounds the
score. Bounds come from one segment first and from ever more after that; rows that no
anchor at hand can want drop out on the way, and only the rest are scored.

Anchors meet rows in blocks of fixed size: each pair of blocks is one task, so
memory is bounded and no label, however frequent, ends up in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blogsift.workspace import ship_package, write_table

POSITIVES = 5
NEGATIVES = 3
#: A negative scores from 50 to 95 % of the positive's score.
SHARE = (50, 95)

_BLOCK_ROWS = 65_536
_BLOCK_ANCHORS = 65_536
_TILE = (256, 4_096)
#: Segments per vector, from the coarsest bound to the finest.
_SEGMENTS = (1, 4, 16)


_FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "match_id", "match_score", "id", "score")])


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """A vector in whole steps of 1 / ``steps``, rounded down; null if any component is null or not finite."""
    values = vector.cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(values, lambda x: F.floor(x * steps).cast("double")))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    flat = vectors.combine_chunks()
    sizes = np.diff(flat.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width)[None, :] < sizes[:, None]] = flat.flatten().to_numpy()
    return out


def _summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level: each segment's mean and deviation, scaled so that plain products give a segment's share."""
    found = []
    for count in _SEGMENTS:
        parts = vectors.reshape(len(vectors), count, -1)
        means = parts.mean(axis=2)
        found.append((means * np.sqrt(parts.shape[2]), np.linalg.norm(parts - means[:, :, None], axis=2)))
    return found


@dataclass
class _Wanted:
    """Score ranges to fill: of ``anchor`` (a row number), from ``low`` to ``high``, and what was found so far."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scores: np.ndarray
    ids: np.ndarray

    def add(self, wanted: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best of what was found and these; higher scores and then smaller ids come first."""
        if not len(wanted):
            return
        size = self.scores.shape[1]
        touched = np.unique(wanted)
        row = np.concatenate([np.repeat(touched, size), wanted])
        score = np.concatenate([self.scores[touched].ravel(), scores])
        key = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((key, -score, row))
        row, score, key = row[order], score[order], key[order]
        first = np.searchsorted(row, touched)
        take = (first[:, None] + np.arange(size)).ravel()
        self.scores[touched] = score[take].reshape(-1, size)
        self.ids[touched] = key[take].reshape(-1, size)


def _fill(wanted: _Wanted, anchors: np.ndarray, anchor_labels: np.ndarray, rows: np.ndarray, labels: np.ndarray,
          ids: np.ndarray, anchor_ids: np.ndarray, same: bool) -> None:
    """Search a block of rows for the best of each wanted range, among rows of the same or another label."""
    of_anchors, of_rows = _summaries(anchors), _summaries(rows)
    order = np.argsort(wanted.anchor, kind="stable")
    slack = 1e-9 * (1 + np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(rows, axis=1).max())
    for a in range(0, len(anchors), _TILE[0]):
        b = min(a + _TILE[0], len(anchors))
        mine = order[np.searchsorted(wanted.anchor[order], a) : np.searchsorted(wanted.anchor[order], b)]
        if not len(mine):
            continue
        at = wanted.anchor[mine] - a
        for r in range(0, len(rows), _TILE[1]):
            least, most = np.full(b - a, np.inf), np.full(b - a, -np.inf)
            floor = np.maximum(wanted.low[mine], wanted.scores[mine, -1])
            np.minimum.at(least, at, floor)
            np.maximum.at(most, at, wanted.high[mine])
            columns = np.arange(r, min(r + _TILE[1], len(rows)))
            for (means_a, rests_a), (means_r, rests_r) in zip(of_anchors, of_rows):
                middle, around = means_a[a:b] @ means_r[columns].T, rests_a[a:b] @ rests_r[columns].T + slack
                can = (middle + around >= least[:, None]) & (middle - around <= most[:, None])
                columns = columns[can.any(axis=0)]
            fits = (labels[columns] == anchor_labels[a:b, None]) == same
            fits &= ids[columns] != anchor_ids[a:b, None]
            scores = np.where(fits, np.rint(anchors[a:b] @ rows[columns].T), np.nan)[at]
            which, column = np.nonzero((scores >= floor[:, None]) & (scores <= wanted.high[mine][:, None]))
            wanted.add(mine[which], scores[which, column], ids[columns[column]])


def _search(size: int, same: bool):
    """For a block of ranges and one of rows: the best ``size`` rows of each range."""

    def run(asked: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(asked) or not len(rows):
            return _FOUND.empty_table()
        width = max((len(v) for side in (asked, rows) for v in side["vector"]))
        width = max(1, -(-width // _SEGMENTS[-1])) * _SEGMENTS[-1]
        anchor_ids, first, anchor = np.unique(asked["anchor_id"].to_numpy(), return_index=True, return_inverse=True)
        wanted = _Wanted(
            anchor, asked["low"].to_numpy(), asked["high"].to_numpy(),
            np.full((len(asked), size), -np.inf), np.full((len(asked), size), np.iinfo(np.int64).max),
        )
        _fill(
            wanted, _matrix(asked["vector"].take(first), width), asked["label"].to_numpy()[first],
            _matrix(rows["vector"], width), rows["label"].to_numpy(), rows["id"].to_numpy(), anchor_ids, same,
        )
        which, place = np.nonzero(wanted.scores > -np.inf)
        asked = asked.select(["anchor_id", "match_id", "match_score"]).take(pa.array(which))
        found = [pa.array(wanted.ids[which, place]), pa.array(wanted.scores[which, place].astype(np.int64))]
        return pa.table([*asked.columns, *found], schema=_FOUND)

    return run


def _best(asked: DataFrame, rows: DataFrame, blocks: tuple[int, int], size: int, same: bool) -> DataFrame:
    """The first ``size`` rows of each range of ``asked``, with their rank."""
    ask_blocks, row_blocks = blocks
    asked = asked.withColumn("ask_block", F.pmod(F.xxhash64("anchor_id"), F.lit(ask_blocks))).withColumn(
        "row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
    )
    rows = rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int")).withColumn(
        "ask_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ask_blocks - 1).cast("long")))
    )
    keys = ["ask_block", "row_block"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        _search(size, same), "anchor_id long, match_id long, match_score long, id long, score long"
    )
    ahead = Window.partitionBy("anchor_id", "match_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ahead)).where(F.col("rank") <= size)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, work_dir: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
    share: tuple[int, int] = SHARE,
) -> DataFrame:
    """Per anchor, positive and rank: a negative, with both scores.

    ``rows`` has id (long), label and vector, an array of whole numbers whose
    scores stay below 2**53; ``is_anchor`` is a condition on these. Positives
    are the anchor's ``positives`` best other rows of its label, negatives the
    best ``negatives`` rows of other labels that score within ``share`` percent
    of the positive. Higher scores come first, then smaller ids. Rows with a
    null take no part; of rows with one id, the greatest by label and vector
    stays; of vectors of unequal length, the shorter one ends in zeros. Other
    columns are ignored. ``work_dir`` is a new shared folder.
    """
    spark = rows.sparkSession
    ship_package(spark)
    sound = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).dropna()
    one_each = sound.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    points = write_table(one_each.withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))), f"{work_dir}/points")
    n_rows, n_anchors = points.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    blocks = max(1, -(-n_anchors // _BLOCK_ANCHORS)), max(-(-n_rows // _BLOCK_ROWS), spark.sparkContext.defaultParallelism)
    anchors = points.where("is_anchor").select(F.col("id").alias("anchor_id"), "label", "vector")
    # Read anew: a cogroup loses columns that both its sides have from one relation.
    held = spark.read.parquet(f"{work_dir}/points").select("id", "label", "vector")
    none = F.lit(None).cast("long")
    everything = anchors.select(
        "*", none.alias("match_id"), none.alias("match_score"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"),
    )
    matches = write_table(
        _best(everything, held, blocks, positives, same=True).select(
            "anchor_id", F.col("id").alias("match_id"), F.col("score").alias("match_score")
        ),
        f"{work_dir}/positives",
    )
    low, high = share
    ranges = anchors.join(matches, "anchor_id").select(
        "anchor_id", "label", "vector", "match_id", "match_score",
        F.ceil(F.col("match_score") * low / 100).cast("double").alias("low"),
        F.floor(F.col("match_score") * high / 100).cast("double").alias("high"),
    ).where("low <= high")
    return _best(ranges, held, blocks, negatives, same=False).select(
        "anchor_id", F.col("match_id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("match_score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
