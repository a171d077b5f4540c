"""Comment spam scoring: features, scaling, score, weak labels and rankings.

The pipeline collapses identical comments first (one shuffle with map-side
partial counts, so a text repeated millions of times is pre-aggregated before
it moves), then evaluates the string features once per distinct comment.
Global minima, maxima and the quantile limit enter the row expressions as
scalar subqueries: no driver round trip and no join against the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blogsift.functions.text import (
    BLACKLIST,
    count_blacklist,
    count_links,
    is_blacklisted_author,
    link_hosts,
    normalize_author,
)
from blogsift.operators.ranking import exact_quantile, with_global_row_number, with_running_sums
from blogsift.workspace import ensure_checkpoint_dir

FEATURES = ("num_of_links", "count", "blacklist_count")
GROUP_KEYS = ("comment_content", "author", "spam")
# Limit kept from an earlier run of the quantile rule, for the fixed-limit label.
FIXED_SPAM_LIMIT = 0.006015550886152264


def tag_source(df: DataFrame, spam: bool) -> DataFrame:
    """Constant source label: false for crawled comments, true for known spam."""
    return df.withColumn("spam", F.lit(spam))


def union_labelled(comments: DataFrame, known_spam: DataFrame) -> DataFrame:
    """Bag union of crawled comments (spam = false) and known spam (spam = true)."""
    cols = ["comment_content", "author"]
    left = tag_source(comments.select(*cols), False)
    right = tag_source(known_spam.select(*cols), True)
    return left.unionByName(right)


def valid_comments(df: DataFrame) -> DataFrame:
    """Rows with non-null content (empty strings stay), projected to the group keys."""
    return df.filter(F.col("comment_content").isNotNull()).select(*GROUP_KEYS)


def count_repeats(df: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """One row per distinct ``keys`` with ``count``, the number of rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def spam_features(comments: DataFrame, known_spam: DataFrame, blacklist: Sequence[str] = BLACKLIST) -> DataFrame:
    """Distinct comments with repeat count, link count, blacklist count and anonymous flag."""
    groups = count_repeats(valid_comments(union_labelled(comments, known_spam)))
    return groups.select(
        "comment_content",
        "author",
        "spam",
        is_blacklisted_author("author").alias("is_anonymous"),
        count_links("comment_content").alias("num_of_links"),
        count_blacklist("comment_content", blacklist).alias("blacklist_count"),
        F.col("count").cast("long").alias("count"),
    )


def feature_ranges(features: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """One row with the global minimum and maximum of each feature."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return features.agg(*aggs)


def min_max_scale(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Replace each feature by (v - min) / (max - min); a constant feature scales to 0.0."""
    ranges = feature_ranges(df, cols)
    bounds = ranges.select(F.struct(*ranges.columns).alias("r")).scalar()
    out = df
    for c in cols:
        lo = bounds.getField(f"min_{c}").cast("double")
        hi = bounds.getField(f"max_{c}").cast("double")
        scaled = F.when(hi == lo, F.lit(0.0)).otherwise(
            (F.col(c).cast("double") - lo) / (hi - lo)
        )
        out = out.withColumn(c, scaled)
    return out


def spam_score(links: Column, count: Column, blacklist: Column, plain_mean: bool = False) -> Column:
    """Weighted score (links + count + 2 * blacklist) / 4, or the plain mean / 3."""
    if plain_mean:
        return (links + count + blacklist) / F.lit(3.0)
    return (links + count + F.lit(2.0) * blacklist) / F.lit(4.0)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to ``spark.checkpoint.dir``.

    The distinct-comment table feeds the feature ranges, the quantile and the
    final rows; checkpointing it once means the raw comments are scanned and
    shuffled once, and a lost executor re-reads files instead of recomputing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def score_comments(features: DataFrame, plain_mean: bool = False) -> DataFrame:
    """Scale the three features and add ``spam_factor``."""
    scaled = min_max_scale(materialize(features))
    return scaled.withColumn(
        "spam_factor",
        spam_score(
            F.col("num_of_links"), F.col("count"), F.col("blacklist_count"), plain_mean
        ),
    )


def spam_limit(scored: DataFrame, numerator: int = 98, denominator: int = 100) -> DataFrame:
    """One row ``(n, limit)``: the exact quantile of ``spam_factor`` over groups."""
    return exact_quantile(scored, "spam_factor", numerator, denominator)


def _limit_column(scored: DataFrame) -> Column:
    return spam_limit(scored).select("limit").scalar()


def weak_label(scored: DataFrame, limit: Column | float | None = None) -> DataFrame:
    """``label`` = 1 when known spam or ``spam_factor >= limit`` (the 0.98 quantile)."""
    limit = _limit_column(scored) if limit is None else limit
    hit = F.col("spam") | (F.col("spam_factor") >= limit)
    return scored.withColumn("label", F.when(hit, 1).otherwise(0).cast("int"))


def flag_spam(scored: DataFrame, limit: Column | float | None = None) -> DataFrame:
    """Overwrite ``spam`` with ``spam_factor >= limit`` (quantile limit by default)."""
    limit = _limit_column(scored) if limit is None else F.lit(limit)
    return scored.withColumn("spam", F.col("spam_factor") >= limit)


def scored_comments(
    comments: DataFrame, known_spam: DataFrame, plain_mean: bool = False, blacklist: Sequence[str] = BLACKLIST
) -> DataFrame:
    """The scored table: scaled features, ``spam_factor`` and weak ``label`` per group."""
    scored = score_comments(spam_features(comments, known_spam, blacklist), plain_mean)
    return weak_label(scored)


def _content_order(score: str) -> list[Column]:
    return [
        F.col(score).desc(),
        F.col("comment_content").asc(),
        F.col("author").asc_nulls_first(),
        F.col("spam").asc(),
    ]


def top_spam(scored: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` groups with the highest ``spam_factor`` with their 1-based ``rank``.

    ``orderBy().limit()`` plans as a distributed top-k: each partition keeps
    its best ``n`` rows and only those meet in the final merge.
    """
    order = _content_order("spam_factor")
    top = scored.orderBy(*order).limit(n)
    # At most n rows remain, so a window over them all is bounded by n.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_by_features(features: DataFrame) -> DataFrame:
    """All groups ordered by links, count and blacklist count, descending, with ``position``."""
    order = [
        F.col("num_of_links").desc(),
        F.col("count").desc(),
        F.col("blacklist_count").desc(),
        F.col("comment_content").asc(),
        F.col("author").asc_nulls_first(),
        F.col("spam").asc(),
    ]
    return with_global_row_number(features, order, out="position")


def repeat_counts_by_text(comments: DataFrame, known_spam: DataFrame) -> DataFrame:
    """How often each exact text occurs across both corpora, any author or source."""
    rows = valid_comments(union_labelled(comments, known_spam))
    return count_repeats(rows, ["comment_content"])


def derive_blacklist(known_spam: DataFrame, min_len: int = 3, top: int = 100) -> DataFrame:
    """The ``top`` most frequent words of at least ``min_len`` characters in known spam."""
    words = known_spam.filter(F.col("comment_content").isNotNull()).select(
        F.explode(F.split(F.lower("comment_content"), "[^A-Za-z0-9_]+")).alias("term")
    )
    counts = (
        words.filter(F.length("term") >= min_len)
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    order = [F.col("occurrences").desc(), F.col("term").asc()]
    best = counts.orderBy(*order).limit(top)
    # At most ``top`` rows remain, so a window over them all is bounded.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), "term", "occurrences")


def precision_recall(scored: DataFrame) -> DataFrame:
    """Precision and recall of finding known spam, with every ``spam_factor`` as the limit.

    Equal factors are counted together first, so only distinct values are ordered.
    """
    steps = scored.groupBy(F.col("spam_factor").alias("limit")).agg(
        F.count(F.lit(1)).alias("n_flagged"), F.count_if("spam").alias("n_hits")
    )
    spam_groups = scored.select(F.count_if("spam").alias("n")).scalar()
    return with_running_sums(steps, [F.col("limit").desc()], ["n_flagged", "n_hits"]).select(
        "limit", "n_flagged", "n_hits", (F.col("n_hits") / F.col("n_flagged")).alias("precision"),
        F.try_divide("n_hits", spam_groups).alias("recall"),
    )


def author_profile(comments: DataFrame, known_spam: DataFrame) -> DataFrame:
    """Per author in lower case: comments, distinct texts, share labelled spam and mean spam factor.

    Repeats weigh as often as they were posted. Known spam takes part in the
    scores only. Null and empty authors have a row each.
    """
    features = spam_features(comments, known_spam).withColumn("copies", F.col("count"))
    copies = F.col("copies")
    return (
        weak_label(score_comments(features)).where(~F.col("spam"))
        .groupBy(normalize_author("author").alias("author"))
        .agg(
            F.sum(copies).alias("n_comments"),
            F.count_distinct("comment_content").alias("n_texts"),
            (F.sum(copies * F.col("label")) / F.sum(copies)).alias("spam_share"),
            (F.sum(copies * F.col("spam_factor")) / F.sum(copies)).alias("mean_spam_factor"),
        )
    )


def link_host_counts(comments: DataFrame, known_spam: DataFrame) -> DataFrame:
    """Per linked host: the comments, their distinct authors, and the known spam that link to it."""
    rows = union_labelled(comments, known_spam).select(
        "author", "spam", F.explode(link_hosts("comment_content")).alias("host")
    )
    return rows.groupBy("host").agg(
        F.count_if(~F.col("spam")).alias("n_comments"),
        F.count_distinct(F.when(~F.col("spam"), F.col("author"))).alias("n_authors"),
        F.count_if("spam").alias("n_known_spam"),
    )
