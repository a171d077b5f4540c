"""Spam jobs over the crawled comments and the known-spam corpus.

Each job reads ``blog_comments`` and ``known_spam`` from a data folder and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over tables registered under their names; the tests compare the jobs
with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.functions.text import BLACKLIST
from blogsift.operators import spam as ops
from blogsift.workspace import job_dir, load_table, write_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "blog_comments"), load_table(spark, data_dir, "known_spam")


def spam_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct (content, author, source): repeats, links, blacklist hits, anonymous flag."""
    return ops.spam_features(*_inputs(spark, data_dir))


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global minimum and maximum of the three raw features over distinct comments."""
    return ops.feature_ranges(spam_features(spark, data_dir)).select(
        "min_num_of_links", "max_num_of_links", "min_count", "max_count",
        "min_blacklist_count", "max_blacklist_count",
    )


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features, spam factor and weak label per distinct comment (not written)."""
    return ops.scored_comments(*_inputs(spark, data_dir))


SCORED_COLUMNS = [
    "comment_content", "author", "spam", "is_anonymous", "num_of_links",
    "blacklist_count", "count", "spam_factor", "label",
]


def spam_scored_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scoring job: score and label every distinct comment and write the table."""
    out_dir = job_dir(spark, "spam_scored_comments", out_dir)
    return write_table(scored(spark, data_dir).select(*SCORED_COLUMNS), out_dir)


def top_spam_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 distinct comments with the highest spam factor, ranked 1 to 20."""
    top = ops.top_spam(scored(spark, data_dir), 20)
    return top.select("rank", *SCORED_COLUMNS)


def spam_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.98 quantile of the spam factor over distinct comments: ``(n, limit)``."""
    features = spam_features(spark, data_dir)
    return ops.spam_limit(ops.score_comments(features))


def approx_spam_threshold(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.98 quantile with rank error at most n / ``accuracy``.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so the cost does not depend on sorting the whole column.
    """
    s = ops.score_comments(spam_features(spark, data_dir))
    return s.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("spam_factor", 0.98, accuracy).cast("double").alias("limit"),
    )


FLAG_COLUMNS = [
    "comment_content", "author", "is_anonymous", "num_of_links", "blacklist_count",
    "count", "spam_factor", "spam",
]


def spam_flag_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel ``spam`` as ``spam_factor >= limit`` at the 0.98 quantile."""
    s = ops.score_comments(spam_features(spark, data_dir))
    return ops.flag_spam(s).select(*FLAG_COLUMNS)


def spam_flag_fixed_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel ``spam`` against the fixed limit kept from an earlier quantile run."""
    s = ops.score_comments(spam_features(spark, data_dir))
    return ops.flag_spam(s, ops.FIXED_SPAM_LIMIT).select(*FLAG_COLUMNS)


def spam_plain_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam factor as the plain mean of the scaled features, with its own limit and label."""
    s = ops.score_comments(spam_features(spark, data_dir), plain_mean=True)
    return ops.weak_label(s).select(
        "comment_content", "author", "spam", "num_of_links", "blacklist_count",
        "count", "spam_factor", "label",
    )


def rank_comment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct comment with its ``position`` by links, count and blacklist hits."""
    ranked = ops.rank_by_features(spam_features(spark, data_dir))
    return ranked.select(
        F.col("position").cast("long").alias("position"), "comment_content", "author", "spam",
        "is_anonymous", "num_of_links", "blacklist_count", "count",
    )


def repeat_counts_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each exact text occurs across crawled comments and known spam."""
    return ops.repeat_counts_by_text(*_inputs(spark, data_dir))


def derive_spam_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words (3+ characters) of the known-spam corpus."""
    return ops.derive_blacklist(load_table(spark, data_dir, "known_spam"))


def spam_scores_derived_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring job with the words that known spam uses most in place of the fixed blacklist."""
    comments, known = _inputs(spark, data_dir)
    terms = [r.term for r in ops.derive_blacklist(known).collect()]  # at most 100 words
    return ops.scored_comments(comments, known, blacklist=terms).select(*SCORED_COLUMNS)


def spam_score_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the spam factor finds known spam, at every possible limit."""
    return ops.precision_recall(ops.score_comments(spam_features(spark, data_dir)))


def spam_author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, distinct texts, spam share and mean spam factor of every comment author."""
    return ops.author_profile(*_inputs(spark, data_dir))


def spam_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that comments and known spam link to, with how many of each do."""
    return ops.link_host_counts(*_inputs(spark, data_dir))


# ---------------------------------------------------------------------------
# Equivalent SQL for the jobs above (DuckDB dialect; tables as views).


def _substring_count_sql(col: str, term: str) -> str:
    return f"((length({col}) - length(replace({col}, '{term}', ''))) // {len(term)})"


_BLACKLIST_SQL = " + ".join(_substring_count_sql("comment_content", t) for t in BLACKLIST)

SPAM_FEATURES_SQL = f"""
WITH u AS (
  SELECT comment_content, author, false AS spam FROM blog_comments
  UNION ALL
  SELECT comment_content, author, true AS spam FROM known_spam
), g AS (
  SELECT comment_content, author, spam, count(*) AS cnt
  FROM u WHERE comment_content IS NOT NULL
  GROUP BY comment_content, author, spam
)
SELECT comment_content, author, spam,
       coalesce(author = 'Anonymous', false) AS is_anonymous,
       CAST({_substring_count_sql("comment_content", "http")} AS INTEGER) AS num_of_links,
       CAST({_BLACKLIST_SQL} AS INTEGER) AS blacklist_count,
       CAST(cnt AS BIGINT) AS count
FROM g
"""

FEATURE_RANGES_SQL = f"""
WITH f AS ({SPAM_FEATURES_SQL})
SELECT min(num_of_links) AS min_num_of_links, max(num_of_links) AS max_num_of_links,
       min(count) AS min_count, max(count) AS max_count,
       min(blacklist_count) AS min_blacklist_count, max(blacklist_count) AS max_blacklist_count
FROM f
"""


def _scaled_sql(score: str) -> str:
    return f"""
WITH f AS ({SPAM_FEATURES_SQL}),
r AS (
  SELECT min(num_of_links)::DOUBLE AS l0, max(num_of_links)::DOUBLE AS l1,
         min(count)::DOUBLE AS c0, max(count)::DOUBLE AS c1,
         min(blacklist_count)::DOUBLE AS b0, max(blacklist_count)::DOUBLE AS b1
  FROM f
),
s AS (
  SELECT f.comment_content, f.author, f.spam, f.is_anonymous,
         CASE WHEN r.l1 = r.l0 THEN 0.0 ELSE (f.num_of_links::DOUBLE - r.l0) / (r.l1 - r.l0) END AS num_of_links,
         CASE WHEN r.b1 = r.b0 THEN 0.0 ELSE (f.blacklist_count::DOUBLE - r.b0) / (r.b1 - r.b0) END AS blacklist_count,
         CASE WHEN r.c1 = r.c0 THEN 0.0 ELSE (f.count::DOUBLE - r.c0) / (r.c1 - r.c0) END AS count
  FROM f, r
),
sc AS (SELECT *, {score} AS spam_factor FROM s),
q AS (
  SELECT count(*) AS n FROM sc
),
lim AS (
  SELECT q.n, (SELECT spam_factor FROM (
      SELECT spam_factor, row_number() OVER (ORDER BY spam_factor) AS rn FROM sc) t
    WHERE rn = (98 * q.n + 99) // 100) AS lim
  FROM q
)
"""


_WEIGHTED = "((num_of_links + count) + 2.0 * blacklist_count) / 4.0"
_PLAIN = "((num_of_links + count) + blacklist_count) / 3.0"

SPAM_SCORED_COMMENTS_SQL = _scaled_sql(_WEIGHTED) + """
SELECT comment_content, author, spam, is_anonymous, num_of_links, blacklist_count, count,
       spam_factor, CASE WHEN spam OR spam_factor >= lim.lim THEN 1 ELSE 0 END AS label
FROM sc, lim
"""

TOP_SPAM_COMMENTS_SQL = f"""
WITH scored AS ({SPAM_SCORED_COMMENTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY spam_factor DESC, comment_content ASC,
                               author ASC NULLS FIRST, spam ASC) AS INTEGER) AS rank, *
FROM scored
ORDER BY spam_factor DESC, comment_content ASC, author ASC NULLS FIRST, spam ASC
LIMIT 20
"""

SPAM_THRESHOLD_SQL = _scaled_sql(_WEIGHTED) + """
SELECT CAST(n AS BIGINT) AS n, lim AS "limit" FROM lim
"""

SPAM_FLAG_QUANTILE_SQL = _scaled_sql(_WEIGHTED) + """
SELECT comment_content, author, is_anonymous, num_of_links, blacklist_count, count,
       spam_factor, spam_factor >= lim.lim AS spam
FROM sc, lim
"""

SPAM_FLAG_FIXED_THRESHOLD_SQL = _scaled_sql(_WEIGHTED) + f"""
SELECT comment_content, author, is_anonymous, num_of_links, blacklist_count, count,
       spam_factor, spam_factor >= {ops.FIXED_SPAM_LIMIT!r} AS spam
FROM sc
"""

SPAM_PLAIN_MEAN_SCORE_SQL = _scaled_sql(_PLAIN) + """
SELECT comment_content, author, spam, num_of_links, blacklist_count, count,
       spam_factor, CASE WHEN spam OR spam_factor >= lim.lim THEN 1 ELSE 0 END AS label
FROM sc, lim
"""

RANK_COMMENT_FEATURES_SQL = f"""
WITH f AS ({SPAM_FEATURES_SQL})
SELECT row_number() OVER (ORDER BY num_of_links DESC, count DESC, blacklist_count DESC,
                          comment_content ASC, author ASC NULLS FIRST, spam ASC) AS position,
       comment_content, author, spam, is_anonymous, num_of_links, blacklist_count, count
FROM f
"""

REPEAT_COUNTS_BY_TEXT_SQL = """
WITH u AS (
  SELECT comment_content FROM blog_comments
  UNION ALL
  SELECT comment_content FROM known_spam
)
SELECT comment_content, count(*) AS count FROM u
WHERE comment_content IS NOT NULL GROUP BY comment_content
"""

DERIVE_SPAM_BLACKLIST_SQL = """
WITH w AS (
  SELECT unnest(regexp_split_to_array(lower(comment_content), '[^A-Za-z0-9_]+')) AS term
  FROM known_spam WHERE comment_content IS NOT NULL
), c AS (
  SELECT term, count(*) AS occurrences FROM w WHERE length(term) >= 3 GROUP BY term
)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term ASC) AS INTEGER) AS rank,
       term, occurrences
FROM c ORDER BY occurrences DESC, term ASC LIMIT 100
"""

SPAM_SCORE_PRECISION_RECALL_SQL = _scaled_sql(_WEIGHTED) + """
, steps AS (
  SELECT spam_factor, count(*) AS n, count(*) FILTER (WHERE spam) AS hits FROM sc GROUP BY spam_factor
), sums AS (
  SELECT spam_factor, CAST(sum(n) OVER w AS BIGINT) AS n_flagged, CAST(sum(hits) OVER w AS BIGINT) AS n_hits
  FROM steps WINDOW w AS (ORDER BY spam_factor DESC)
)
SELECT spam_factor AS "limit", n_flagged, n_hits, n_hits / n_flagged AS precision,
       n_hits / nullif((SELECT sum(hits) FROM steps), 0) AS recall
FROM sums
"""

SPAM_AUTHOR_PROFILE_SQL = f"""
WITH scored AS ({SPAM_SCORED_COMMENTS_SQL})
SELECT lower(c.author) AS author, count(*) AS n_comments, count(DISTINCT c.comment_content) AS n_texts,
       avg(s.label) AS spam_share, avg(s.spam_factor) AS mean_spam_factor
FROM blog_comments c
JOIN scored s ON NOT s.spam AND s.comment_content = c.comment_content AND s.author IS NOT DISTINCT FROM c.author
GROUP BY lower(c.author)
"""

# Starts are found first; a link inside another link's host counts too.
SPAM_LINK_HOSTS_SQL = """
WITH texts AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT comment_content AS t, author, false AS spam FROM blog_comments
    UNION ALL SELECT comment_content, author, true FROM known_spam
  )
), links AS (
  SELECT id, author, spam,
         unnest(list_transform(range(1, length(t)), lambda i: regexp_extract(t[i:i + 300], '^(?i:https?://)([A-Za-z0-9._-]*)', 1))) AS host
  FROM texts WHERE t ILIKE '%http%'
), hosts AS (
  SELECT DISTINCT id, author, spam, lower(rtrim(host, '.')) AS host FROM links WHERE rtrim(host, '.') <> ''
)
SELECT host, count(*) FILTER (WHERE NOT spam) AS n_comments,
       count(DISTINCT author) FILTER (WHERE NOT spam) AS n_authors, count(*) FILTER (WHERE spam) AS n_known_spam
FROM hosts GROUP BY host
"""
