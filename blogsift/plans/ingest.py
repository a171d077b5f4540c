"""Ingestion jobs: Atom feeds to posts and comments, crawler JSON lines to rows.

Feed ingestion runs as a checkpointed stream over the fetch table (an
``availableNow`` trigger for the batch jobs, one file per micro-batch for the
streaming ones), so a stopped run resumes without repeating or losing
fetches. The end-to-end jobs feed the ingested records straight into spam
scoring and post similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.operators import keywords as kw
from blogsift.operators import models, spam
from blogsift.plans.similarity import enrich_with_nearest
from blogsift.plans.spam import SCORED_COLUMNS
from blogsift.sources import feeds
from blogsift.sources import json_lines as jl
from blogsift.streaming import feed_ingest as fi
from blogsift.streaming import repeat_counts as rc
from blogsift.workspace import job_dir, load_table, table_pattern, write_table


def _ingest(spark: SparkSession, data_dir: str, table: str, kind: str, out_dir: str | None,
            max_files: int | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, f"ingest_{table}")
    fi.run_feed_ingest(spark, table_pattern(data_dir, table), out_dir, kind, max_files_per_trigger=max_files)
    return fi.read_records(spark, out_dir, kind)


def ingest_post_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The post ingestion job: every entry of every parsable post feed, cleaned, as JSON lines."""
    return _ingest(spark, data_dir, "post_feeds", fi.POSTS, out_dir)


def ingest_comment_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The comment ingestion job: every entry of every parsable comment feed, appended to a table."""
    return _ingest(spark, data_dir, "comment_feeds", fi.COMMENTS, out_dir)


def stream_post_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post ingestion as a stream, one fetch file per micro-batch, exactly once across restarts."""
    return _ingest(spark, data_dir, "post_feeds", fi.POSTS, out_dir, max_files=1)


def stream_comment_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comment ingestion as a stream, one fetch file per micro-batch, exactly once across restarts."""
    return _ingest(spark, data_dir, "comment_feeds", fi.COMMENTS, out_dir, max_files=1)


def feed_fetch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed fetch that ingestion sets aside, with the reason, so that it can be queued again."""
    posts, comments = (
        feeds.quarantined(feeds.parse_fetches(load_table(spark, data_dir, table))).select(
            F.lit(kind).alias("feed"), "fetch_id", "url", "status", "reason"
        )
        for kind, table in (("post", "post_feeds"), ("comment", "comment_feeds"))
    )
    return posts.unionByName(comments)


def regex_zip_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawler's literal regex-and-zip extraction over raw feed bodies."""
    return feeds.regex_zip_feed_posts(load_table(spark, data_dir, "post_feeds"))


def regex_zip_feed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawler's literal regex-and-zip extraction over raw comment feed bodies."""
    return feeds.regex_zip_feed_comments(load_table(spark, data_dir, "comment_feeds"))


def feed_comment_spam_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest comment feeds, add known spam, score and label every distinct comment."""
    out_dir = job_dir(spark, "feed_comment_spam_scores", out_dir)
    comments = ingest_comment_feeds(spark, data_dir, f"{out_dir}/ingest")
    known = load_table(spark, data_dir, "known_spam")
    scored = spam.scored_comments(comments, known).select(*SCORED_COLUMNS)
    return write_table(scored, f"{out_dir}/scored")


def classify_new_feed_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the spam classifier on the collected comments, then classify those of the fetched feeds.

    The model (coefficients and the training range of each feature) is written
    as a one-row table, so that later batches can be scored without training.
    """
    out_dir = job_dir(spark, "classify_new_feed_comments", out_dir)
    training = spam.materialize(spam.spam_features(load_table(spark, data_dir, "blog_comments"), load_table(spark, data_dir, "known_spam")))
    labelled = write_table(
        spam.weak_label(spam.score_comments(training)).select(*models.CLASSIFIER_FEATURES, "label"), f"{out_dir}/training"
    )
    weights = models.fit_logistic(labelled, models.CLASSIFIER_FEATURES, "label")
    names = ["intercept", *models.CLASSIFIER_FEATURES]
    model = write_table(
        spam.feature_ranges(training).select("*", *[F.lit(w).alias(n) for n, w in zip(names, weights)]), f"{out_dir}/model"
    ).first()
    new = ingest_comment_feeds(spark, data_dir, f"{out_dir}/ingest").where("comment_content IS NOT NULL")
    found = spam.spam_features(new.select("comment_content", "author"), new.select("comment_content", "author").limit(0))
    for name in models.CLASSIFIER_FEATURES:
        low, high = float(model[f"min_{name}"] or 0), float(model[f"max_{name}"] or 0)
        scaled = (F.col(name).cast("double") - low) / (high - low) if high > low else F.lit(0.0)
        found = found.withColumn(name, scaled)
    score = models.linear_predict(models.CLASSIFIER_FEATURES, weights)
    found = found.withColumn("probability", 1 / (1 + F.exp(-score))).alias("f")
    same = (F.col("n.comment_content") == F.col("f.comment_content")) & F.col("n.author").eqNullSafe(F.col("f.author"))
    return new.alias("n").join(found, same).select(
        "n.fetch_id", "n.entry_pos", "n.comment_content", "n.author", *[f"f.{n}" for n in models.CLASSIFIER_FEATURES],
        "f.probability", (F.col("f.probability") > 0.5).cast("int").alias("prediction"),
    )


def feed_post_nearest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest and clean post feeds, then find each post's most similar other post."""
    out_dir = job_dir(spark, "feed_post_nearest", out_dir)
    records = ingest_post_feeds(spark, data_dir, f"{out_dir}/ingest")
    posts = fi.latest_fetch_posts(records, load_table(spark, data_dir, "post_feeds"))
    prepared = kw.prepare_posts(posts, content_cleaned=True).select("post_id", "keywords")
    return write_table(enrich_with_nearest(prepared.checkpoint(eager=True)), f"{out_dir}/enriched")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "spider_lines").select("file", "line_no", "line")


def load_comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawler's comment lines read with the declared schema; bad lines as all-null rows."""
    return jl.load_comment_lines(_lines(spark, data_dir)).select(*jl.LINE_COLUMNS)


def quarantine_comment_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep well-formed comment objects; write every other non-empty line to a quarantine table."""
    out_dir = job_dir(spark, "quarantine_comment_lines", out_dir)
    good, bad = jl.split_comment_lines(_lines(spark, data_dir))
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return write_table(good.select(*jl.LINE_COLUMNS), f"{out_dir}/comments")


def json_array_files_to_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Objects of files written as one JSON array, rewritten as JSON lines."""
    out_dir = job_dir(spark, "json_array_files_to_lines", out_dir)
    rows, failed = jl.json_array_documents(_lines(spark, data_dir))
    failed.write.mode("errorifexists").parquet(f"{out_dir}/failed_files")
    jl.write_json_lines(rows, f"{out_dir}/lines")
    return jl.read_written_json_lines(spark, f"{out_dir}/lines", rows.schema)


def stream_comment_repeat_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running counts per (comment_content, author) over the comment table read as a stream."""
    out_dir = out_dir or job_dir(spark, "stream_comment_repeat_counts")
    rc.run_repeat_counts(spark, table_pattern(data_dir, "blog_comments"), out_dir)
    return rc.current_counts(spark, out_dir)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect; tables as views).

_LINE_BODY = r"regexp_replace(line, ',\s*$', '')"
_IS_OBJECT = (
    f"coalesce(json_type(CASE WHEN json_valid({_LINE_BODY}) THEN {_LINE_BODY} ELSE '0' END) = 'OBJECT', false)"
)


def _field(name: str, body: str) -> str:
    return f"json_extract_string({body}, '$.{name}')"


_CHECKED_LINES = f"""
  SELECT file, line_no, {_IS_OBJECT} AS ok,
         CASE WHEN {_IS_OBJECT} THEN {_LINE_BODY} ELSE '{{}}' END AS b
  FROM spider_lines WHERE line <> ''
"""

LOAD_COMMENT_LINES_SQL = f"""
SELECT file, line_no,
       CASE WHEN ok THEN {_field("comment_content", "b")} END AS comment_content,
       CASE WHEN ok THEN {_field("published_date", "b")} END AS published_date,
       CASE WHEN ok THEN {_field("author", "b")} END AS author
FROM ({_CHECKED_LINES})
"""

QUARANTINE_COMMENT_LINES_SQL = f"""
SELECT file, line_no,
       {_field("comment_content", "b")} AS comment_content,
       {_field("published_date", "b")} AS published_date,
       {_field("author", "b")} AS author
FROM ({_CHECKED_LINES}) WHERE ok
"""

JSON_ARRAY_FILES_TO_LINES_SQL = f"""
WITH d AS (
  SELECT file, string_agg(line, chr(10) ORDER BY line_no) AS text
  FROM spider_lines
  WHERE file IN (SELECT file FROM spider_lines WHERE line_no = 1 AND line = '[')
  GROUP BY file
),
v AS (
  SELECT file, CASE WHEN json_valid(text) AND json_type(CASE WHEN json_valid(text) THEN text ELSE '0' END) = 'ARRAY'
                    THEN text END AS text
  FROM d
),
e AS (
  SELECT file, i + 1 AS pos, json_extract(text, '$[' || i || ']') AS el
  FROM (SELECT * FROM v WHERE text IS NOT NULL) v, range(CAST(json_array_length(text) AS BIGINT)) t(i)
)
SELECT file, CAST(pos AS INTEGER) AS pos,
       {_field("comment_content", "el")} AS comment_content,
       {_field("published_date", "el")} AS published_date,
       {_field("author", "el")} AS author
FROM e WHERE json_type(el) = 'OBJECT'
"""
