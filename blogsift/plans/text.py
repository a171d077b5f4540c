"""Post text jobs: cleaning, keywords, vocabulary, TF-IDF, indexes and merges.

Every job reads ``blog_posts`` (and ``blog_comments`` for the comment merge)
from a data folder. Posts are reduced to the latest crawl of each post id
before any text work, so a post crawled many times is processed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.functions.text import (
    INNER_TAG,
    SIMPLE_SCRIPT_STYLE,
    WHOLE_SCRIPT_STYLE,
    parse_feed_time,
    url_host,
)
from blogsift.functions.tokens import ENGLISH_STOP_WORDS, NON_WORD
from blogsift.operators import keywords as kw
from blogsift.operators.merge import latest_per_key, merge_into
from blogsift.sources.json_lines import read_written_json_lines, write_json_lines
from blogsift.workspace import ensure_checkpoint_dir, job_dir, load_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "blog_posts")


def prepared_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each post with its keyword columns."""
    return kw.prepare_posts(kw.latest_posts(_posts(spark, data_dir)))


def post_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, keywords)`` of the latest posts, checkpointed once.

    The similarity and clustering jobs read the keywords several times (TF-IDF
    counts, the list of posts, the nearest post's keywords), so the cleaning
    and tokenising run once and later reads come from the checkpoint.
    """
    ensure_checkpoint_dir(spark)
    return prepared_posts(spark, data_dir).select("post_id", "keywords").checkpoint(eager=True)


def clean_post_content(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning job: clean every post's HTML and write the posts as JSON lines."""
    posts = _posts(spark, data_dir).select(*kw.POST_COLUMNS)
    cleaned = kw.clean_posts(posts)
    out_dir = job_dir(spark, "clean_post_content", out_dir)
    write_json_lines(cleaned, out_dir)
    return read_written_json_lines(spark, out_dir, cleaned.schema)


def clean_html_thorough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post content with whole script and style elements removed, any case or body."""
    posts = _posts(spark, data_dir).select("post_id", "crawled_at", "post_content")
    return kw.clean_posts(posts, thorough=True)


def merge_crawled_posts(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Upsert the crawled posts into a current-posts table keyed by post id."""
    target_dir = target_dir or job_dir(spark, "merge_crawled_posts")
    return merge_into(
        target_dir, load_table(spark, data_dir, "blog_posts"), kw.latest_posts,
        prepare=lambda posts: posts.select(*kw.POST_COLUMNS),
    )


COMMENT_MERGE_COLUMNS = [
    "comment_id", "comment_content", "published_date", "author", "fetched_at",
    "first_fetched_at", "n_fetches",
]


def _fetch_rows(comments: DataFrame) -> DataFrame:
    return comments.select(
        "comment_id", "comment_content", "published_date", "author", "fetched_at",
        F.col("fetched_at").alias("first_fetched_at"), F.lit(1).cast("long").alias("n_fetches"),
    )


def _combine_fetches(rows: DataFrame) -> DataFrame:
    best = latest_per_key(
        rows.select("comment_id", "fetched_at", "comment_content", "author", "published_date"),
        "comment_id",
        ["fetched_at", "comment_content", "author"],
    )
    stats = rows.groupBy("comment_id").agg(
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.sum("n_fetches").cast("long").alias("n_fetches"),
    )
    return best.join(stats, "comment_id", "inner").select(*COMMENT_MERGE_COLUMNS)


def merge_comment_fetches(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Upsert fetched comments into a table keyed by comment id, collapsing re-fetches."""
    target_dir = target_dir or job_dir(spark, "merge_comment_fetches")
    batch = load_table(spark, data_dir, "blog_comments")
    return merge_into(target_dir, batch, _combine_fetches, prepare=_fetch_rows)


def prepare_post_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: title and content keywords, their n-grams and the combined keywords."""
    return prepared_posts(spark, data_dir)


def keyword_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword with its document frequency and integer-division IDF."""
    return kw.vocabulary(post_keywords(spark, data_dir), "post_id", "keywords", "floor")


def idf_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword's IDF under the floor, real, smooth and collection modes."""
    return kw.idf_modes(post_keywords(spark, data_dir), "post_id", "keywords")


def post_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every keyword in every post, in long form."""
    return kw.tfidf(post_keywords(spark, data_dir), "post_id", "keywords", "floor")


def top_post_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-weighted keywords of each post."""
    return kw.top_keywords(post_tfidf(spark, data_dir), "post_id", 3)


def keyword_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword with the ascending list of posts holding it."""
    return kw.keyword_postings(post_keywords(spark, data_dir), "post_id", "keywords")


def keyword_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords with identical posting lists merged into topics."""
    return kw.keyword_topics(post_keywords(spark, data_dir), "post_id", "keywords")


def binary_bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of vocabulary terms per post with a fixed term index."""
    return kw.binary_bag_of_words(post_keywords(spark, data_dir), "post_id", "keywords")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts per post folded into 2^18 hashed buckets."""
    return kw.hashed_term_counts(post_keywords(spark, data_dir), "post_id", "keywords")


def tfidf_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF computed separately over titles and over contents."""
    ensure_checkpoint_dir(spark)
    fields = prepared_posts(spark, data_dir).select("post_id", "title_keywords", "content_keywords")
    return kw.field_tfidf(
        fields.checkpoint(eager=True), "post_id",
        [("title", "title_keywords"), ("content", "content_keywords")],
    )


def author_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased post authors indexed by frequency, most frequent first."""
    posts = kw.latest_posts(_posts(spark, data_dir)).select("post_id", F.lower("author").alias("author"))
    return kw.frequency_index(posts, "post_id", "author", "author_index")


def post_url_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post URLs indexed by frequency, most frequent first."""
    posts = kw.latest_posts(_posts(spark, data_dir)).select("post_id", "post_url")
    return kw.frequency_index(posts, "post_id", "post_url", "url_index")


def author_first_seen_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased post authors indexed in order of first crawl."""
    posts = kw.latest_posts(_posts(spark, data_dir)).select(
        "post_id", F.lower("author").alias("author"), "crawled_at"
    )
    return kw.first_seen_index(posts, "post_id", "author", "crawled_at", "author_index")


def post_url_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host of every post URL; null where the URL is malformed."""
    posts = _posts(spark, data_dir)
    return posts.select("post_id", "crawled_at", "post_url", url_host("post_url").alias("host"))


def parse_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation date of every post row as epoch seconds; null where it does not fit."""
    posts = _posts(spark, data_dir)
    return posts.select(
        "post_id", "crawled_at", "date_created",
        parse_feed_time("date_created").alias("created_epoch"),
    )


def comment_publish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication time of every fetched comment row as epoch seconds, and how late it was fetched.

    ``published_epoch`` reads ``published_date`` with the feed pattern (null
    when it does not fit); ``fetch_delay_days`` is the whole days between
    publication and fetch, the signal for late re-crawls.
    """
    comments = load_table(spark, data_dir, "blog_comments")
    epoch = parse_feed_time("published_date")
    return comments.select(
        "comment_id", "fetched_at", "published_date",
        epoch.alias("published_epoch"),
        F.floor((F.unix_seconds("fetched_at") - epoch) / F.lit(86400)).alias("fetch_delay_days"),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect; tables as views).

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_SQL_TAG_PASSES = 12


def clean_sql(expr: str, thorough: bool = False) -> str:
    """The cleaning rules as a DuckDB expression over ``expr``."""
    s = f"replace(replace({expr}, '&gt;', '>'), '&lt;', '<')"
    if thorough:
        s = f"regexp_replace({s}, '{WHOLE_SCRIPT_STYLE}', '', 'g')"
    else:
        s = f"regexp_replace({s}, '{SIMPLE_SCRIPT_STYLE}', '', 'g')"
    for _ in range(_SQL_TAG_PASSES):
        s = f"regexp_replace({s}, '{INNER_TAG}', '', 'g')"
    return s


def keywords_sql(expr: str) -> str:
    tokens = f"list_filter(regexp_split_to_array(lower({expr}), '{NON_WORD}'), lambda t: t <> '')"
    return f"coalesce(list_filter({tokens}, lambda t: NOT list_contains({_STOP_LIST}, t)), [])"


def ngrams_sql(expr: str, n: int) -> str:
    return (
        f"CASE WHEN len({expr}) >= {n} THEN list_transform(range(1, len({expr}) - {n - 2}), "
        f"lambda i: array_to_string({expr}[i:i + {n - 1}], ' ')) ELSE [] END"
    )


LATEST_POSTS_SQL = """
SELECT post_id, id, title, author, date_created, comment_count, post_url, post_content, crawled_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY post_id
    ORDER BY crawled_at DESC, post_content DESC NULLS LAST, title DESC NULLS LAST,
             id DESC NULLS LAST, author DESC NULLS LAST, date_created DESC NULLS LAST,
             comment_count DESC NULLS LAST, post_url DESC NULLS LAST) AS rn
  FROM blog_posts
) WHERE rn = 1
"""

MERGE_CRAWLED_POSTS_SQL = LATEST_POSTS_SQL

CLEAN_POST_CONTENT_SQL = f"""
SELECT post_id, id, title, author, date_created, comment_count, post_url,
       {clean_sql("post_content")} AS post_content, crawled_at
FROM blog_posts
"""

CLEAN_HTML_THOROUGH_SQL = f"""
SELECT post_id, crawled_at, {clean_sql("post_content", thorough=True)} AS post_content
FROM blog_posts
"""

PREPARE_POST_KEYWORDS_SQL = f"""
WITH p AS ({LATEST_POSTS_SQL}),
k AS (
  SELECT post_id, lower(author) AS author,
         {keywords_sql("title")} AS title_keywords,
         {keywords_sql(clean_sql("post_content"))} AS content_keywords
  FROM p
)
SELECT post_id, author, title_keywords, content_keywords,
       list_concat(title_keywords, content_keywords) AS keywords,
       {ngrams_sql("title_keywords", 2)} AS title_bigrams,
       {ngrams_sql("content_keywords", 10)} AS content_ngrams
FROM k
"""

_TERMS_SQL = f"""
WITH k AS ({PREPARE_POST_KEYWORDS_SQL}),
n AS (SELECT count(*) AS n_docs FROM k),
t AS (SELECT post_id, unnest(keywords) AS term FROM k),
tf AS (SELECT post_id, term, count(*) AS tf FROM t GROUP BY post_id, term),
v AS (
  SELECT term, count(*) AS df, sum(tf) AS occurrences, (SELECT n_docs FROM n) AS n_docs
  FROM tf GROUP BY term
),
vi AS (
  SELECT *, CASE WHEN n_docs // (df + 1) <= 0 THEN 0.0 ELSE ln(n_docs // (df + 1)) END AS idf
  FROM v
)
"""

KEYWORD_VOCABULARY_SQL = _TERMS_SQL + """
SELECT term, df, n_docs, idf FROM vi
"""

IDF_MODES_SQL = _TERMS_SQL + """
SELECT term, df, occurrences, idf AS idf_floor,
       ln(n_docs / (df + 1)) AS idf_real,
       ln((n_docs + 1) / (df + 1)) AS idf_smooth,
       ln((n_docs + 1) / (occurrences + 1)) AS idf_collection
FROM vi
"""

POST_TFIDF_SQL = _TERMS_SQL + """
SELECT tf.post_id, tf.term, tf.tf, tf.tf * vi.idf AS weight
FROM tf JOIN vi USING (term)
"""

TOP_POST_KEYWORDS_SQL = f"""
WITH w AS ({POST_TFIDF_SQL}),
r AS (SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY round(weight, 9) DESC, term ASC) AS INTEGER) AS rank,
             term, weight FROM w)
SELECT * FROM r WHERE rank <= 3
"""

KEYWORD_INVERTED_INDEX_SQL = _TERMS_SQL + """
SELECT term, list_sort(list(post_id)) AS post_ids, count(*) AS n_posts FROM tf GROUP BY term
"""

KEYWORD_TOPICS_SQL = f"""
WITH ix AS ({KEYWORD_INVERTED_INDEX_SQL})
SELECT post_ids, list_sort(list(term)) AS terms, CAST(count(*) AS INTEGER) AS n_terms
FROM ix GROUP BY post_ids
"""

BINARY_BAG_OF_WORDS_SQL = _TERMS_SQL + """
, ix AS (SELECT term, CAST(row_number() OVER (ORDER BY df DESC, term ASC) - 1 AS INTEGER) AS term_index FROM v)
SELECT tf.post_id, ix.term_index, tf.term FROM tf JOIN ix USING (term)
"""

TFIDF_BY_FIELD_SQL = f"""
WITH k AS ({PREPARE_POST_KEYWORDS_SQL}),
n AS (SELECT count(*) AS n_docs FROM k),
t AS (
  SELECT 'title' AS field, post_id, unnest(title_keywords) AS term FROM k
  UNION ALL
  SELECT 'content' AS field, post_id, unnest(content_keywords) AS term FROM k
),
tf AS (SELECT field, post_id, term, count(*) AS tf FROM t GROUP BY field, post_id, term),
v AS (SELECT field, term, count(*) AS df FROM tf GROUP BY field, term),
vi AS (
  SELECT field, term,
         CASE WHEN (SELECT n_docs FROM n) // (df + 1) <= 0 THEN 0.0
              ELSE ln((SELECT n_docs FROM n) // (df + 1)) END AS idf
  FROM v
)
SELECT tf.field, tf.post_id, tf.term, tf.tf, tf.tf * vi.idf AS weight
FROM tf JOIN vi USING (field, term)
"""

AUTHOR_FREQUENCY_INDEX_SQL = f"""
WITH p AS (SELECT post_id, lower(author) AS author FROM ({LATEST_POSTS_SQL})),
c AS (SELECT author, count(*) AS n FROM p WHERE author IS NOT NULL GROUP BY author),
ix AS (SELECT author, CAST(row_number() OVER (ORDER BY n DESC, author ASC) - 1 AS INTEGER) AS author_index FROM c)
SELECT p.post_id, p.author, ix.author_index FROM p LEFT JOIN ix USING (author)
"""

POST_URL_FREQUENCY_INDEX_SQL = f"""
WITH p AS (SELECT post_id, post_url FROM ({LATEST_POSTS_SQL})),
c AS (SELECT post_url, count(*) AS n FROM p WHERE post_url IS NOT NULL GROUP BY post_url),
ix AS (SELECT post_url, CAST(row_number() OVER (ORDER BY n DESC, post_url ASC) - 1 AS INTEGER) AS url_index FROM c)
SELECT p.post_id, p.post_url, ix.url_index FROM p LEFT JOIN ix USING (post_url)
"""

AUTHOR_FIRST_SEEN_INDEX_SQL = f"""
WITH p AS (SELECT post_id, lower(author) AS author, crawled_at FROM ({LATEST_POSTS_SQL})),
c AS (SELECT author, min(crawled_at) AS first FROM p WHERE author IS NOT NULL GROUP BY author),
ix AS (SELECT author, CAST(row_number() OVER (ORDER BY first ASC, author ASC) - 1 AS INTEGER) AS author_index FROM c)
SELECT p.post_id, p.author, ix.author_index FROM p LEFT JOIN ix USING (author)
"""

PARSE_POST_TIMES_SQL = r"""
SELECT post_id, crawled_at, date_created,
       CASE WHEN regexp_full_match(coalesce(date_created, ''),
                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})')
            THEN CAST(floor(epoch(try_strptime(replace(date_created, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'))) AS BIGINT)
       END AS created_epoch
FROM blog_posts
"""

COMMENT_PUBLISH_TIMES_SQL = r"""
WITH t AS (
  SELECT comment_id, fetched_at, published_date,
         CASE WHEN regexp_full_match(coalesce(published_date, ''),
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})')
              THEN CAST(floor(epoch(try_strptime(replace(published_date, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z'))) AS BIGINT)
         END AS published_epoch
  FROM blog_comments
)
SELECT comment_id, fetched_at, published_date, published_epoch,
       CAST(floor((floor(epoch(fetched_at)) - published_epoch) / 86400) AS BIGINT) AS fetch_delay_days
FROM t
"""
