"""Post text features: keywords, n-grams, vocabulary, IDF, TF-IDF and indexes.

The vocabulary is a DataFrame ``(term, df, n_docs, idf)``, never a driver map,
and TF-IDF stays in long form ``(post_id, term, tf, weight)`` so a post costs
rows in proportion to its distinct terms, not to the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blogsift.functions.text import clean_html, normalize_author
from blogsift.functions.tokens import concat_keywords, ngrams, remove_stop_words, tokenize
from blogsift.operators.merge import latest_per_key
from blogsift.operators.ranking import dense_index

POST_COLUMNS = (
    "post_id", "id", "title", "author", "date_created", "comment_count", "post_url",
    "post_content", "crawled_at",
)
IDF_MODES = ("floor", "real", "smooth", "collection")
# Buckets of the hashing-trick features (2^18).
HASH_BUCKETS = 262144


def latest_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: latest ``crawled_at``, then greatest content, then title."""
    return latest_per_key(
        posts.select(*POST_COLUMNS), "post_id", ["crawled_at", "post_content", "title"]
    ).select(*POST_COLUMNS)


def clean_posts(posts: DataFrame, thorough: bool = False) -> DataFrame:
    """Rewrite ``post_content`` with the HTML cleaning rules; other columns pass through."""
    return posts.withColumn("post_content", clean_html("post_content", thorough=thorough))


def prepare_posts(posts: DataFrame, content_cleaned: bool = False) -> DataFrame:
    """Per post: title and content keywords, their n-grams and the combined keywords.

    ``posts`` must hold one row per ``post_id``. Content is cleaned first
    unless ``content_cleaned`` says it already is.
    """
    content = F.col("post_content") if content_cleaned else clean_html("post_content")
    with_kw = posts.select(
        "post_id",
        normalize_author("author").alias("author"),
        remove_stop_words(tokenize("title")).alias("title_keywords"),
        remove_stop_words(tokenize(content)).alias("content_keywords"),
    )
    return with_kw.select(
        "post_id",
        "author",
        "title_keywords",
        "content_keywords",
        concat_keywords("title_keywords", "content_keywords").alias("keywords"),
        ngrams("title_keywords", 2).alias("title_bigrams"),
        ngrams("content_keywords", 10).alias("content_ngrams"),
    )


def term_counts(docs: DataFrame, id_col: str, tokens_col: str) -> DataFrame:
    """Long form ``(id, term, tf)``: occurrences of each term in each document."""
    return (
        docs.select(id_col, F.explode(tokens_col).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def document_frequency(docs: DataFrame, id_col: str, tokens_col: str) -> DataFrame:
    """``(term, df, occurrences, n_docs)``; ``n_docs`` counts documents with no terms too."""
    counts = term_counts(docs, id_col, tokens_col)
    n_docs = docs.select(id_col).agg(F.count(F.lit(1))).scalar()
    vocab = counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("occurrences")
    )
    return vocab.withColumn("n_docs", n_docs.cast("long"))


def idf_column(mode: str = "floor") -> Column:
    """IDF from ``df``, ``n_docs`` and ``occurrences`` columns.

    ``floor``: ln(n_docs div (df + 1)), 0 when the quotient is 0 (integer
    division, so common terms weigh 0); ``real``: ln(n_docs / (df + 1));
    ``smooth``: ln((n_docs + 1) / (df + 1)); ``collection``:
    ln((n_docs + 1) / (occurrences + 1)).
    """
    n, df = F.col("n_docs"), F.col("df")
    if mode == "floor":
        q = F.expr("n_docs div (df + 1)")
        return F.when(q <= 0, F.lit(0.0)).otherwise(F.log(q.cast("double")))
    if mode == "real":
        return F.log(n / (df + F.lit(1)))
    if mode == "smooth":
        return F.log((n + F.lit(1)) / (df + F.lit(1)))
    if mode == "collection":
        return F.log((n + F.lit(1)) / (F.col("occurrences") + F.lit(1)))
    raise ValueError(f"unknown IDF mode {mode!r}; use one of {IDF_MODES}")


def vocabulary(docs: DataFrame, id_col: str, tokens_col: str, mode: str = "floor") -> DataFrame:
    """``(term, df, n_docs, idf)`` per distinct term."""
    vocab = document_frequency(docs, id_col, tokens_col)
    return vocab.select("term", "df", "n_docs", idf_column(mode).alias("idf"))


def idf_modes(docs: DataFrame, id_col: str, tokens_col: str) -> DataFrame:
    """Each term's IDF under all four modes."""
    vocab = document_frequency(docs, id_col, tokens_col)
    return vocab.select(
        "term", "df", "occurrences",
        *[idf_column(m).alias(f"idf_{m}") for m in IDF_MODES],
    )


def tfidf(docs: DataFrame, id_col: str, tokens_col: str, mode: str = "floor") -> DataFrame:
    """Long form ``(id, term, tf, weight)`` with weight = tf * idf; zero weights kept."""
    counts = term_counts(docs, id_col, tokens_col)
    vocab = vocabulary(docs, id_col, tokens_col, mode).select("term", "df", "idf")
    joined = looked_up(counts, vocab, "term", "df")
    return joined.select(
        id_col, "term", "tf", (F.col("tf").cast("double") * F.col("idf")).alias("weight")
    )


def top_keywords(weights: DataFrame, id_col: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-weighted terms of each document, ties by term, with ``rank``.

    The window covers one document's distinct terms, so a partition holds no
    more than the terms of the documents hashed to it.
    """
    # Rank on the weight rounded to 9 places: tf * ln(q) can tie mathematically
    # (2 ln 27 = ln 729) yet differ in the last bit, and such ties go to the term.
    w = Window.partitionBy(id_col).orderBy(F.round("weight", 9).desc(), F.col("term").asc())
    ranked = weights.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(id_col, "rank", "term", "weight")


def keyword_postings(docs: DataFrame, id_col: str, tokens_col: str) -> DataFrame:
    """Inverted index: each term with the ascending list of documents holding it."""
    pairs = docs.select(id_col, F.explode(tokens_col).alias("term")).distinct()
    grouped = pairs.groupBy("term").agg(F.sort_array(F.collect_list(id_col)).alias("post_ids"))
    return grouped.withColumn("n_posts", F.size("post_ids").cast("long"))


def keyword_topics(docs: DataFrame, id_col: str, tokens_col: str) -> DataFrame:
    """Terms that occur in exactly the same documents, merged into one topic.

    Terms are grouped by a fingerprint of their documents (how many, and two
    sums modulo 2 of 64-bit hashes), which does not depend on their order and is
    summed before the shuffle. Only one term per topic then gets its list.
    """
    pairs = docs.select(id_col, F.explode(tokens_col).alias("term")).distinct()
    marks = [F.bit_xor(F.xxhash64(F.lit(i), id_col)).alias(f"mark{i}") for i in (1, 2)]
    terms = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("n"), *marks)
    topics = terms.groupBy("n", "mark1", "mark2").agg(F.sort_array(F.collect_list("term")).alias("terms")).select(
        F.col("terms")[0].alias("term"), "terms"
    )
    lists = pairs.join(topics.select("term"), "term", "left_semi").groupBy("term").agg(
        F.sort_array(F.collect_list(id_col)).alias("post_ids")
    )
    return lists.join(topics, "term").select("post_ids", "terms", F.size("terms").cast("int").alias("n_terms"))


# Keys whose rows are looked up apart from the others.
FREQUENT_KEYS = 1000


def looked_up(rows: DataFrame, table: DataFrame, key: str, count_col: str) -> DataFrame:
    """``rows`` with the columns of ``table`` (one row per ``key``), null where it has none.

    ``count_col`` tells how many rows have each key. The most frequent keys, of
    which there are at most ``FREQUENT_KEYS``, are sent to the rows, wherever
    those are; only the rest is shuffled by key. So no task gets all rows of an
    author, URL or term that most rows have. Rows without a key stay in place.
    """
    found = [c for c in table.columns if c not in (key, count_col)]
    frequent = F.broadcast(table.orderBy(F.col(count_col).desc(), key).limit(FREQUENT_KEYS).drop(count_col))
    rest = rows.join(frequent, key, "left_anti")
    none = [F.lit(None).cast(table.schema[c].dataType).alias(c) for c in found]
    return rows.join(frequent, key).unionByName(
        rest.where(F.col(key).isNotNull()).join(table.drop(count_col), key, "left")
    ).unionByName(rest.where(F.col(key).isNull()).select("*", *none))


def term_index(vocab: DataFrame) -> DataFrame:
    """0-based term index by document frequency descending, then term."""
    return dense_index(
        vocab.select("term", "df"), [F.col("df").desc(), F.col("term").asc()], out="term_index"
    )


def binary_bag_of_words(docs: DataFrame, id_col: str, tokens_col: str) -> DataFrame:
    """``(id, term_index, term)`` for every distinct term present in a document."""
    vocab = document_frequency(docs, id_col, tokens_col)
    index = term_index(vocab).select("term", "df", "term_index")
    present = docs.select(id_col, F.explode(tokens_col).alias("term")).distinct()
    return looked_up(present, index, "term", "df").select(id_col, "term_index", "term")


def hashed_term_counts(docs: DataFrame, id_col: str, tokens_col: str) -> DataFrame:
    """Keyword counts per document folded into ``HASH_BUCKETS`` hashed buckets."""
    hashed = HashingTF(inputCol=tokens_col, outputCol="__tf", numFeatures=HASH_BUCKETS).transform(
        docs.select(id_col, tokens_col).filter(F.col(tokens_col).isNotNull())
    ).select(id_col, F.unwrap_udt("__tf").alias("__tf"))
    pairs = hashed.select(id_col, F.explode(F.arrays_zip("__tf.indices", "__tf.values")).alias("__p"))
    return pairs.groupBy(id_col, F.col("__p.indices").alias("bucket")).agg(F.sum("__p.values").cast("long").alias("count"))


def frequency_index(df: DataFrame, id_col: str, value_col: str, out: str) -> DataFrame:
    """0-based index of each non-null value, most frequent first, ties by value."""
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(value_col).agg(
        F.count(F.lit(1)).alias("__n")
    )
    index = dense_index(counts, [F.col("__n").desc(), F.col(value_col).asc()], out=out)
    return looked_up(df.select(id_col, value_col), index, value_col, "__n").select(id_col, value_col, out)


def first_seen_index(df: DataFrame, id_col: str, value_col: str, order_col: str, out: str) -> DataFrame:
    """0-based index of each non-null value by its earliest ``order_col``, ties by value."""
    first = df.filter(F.col(value_col).isNotNull()).groupBy(value_col).agg(
        F.min(order_col).alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    index = dense_index(first, [F.col("__first").asc(), F.col(value_col).asc()], out=out)
    index = index.drop("__first")
    return looked_up(df.select(id_col, value_col), index, value_col, "__n").select(id_col, value_col, out)


def field_tfidf(
    docs: DataFrame, id_col: str, fields: Sequence[tuple[str, str]], mode: str = "floor"
) -> DataFrame:
    """TF-IDF per field, each with its own document frequencies: ``(field, id, term, tf, weight)``."""
    parts = [
        tfidf(docs.select(id_col, F.col(col).alias("__tokens")), id_col, "__tokens", mode)
        .select(F.lit(name).alias("field"), id_col, "term", "tf", "weight")
        for name, col in fields
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
