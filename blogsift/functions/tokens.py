"""Token, keyword and n-gram expressions for post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop-word list (StopWordsRemover), in its order.
ENGLISH_STOP_WORDS = (
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours',
    'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself',
    'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which',
    'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be',
    'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an',
    'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by',
    'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before',
    'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over',
    'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why',
    'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no',
    'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will',
    'just', 'don', 'should', 'now', "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", 'cannot', 'could',
    "here's", "how's", "let's", 'ought', "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", 'would',
)

# Split points: every character that is not an ASCII letter, digit or underscore.
NON_WORD = "[^A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(c: Column | str, pattern: str = NON_WORD) -> Column:
    """Lower-case, split at ``pattern`` and drop empty pieces; null gives an empty array."""
    parts = F.split(F.lower(_col(c)), pattern)
    return F.coalesce(F.filter(parts, lambda t: t != F.lit("")), F.array().cast("array<string>"))


def remove_stop_words(tokens: Column | str, words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words, keeping order and repeats."""
    stop = list(words)
    return F.filter(_col(tokens), lambda t: ~t.isin(stop))


def ngrams(tokens: Column | str, n: int) -> Column:
    """Space-joined runs of ``n`` consecutive tokens; empty when there are fewer."""
    arr = _col(tokens)
    runs = F.transform(
        F.sequence(F.lit(1), F.size(arr) - F.lit(n - 1)),
        lambda i: F.array_join(F.slice(arr, i, n), " "),
    )
    return F.when(F.size(arr) >= n, runs).otherwise(F.array().cast("array<string>"))


def concat_keywords(title: Column | str, content: Column | str) -> Column:
    """Title keywords then content keywords, repeats kept; null arrays count as empty."""
    empty = F.array().cast("array<string>")
    return F.concat(F.coalesce(_col(title), empty), F.coalesce(_col(content), empty))
