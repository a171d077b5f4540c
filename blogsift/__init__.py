"""blogsift: blog post and comment analytics as composable Spark DataFrame jobs.

Modules:

- ``sources``: JSON line and document readers, Atom feed parsing, seed URL tables.
- ``functions``: Column expressions (HTML cleaning, tokens, spam signals, vectors).
- ``operators``: DataFrame -> DataFrame building blocks (spam features, TF-IDF,
  cosine similarity, models, k-means, crawl graphs, upserts, global ranking).
- ``plans``: the named jobs, each a function of ``(spark, data_dir)`` that reads
  the crawl tables and returns a DataFrame.
- ``streaming``: Structured Streaming forms of the ingestion and count jobs.
"""

__version__ = "0.1.0"
