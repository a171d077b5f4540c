"""Toxicity scores by a factorization machine over hashed terms.

The machine learns a weight for each term and, through factors, for each pair
of terms, so that words that are harmless alone can count together. Terms are
the words of a text and their beginnings, which stand for other forms of a
word. Only terms that go with one of the labels take part. All of it runs in
Spark SQL and MLlib.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.llm.words import held_out
from blogsift.workspace import job_dir, load_table, write_table

#: At most so many labelled documents are learned from, chosen by a hash of their id.
MAX_LABELLED = 20_000
MAX_TERMS = 2_000
TOXIC_FROM = 0.3

_BUCKETS = 1 << 20
_PREFIXES = (4, 5)
#: Least chi-squared statistic of a term against the label (one in a thousand by chance).
_LEAST_CHI2 = 10.83


def hashed_terms(text: Column) -> Column:
    """Distinct words of a text and their first letters, as hash buckets."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))

    def beginnings(size: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) >= size), lambda w: F.concat(F.lit("^"), F.left(w, F.lit(size))))

    terms = F.concat(F.filter(words, lambda w: w != ""), *map(beginnings, _PREFIXES))
    return F.transform(terms, lambda t: F.pmod(F.xxhash64(t), F.lit(_BUCKETS)).cast("string"))


@dataclass(frozen=True)
class ToxicityModel:
    """Terms and machine; without a machine, the same ``share`` for every text."""

    share: float
    terms: CountVectorizerModel | None = None
    machine: FMClassificationModel | None = None

    def score(self, documents: DataFrame, text: str = "text", out: str = "score") -> DataFrame:
        """``documents`` with the probability of a toxic text in column ``out``."""
        if self.machine is None:
            return documents.withColumn(out, F.lit(self.share))
        # The row is kept in one column, so none of its columns is in the way of the model's.
        row = documents.select(F.struct(documents.drop(out).columns).alias("row"), hashed_terms(F.col(text)).alias("terms"))
        scored = self.machine.transform(self.terms.transform(row))
        return scored.select("row.*", vector_to_array("probability")[1].alias(out))


def fit(documents: DataFrame, labels: DataFrame, work_dir: str) -> ToxicityModel:
    """Learn from the texts whose doc_id has a label (doc_id, toxic 0 or 1).

    Labels that are null are left out. With labels of one kind only, or none,
    every text gets the share of toxic labels (0 without labels). ``work_dir``
    is a new shared folder.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("label")
    ).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    # At most MAX_LABELLED rows of two numbers.
    rows = write_table(
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
            "label", hashed_terms(F.col("text")).alias("terms")
        ),
        f"{work_dir}/labelled",
    )
    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = toxic / total if total else 0.0
    if toxic in (0, total):
        return ToxicityModel(share)
    n, t = F.lit(float(total)), F.lit(float(toxic))
    seen = rows.select("label", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).cast("double").alias("with"), F.sum("label").alias("both")
    )
    off = F.col("both") * n - F.col("with") * t
    chi2 = n * (off / t / (n - t)) * (off / F.col("with") / F.greatest(n - F.col("with"), F.lit(1.0)))
    kept = seen.withColumn("chi2", chi2).where(F.col("chi2") >= _LEAST_CHI2).orderBy(F.desc("chi2"), "term")
    vocabulary = [r["term"] for r in kept.limit(MAX_TERMS).collect()]
    if not vocabulary:
        return ToxicityModel(share)
    spark = documents.sparkSession
    terms = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features").setBinary(True)
    machine = FMClassifier(factorSize=4, maxIter=100, stepSize=0.1, regParam=1e-4, initStd=0.01, seed=7).fit(
        terms.transform(rows).select("label", "features").coalesce(spark.sparkContext.defaultParallelism)
    )
    return ToxicityModel(share, terms, machine)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    documents = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    model = fit(documents, labels, job_dir(spark, "toxicity"))
    return model.score(documents.select("doc_id", "text")).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
