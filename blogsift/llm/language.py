"""Language identification by compression.

Each language has a dictionary of sample text. A text is compressed with every
dictionary, and the one that makes it smallest names the language: text shares
the most strings with text of its own language. Where two languages come out
nearly alike, the prediction is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogsift.llm.words import held_out
from blogsift.workspace import load_table, ship_package

UNKNOWN = "und"
#: Bounds of what is learned: documents per language, characters of each, bytes of a dictionary.
SAMPLE_DOCUMENTS = 150
SAMPLE_CHARS = 1_000
DICTIONARY_BYTES = 100_000

_LEVEL = 6
_CHUNK = 1_500
#: Least lead over the second language, as a share of its compressed size.
_LEAST_MARGIN = 0.01

_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha() and not chr(b).isspace())


def letters_of(text: str) -> bytes:
    """Lower-cased words without ASCII digits and punctuation, joined by one space."""
    return b" ".join(text.lower().encode().translate(None, _NO_LETTERS).split())


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    found = []
    for lang, sample in dictionaries:
        known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=_LEVEL)
        found.append((lang, zstandard.ZstdCompressor(
            level=_LEVEL, dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False
        )))
    return found


def predict(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float, bool]:
    """Language, score from 0 to 1, and whether the lead over the second language is wide enough."""
    if not text or not any(map(str.isalpha, text)) or not dictionaries:
        return UNKNOWN, 0.0, False
    data = letters_of(text)
    # Short pieces, so that a long text leans on the dictionary throughout and not on itself.
    pieces = [data[i : i + _CHUNK] for i in range(0, max(len(data), 1), _CHUNK)]
    compressors = _compressors(dictionaries)
    sizes = np.array([sum(len(c.compress(p)) for p in pieces) for _, c in compressors], float)
    best = int(sizes.argmin())
    others = np.delete(sizes, best)
    margin = 1.0 if not len(others) else 1 - sizes[best] / others.min()
    weights = np.exp2(-8 * (sizes - sizes[best]) / len(pieces) / 8)
    return compressors[best][0], float(1 / weights.sum()), bool(margin >= _LEAST_MARGIN)


def learn_dictionaries(labelled: DataFrame) -> tuple[tuple[str, bytes], ...]:
    """A dictionary for each value of ``lang`` in a table (doc_id, text, lang).

    Takes text of at most ``SAMPLE_DOCUMENTS`` documents per language, chosen
    by a hash of their text; rows without text, language or letters are left out.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    keyed = usable.select("lang", F.xxhash64("text").alias("key")).distinct()
    chosen = keyed.withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    ).where(F.col("place") <= SAMPLE_DOCUMENTS).select("lang", "key")
    # Bounded by the number of languages, so small enough to send to every task.
    texts = usable.select("lang", F.xxhash64("text").alias("key"), F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    rows = texts.join(F.broadcast(chosen), ["lang", "key"]).distinct().orderBy("lang", "key").collect()
    samples: dict[str, bytes] = {}
    for row in rows:
        samples[row["lang"]] = samples.get(row["lang"], b"") + letters_of(row["text"]) + b" "
    return tuple((lang, sample[:DICTIONARY_BYTES]) for lang, sample in sorted(samples.items()))


def identify(documents: DataFrame, dictionaries: tuple[tuple[str, bytes], ...]) -> DataFrame:
    """Per row of ``documents``: doc_id, lang_pred, score and accepted.

    ``lang_pred`` is ``und``, with score 0, for a null text or one without a
    letter. Ties go to the language that sorts first. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(dictionaries)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(text, shared.value) for text in batch["text"].to_pylist()]
            lang, score, accepted = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(accepted, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, accepted boolean"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    documents = load_table(spark, data_dir, "documents")
    dictionaries = learn_dictionaries(documents.where(~held_out("doc_id")))
    return identify(documents, dictionaries).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted"
    )
