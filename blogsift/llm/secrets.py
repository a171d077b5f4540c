"""Secrets in texts, found once per content and rule set.

Each version of a text is addressed by the SHA-256 of its content. A ledger
table holds the findings of every content (blob) that was scanned with a rule
set. A run scans only the blobs the ledger does not have for the current
rules, appends them, and joins the findings back to every row that holds the
content. Copies, and texts of an earlier run, are therefore scanned once.

Everything runs in Spark SQL expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.workspace import job_dir, load_table, write_table

_RUN = 200
SPAN = "struct<start:int,rank:int,kind:string,end:int>"
LEDGER_SCHEMA = f"blob string, rule_version string, spans array<{SPAN}>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: text that matches ``head`` and then ``value``.

    Matches are taken leftmost first without overlap; those whose value is
    shorter than ``least`` characters are dropped afterwards. ``hint``, if
    given, is a string that every match contains; it spares other texts the
    pattern.
    """

    kind: str
    head: str
    value: str
    least: int = 1
    hint: str = ""


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)""",
        r"[A-Za-z0-9+/_.=-]+",
        least=6,
    ),
    SecretRule("access", "", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    SecretRule("hex", "", r"[0-9a-f]{24,}"),
)

RULES = (
    *BASE_RULES,
    SecretRule("private_key", "", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hint="PRIVATE KEY-----"),
    SecretRule("web_token", "", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", hint="eyJ"),
    SecretRule("repo_token", "", r"gh[oprsu]_[A-Za-z0-9]{36,}", hint="gh"),
    SecretRule("chat_token", "", r"xox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
)


def rule_version(rules: Sequence[SecretRule]) -> str:
    """A name for a rule set that changes when any rule does."""
    return hashlib.sha256(repr(tuple(rules)).encode()).hexdigest()[:16]


def _spans_of(text: Column, rule: SecretRule, rank: int) -> Column:
    """Array of spans (code points, end exclusive) of one rule."""
    # \G ties each try to the end of the match before, so a text is read only once.
    pattern = F.lit(rf"(?s)\G(.*?)({rule.head}({rule.value}))")
    none = F.lit(None).cast(f"array<{SPAN}>")
    parts = F.arrays_zip(*[
        F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.length).alias(name)
        for group, name in ((1, "gap"), (2, "size"), (3, "value"))
    ])
    empty = F.array().cast(f"array<{SPAN}>")

    def step(acc: Column, m: Column) -> Column:
        begin, end = acc["at"] + m["gap"], acc["at"] + m["gap"] + m["size"]
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end")
        )
        spans = F.when(m["value"] >= rule.least, F.array_append(acc["spans"], span)).otherwise(acc["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    # Every append copies its array, so spans are gathered in short runs that are joined at the end.
    nothing = F.struct(
        F.array().cast(f"array<array<{SPAN}>>").alias("done"),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")).alias("now"),
    )

    def gathered(matches: Column) -> Column:
        def next_run(acc: Column, first: Column) -> Column:
            begin = F.struct(acc["now"]["at"].alias("at"), empty.alias("spans"))
            return F.struct(
                F.array_append(acc["done"], acc["now"]["spans"]).alias("done"),
                F.aggregate(F.slice(matches, first, F.lit(_RUN)), begin, step).alias("now"),
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.size(matches), F.lit(_RUN)), nothing, next_run,
            lambda acc: F.flatten(F.array_append(acc["done"], acc["now"]["spans"])),
        )

    # As the argument of a function, the matches are extracted once and not once for each use.
    spans = F.transform(F.array(parts), gathered)[0]
    found = text.rlike(f"{rule.head}{rule.value}")
    if rule.hint:
        found = F.contains(text, F.lit(rule.hint)) & found
    return F.coalesce(
        F.when(found, spans).otherwise(none), empty,
    )


def find_spans(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """All spans of a text, by start and then by the order of the rules."""
    return F.array_sort(F.concat(*[_spans_of(text, rule, i) for i, rule in enumerate(rules)]))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger's rows; an empty table where none was written yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def with_secrets(
    documents: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """``documents`` with two more columns: ``blob`` and ``spans`` (array, maybe empty).

    Scans each content that ``ledger_dir`` lacks for these rules once and
    appends its findings there. A null text counts as empty. Repeated rows and
    repeated keys keep their rows. Columns named ``blob`` or ``spans`` are
    replaced.
    """
    spark = documents.sparkSession
    version = rule_version(rules)
    documents = documents.drop("blob", "spans").withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))
    known = read_ledger(spark, ledger_dir).where(F.col("rule_version") == version)
    # One row that holds each unseen content; only numbers and hashes are shuffled here.
    unseen = (
        documents.groupBy("blob").agg(F.min("doc_id").alias("holder"))
        .join(known.select("blob"), "blob", "left_anti")
    )
    holders = documents.select(F.col("blob").alias("content"), "doc_id", "text").join(
        unseen.hint("shuffle_hash"),
        (F.col("content") == F.col("blob")) & F.col("doc_id").eqNullSafe(F.col("holder")),
    )
    holders.select(
        "blob", F.lit(version).alias("rule_version"),
        find_spans(F.coalesce("text", F.lit("")), rules).alias("spans"),
    ).dropDuplicates(["blob"]).write.mode("append").parquet(ledger_dir)
    # Most contents hold no secret; their rows need no partner. As a written table the size of the others is known,
    # so Spark shuffles the texts only where there are too many findings to send.
    findings = write_table(
        read_ledger(spark, ledger_dir).where((F.col("rule_version") == version) & (F.size("spans") > 0))
        .select("blob", "spans").dropDuplicates(["blob"]),  # runs at the same time may both have written a blob
        job_dir(spark, "secret_findings"),
    )
    return documents.join(findings, "blob", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))
    )


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, span: Column) -> Column:
        fresh = span["start"] >= acc["at"]
        kept = F.substring(text, acc["at"] + 1, span["start"] - acc["at"])
        return F.struct(
            F.greatest(acc["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(acc["out"], kept, F.lit(mask))).otherwise(acc["out"]).alias("out"),
        )

    done = F.aggregate(spans, start, step, lambda acc: F.concat(
        acc["out"], F.substring(text, acc["at"] + 1, F.length(text))
    ))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def document_secrets(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets in every document: counts by basic kind, a digest of those spans, and all spans."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_secrets(documents, ledger_dir or job_dir(spark, "secret_ledger"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))

    def count(rule: SecretRule) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}")

    return found.select(
        "doc_id", *map(count, BASE_RULES), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )
