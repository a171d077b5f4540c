"""URL verdicts: host and path rules first, a character n-gram classifier for the rest.

The classifier is a logistic regression over hashed character n-grams of host
and path, fitted on a small table of labelled URLs. Scoring runs wholly in the
JVM and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.workspace import load_table


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, its subdomains and every path that starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

#: Invented example URLs of sites that a text corpus does not want.
UNWANTED = """
casino-win.example/slots free-casino.example/bonus/12 online-casino.example/en/4 royal-casino.example/play
casino-spins.example/de/77 casino.example/jackpot free-bets.example/en/9 best-bets.example/odds sport-bets.example/fr/3
bets-now.example/live free-bets.example/free-tips betting-tips.example/es/1 poker-win.example/table poker-room.example/5
cheap-pills.example/en/2 pills-online.example/order cheap-meds.example/shop buy-pills.example/no-rx pharmacy-pills.example/8
diet-pills.example/fr/41 adult-x.example/video adult-cams.example/en/6 xxx-adult.example/7 adult-dating.example/join
x-videos-adult.example/es/8 hot-adult.example/pics spam-farm.example/en/3 link-farm.example/out content-farm.example/p/55
seo-farm.example/links spam-links.example/de/91 spam-blog.example/post ads-track.example/click ad-track.example/r/3
ads-server.example/banner track-clicks.example/go ads-network.example/en/15 pop-ads.example/redirect
free-download-crack.example/keygen warez-crack.example/serial cheap-replica.example/watches payday-loans.example/apply
quick-loans.example/cash win-prize.example/claim free-prize.example/winner free-followers.example/buy
""".split()

#: Invented example URLs of ordinary sites.
WANTED = """
news.example/world/2019 blog.gardening.example/en/12 daily-post.example/story/4 city-library.example/books
www.museum.example/exhibits university.example/research/77 m.weather.example/today recipes.example/soup/9
open-source.example/docs/install history-notes.example/fr/31 www.travel-diary.example/es/5 science.example/articles/8
blog.thinking.example/en/301.html teacher.example/lessons/2 www.orchestra.example/concerts forum.cycling.example/t/88
m.cinema.example/reviews/6 photography.example/tips/light www.hospital.example/visitors kitchen.example/de/64
blog.nation.example/en/1885 station.example/timetable m.tradition.example/de/20053 www.the-herald.example/politics
anderson.example/about notebook.example/fr/15421 blog.other.example/en/415?page=2 gathering.example/events/3
www.northern.example/es/16810 m.together.example/en/33347.html painters.example/gallery lighthouse.example/en/10812/
rivers.example/maps/4 blog.mathematics.example/proofs www.translation.example/de/9 parliament.example/debates/71
school.example/calendar villages.example/walks/2 archive.example/letters/1901 m.theatre.example/season
www.engineering.example/bridges poems.example/en/26 astronomy.example/fr/7 housing.example/advice
preprints.example/abs/1904.01234 stackquestions.example/questions/11227809/why-is-it-faster codehub.example/user/project/issues/14
encyclopedia.example/wiki/Alan_Turing en.encyclopedia.example/wiki/Main_Page docs.pylang.example/3/library/re.html
www.broadcaster.example/news/technology-5512 www.gazette.example/2021/03/14/science/stars.html www.state.example/health/vaccines
journals.example/articles/s41586-020 pubarchive.example/pmc/articles/PMC77 www.institute.example/people/faculty
maps.example/node/240 dictionary.example/browse/word lists.kernelwork.example/archives/2020/msg001.html
packages.example/project/numbers crates.example/crates/serial www.standards.example/TR/html52 bugs.example/show_bug.cgi
talks.example/watch/lecture-9 www.bookstore.example/isbn/978 mathoverview.example/a/5512 www.statistics.example/data/census
taxforms.example/file/1040 www.airport.example/arrivals www.bank-of-town.example/branches clinics.example/doctors
movies.example/title/tt0111161 music.example/album/blue www.sportclub.example/fixtures chess.example/openings/sicilian
www.lawschool.example/cases/12 philosophy.example/entries/kant www.zoo.example/animals/fox xylophone.example/lessons
farmers-market.example/stalls linkedgardens.example/members www.addresses.example/search loanwords.example/etymology
""".split()

NGRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 16
BLOCK_FROM = 0.5


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")
    )


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (size, rule, verdict) of the longest rule that fits, or null.

    ``rules`` is a short configured list; it becomes part of the expression.
    """
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(len(r.name)).alias("size"), F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    if not fits:
        return F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.greatest(*fits) if len(fits) > 1 else fits[0]


def _ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with the part it is from."""

    def of_size(padded: Column, mark: str, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(size))))

    def of(text: Column, mark: str) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        return F.flatten(F.array(*[of_size(padded, mark, size) for size in NGRAM_SIZES]))

    return F.concat(of(host, "h:"), of(path, "p:"))


def fit(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on a small table (url, unwanted)."""
    rows = labelled.select(
        _ngrams(host_of(F.col("url")), path_of(F.col("url"))).alias("ngrams"),
        F.col("unwanted").cast("double").alias("label"),
    )
    return Pipeline(stages=[
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=BUCKETS, binary=True),
        LogisticRegression(regParam=0.01, maxIter=25),
    ]).fit(rows)


def example_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled URLs as a table (url, unwanted)."""
    rows = [(f"https://{u}", 1) for u in UNWANTED] + [(f"https://{u}", 0) for u in WANTED]
    return spark.createDataFrame(rows, "url string, unwanted int").coalesce(1)


def judge(pages: DataFrame, rules: Sequence[Rule], model: PipelineModel) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, unwanted_score.

    A null URL, or one without ``://``, has an empty host and path; the
    classifier judges it like any other. Repeated rows stay repeated; other
    columns of ``pages`` are ignored.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = model.transform(
        parts.withColumn("ngrams", _ngrams(F.col("host"), F.col("path")))
    ).withColumn("unwanted_score", vector_to_array("probability")[1])
    found = longest_rule(F.col("host"), F.col("path"), rules)
    return scored.select(
        "page_id", "host", "path", found["rule"].alias("rule"),
        F.coalesce(
            found["verdict"], F.when(F.col("unwanted_score") >= BLOCK_FROM, "block").otherwise("allow")
        ).alias("verdict"),
        "unwanted_score",
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the URL of every page in ``pages``."""
    return judge(load_table(spark, data_dir, "pages"), RULES, fit(example_urls(spark)))
