"""Column expressions for comment spam signals, HTML cleaning and feed fields.

Everything here is built from Spark's native string functions, so it runs
inside whole-stage code generation with no Python in the executor loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The spam word list, in its original order. Repeated entries ("buy",
# "email") are intentional: each entry adds its own matches, so "emails"
# scores 4 (email, emails, email and mail).
BLACKLIST = (
    "viagra", "pharmacy", "buy", "email", "credit", "report", "free", "money",
    "programm", "business", "internet", "work", "financial", "mail", "million",
    "emails", "email", "call", "phone", "card", "reports", "marketing", "cost",
    "opportunity", "income", "cash", "easy", "thousands", "mailing", "programs",
    "simply", "buy", "sell",
)

# Authors whose comments are flagged as anonymous.
BLACKLISTED_AUTHORS = ("Anonymous",)

# Timestamp layout of Atom <published> values.
FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
# The same layout as a strict pattern: four-digit year, exactly three
# fraction digits and a Z or +hh:mm offset.
FEED_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})$"

# Lower-case script or style block whose tag and body hold no angle bracket.
SIMPLE_SCRIPT_STYLE = r"<(script|style)[^<>]*>[^<>]*</(style|script)>"
# Whole script or style element, any case and any body, up to the first
# closing tag of the same name.
WHOLE_SCRIPT_STYLE = r"(?is)<script(?:\s[^>]*)?>.*?</script>|<style(?:\s[^>]*)?>.*?</style>"
# A tag with no bracket inside it; removing these repeatedly strips nesting.
INNER_TAG = r"<[^<>]*>"
# Cheap unrolled passes before the exact fallback loop for deeper nesting.
_UNROLLED_TAG_PASSES = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_substring(c: Column | str, term: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of a literal substring."""
    c = _col(c)
    removed = F.length(c) - F.length(F.replace(c, F.lit(term), F.lit("")))
    return (removed / F.lit(len(term))).cast("int")


def count_links(c: Column | str) -> Column:
    """Occurrences of lower-case ``http``; ``https`` counts once, ``HTTP`` never."""
    return count_substring(c, "http")


def count_blacklist(c: Column | str, terms: Sequence[str] = BLACKLIST) -> Column:
    """Sum over the list entries of each entry's substring occurrences."""
    total = F.lit(0)
    for term in terms:
        total = total + count_substring(c, term)
    return total.cast("int")


def is_blacklisted_author(
    c: Column | str, authors: Sequence[str] = BLACKLISTED_AUTHORS
) -> Column:
    """Exact, case-sensitive membership in ``authors``; null gives false."""
    return F.coalesce(_col(c).isin(list(authors)), F.lit(False))


def normalize_author(c: Column | str) -> Column:
    """Lower-cased author; white space is kept."""
    return F.lower(_col(c))


def url_host(c: Column | str) -> Column:
    """Host of a URL, case kept; null when the URL is malformed or has no authority."""
    return F.try_parse_url(_col(c), F.lit("HOST"))


def link_hosts(c: Column | str) -> Column:
    """Distinct hosts, in lower case, of the http and https links anywhere in a text; null gives null."""
    # The host is only looked at, not consumed, so a link right inside another one counts too.
    found = F.regexp_extract_all(_col(c), F.lit(r"(?i)https?://(?=([a-z0-9._-]*))"), 1)
    hosts = F.transform(found, lambda h: F.rtrim(F.lower(h), F.lit(".")))
    return F.array_distinct(F.filter(hosts, lambda h: h != ""))


def parse_feed_time(c: Column | str) -> Column:
    """Epoch seconds of a ``yyyy-MM-dd'T'HH:mm:ss.SSSXXX`` time; null otherwise."""
    c = _col(c)
    parsed = F.unix_seconds(F.try_to_timestamp(c, F.lit(FEED_TIME_FORMAT)))
    return F.when(c.rlike(FEED_TIME_SHAPE), parsed)


def decode_angle_entities(c: Column | str) -> Column:
    """``&gt;`` -> ``>`` and ``&lt;`` -> ``<``; no other entity is decoded."""
    c = _col(c)
    return F.replace(F.replace(c, F.lit("&gt;"), F.lit(">")), F.lit("&lt;"), F.lit("<"))


def strip_script_style(c: Column | str, thorough: bool = False) -> Column:
    """Remove script and style blocks.

    By default one left-to-right pass removes lower-case blocks whose tag and
    body hold no angle bracket; a script whose body holds ``"</p>"`` survives
    and its code stays in the text. ``thorough=True`` removes whole elements
    whatever their body or letter case.
    """
    c = _col(c)
    if thorough:
        return F.regexp_replace(c, WHOLE_SCRIPT_STYLE, "")
    return F.regexp_replace(c, SIMPLE_SCRIPT_STYLE, "")


def strip_tags(c: Column | str) -> Column:
    """Delete innermost ``<...>`` spans until none is left; no space is inserted.

    A few unrolled passes handle ordinary markup; rows that still hold a tag
    after them (deeply nested brackets) loop once per remaining ``<``, which
    bounds the number of passes any input can need.
    """
    c = _col(c)
    for _ in range(_UNROLLED_TAG_PASSES):
        c = F.regexp_replace(c, INNER_TAG, "")
    remaining = F.regexp_count(c, F.lit("<"))
    looped = F.aggregate(
        F.sequence(F.lit(1), F.greatest(remaining, F.lit(1))),
        c,
        lambda acc, _: F.regexp_replace(acc, INNER_TAG, ""),
    )
    return F.when(c.rlike(INNER_TAG), looped).otherwise(c)


def clean_html(c: Column | str, thorough: bool = False) -> Column:
    """Decode angle entities, drop script and style blocks, then strip tags."""
    return strip_tags(strip_script_style(decode_angle_entities(c), thorough=thorough))
