"""Page filter by host rules and by a weighted vocabulary of terms in the URL."""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: (verdict, host, path prefix); a rule also holds for subdomains of its host.
HOST_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: One of these in a URL rejects the page: gambling, adult and malware sites.
STRICT_TERMS = ("casino", "porn", "porno", "xxx", "escort", "escorts", "hentai", "camgirls", "sexcam", "jackpot", "sportsbook",
                "betting", "poker", "roulette", "slots", "viagra", "cialis", "warez", "keygen", "malware", "phishing")

#: Several different ones reject it: each also occurs in the URLs of good pages.
SOFT_TERMS = ("ad", "ads", "adserver", "adult", "bet", "bonus", "cam", "cheap", "click", "clickbait", "coupon", "crack", "dating",
              "deal", "deals", "farm", "free", "girls", "hot", "loan", "loans", "nude", "offer", "pills", "popup", "prize",
              "promo", "sex", "sexy", "spam", "teen", "torrent", "track", "tracker", "tracking", "traffic", "win", "winner")


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def terms_in(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Different strict and soft terms that stand in the URL as whole words (no letter or digit on either side)."""
    text, hits = url.lower(), (set(), set())
    if strict or soft:
        for last, (term, is_strict) in _automaton(strict, soft).iter(text):
            first = last - len(term) + 1
            if not text[first - 1:first].isalnum() and not text[last + 1:last + 2].isalnum():
                hits[is_strict].add(term)
    return len(hits[True]), len(hits[False])


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(host: Column, path: Column, rules, give) -> Column:
    """What ``give`` makes of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: len(x[1] + x[2])):
        fits = ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
        chosen = F.when(fits, F.lit(give(rule))).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, rules=HOST_RULES, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
               soft_needed: int = 2, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block each page: id, host, path, rule, verdict, strict_terms, soft_terms.

    The longest host rule that fits decides.  Without one, a page is blocked if its URL holds one strict
    term or ``soft_needed`` different soft terms.  A null URL, or one without ``://``, has an empty host
    and path, which no rule fits.  Every row is judged alone, repeated rows included; other columns are
    ignored.
    """
    def scan(batches):
        for batch in batches:
            counts = [terms_in(url, strict, soft) for url in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x for x, _ in counts], pa.int32()),
                                              pa.array([x for _, x in counts], pa.int32())], names=schema.names)

    urls = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
    schema = T.StructType([*urls.schema, T.StructField("strict_terms", T.IntegerType()), T.StructField("soft_terms", T.IntegerType())])
    parts = urls.mapInArrow(scan, schema).select("id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                                                 "strict_terms", "soft_terms")
    by_terms = F.when((F.col("strict_terms") >= 1) | (F.col("soft_terms") >= soft_needed), "block").otherwise("allow")
    host, path = F.col("host"), F.col("path")
    return parts.select(F.col("id").alias(id_col), "host", "path", _first_rule(host, path, rules, lambda x: x[1] + x[2]).alias("rule"),
                        F.coalesce(_first_rule(host, path, rules, lambda x: x[0]), by_terms).alias("verdict"),
                        "strict_terms", "soft_terms")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every crawled page by its URL alone, before any HTML is parsed."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
