"""Allow and block rules for page addresses, looked up by their rarest token.

A rule names a host and the start of a path, like ``example.com/en/``; it fits
that host and all its subdomains.  Of the rules that fit an address, the longest
decides; an address that no rule fits is allowed.

Running every rule's pattern on every address would cost their product.  Instead
each rule is filed under the one of its tokens that occurs in the fewest
addresses, the tokens of an address fetch the rules filed under them, and only
those patterns run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvault.session import broadcast_if_small
from payvault.sources.tables import read_table

DEFAULT_VERDICT = "allow"
NOT_IN_TOKENS = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for the addresses at ``host`` or below it whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return r"^(?:[^/]*\.)?" + re.escape(self.host) + ("" if self.path else "(?:/|$)") + re.escape(self.path)

    @property
    def tokens(self) -> list[str]:
        """Tokens that every matching address has; a path that stops within a token has no use of it."""
        whole = self.text + ("" if self.path else "/")
        words = re.split(r"[\W_]+", whole)
        return sorted(set(filter(None, words[:-1]))) or [""]


RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """Lower-cased host: from the first ``://`` to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    # The empty token fetches rules that have no token of their own.
    return F.array_union(F.array_distinct(F.split(address, NOT_IN_TOKENS)), F.array(F.lit("")))


def index_rules(addresses: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """``(token, rule, pattern, verdict)``: each rule under its rarest token in ``address``."""
    spark = addresses.sparkSession
    terms = spark.createDataFrame(
        [(t, r.text, r.pattern, r.verdict) for r in rules for t in r.tokens],
        "token string, rule string, pattern string, verdict string",
    )
    vocabulary = broadcast_if_small(terms.select("token").distinct())
    counts = addresses.select(F.explode(_tokens(F.col("address"))).alias("token")).join(vocabulary, "token", "left_semi")
    counts = counts.groupBy("token").count()
    rarest = Window.partitionBy("rule").orderBy(F.coalesce("count", F.lit(0)), "token")
    return (
        terms.join(counts, "token", "left")
        .withColumn("place", F.row_number().over(rarest))
        .where("place = 1")
        .select("token", "rule", "pattern", "verdict")
    )


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """All columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of its ``url``.

    ``rule`` is null where none fits, which allows the address.  A null address
    or one without ``://`` has an empty host and path.  Input columns named like
    a result are replaced; repeated rows stay.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(F.struct(*kept).alias("page"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    addresses = parts.select(F.concat("host", "path").alias("address")).distinct()
    index = broadcast_if_small(index_rules(addresses, rules))
    decided = (
        addresses.select("address", F.explode(_tokens(F.col("address"))).alias("token"))
        .join(index, "token")
        .where(F.expr("address rlike pattern"))
        .groupBy("address")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    )
    return (
        parts.withColumn("address", F.concat("host", "path"))
        .join(decided, "address", "left")
        .select(
            "page.*",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
        )
    )


def url_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the default rules on the address of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
