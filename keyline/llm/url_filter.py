"""Allow or block pages by URL: rules first, gradient-boosted trees for the rest.

A rule is a host and a path prefix. It fits the host and its subdomains, and the longest
fitting rule decides. URLs that rules decide are the labelled examples; the trees learn
from their lexical features (length, depth, digits, entropy, parameters, and how often
URLs with the same host suffix are blocked) and judge all other URLs. Everything here is
DataFrame functions and Spark ML.

Defined results: a null URL or one without ``://`` has an empty host and path and
no rule, and is judged by its features; repeated rows are judged alike; without labelled
URLs of both kinds, the commoner verdict (allow if there is none) decides the rest.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.session import materialize


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)
#: The trees learn from at most so many labelled URLs, chosen by a hash of the URL.
TRAINING_ROWS = 20_000
FEATURES = [
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "host_digits",
    "hyphens", "entropy", "parameters", "has_fragment", "is_https", "extension", "suffix_blocked",
]


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def ruled(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """``struct(rule, verdict)`` of the longest fitting rule, or null."""
    found = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _entropy(text: Column) -> Column:
    """Bits per character."""
    characters = F.split(text, "")
    sizes = F.transform(F.array_distinct(characters), lambda c: F.size(F.filter(characters, lambda x: x == c)) / F.size(characters))
    return -F.aggregate(sizes, F.lit(0.0), lambda total, share: total + share * F.log2(share))


def lexical(urls: DataFrame) -> DataFrame:
    """Add the numeric features to ``url, host, path``; the suffix statistic comes from :func:`suffix_rates`."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    length = F.length(url).cast("double")
    return urls.withColumns({
        "url_length": length, "host_length": F.length(host).cast("double"), "path_length": F.length(path).cast("double"),
        "host_depth": _count(host, r"\."), "path_depth": _count(path, "/"),
        "digit_ratio": _count(url, "[0-9]") / F.greatest(length, F.lit(1.0)), "host_digits": _count(host, "[0-9]"),
        "hyphens": _count(url, "-"), "entropy": _entropy(F.when(url == "", " ").otherwise(url)), "parameters": _count(url, "[?&][^=&#]*="),
        "has_fragment": F.contains(url, F.lit("#")).cast("double"), "is_https": url.startswith("https:").cast("double"),
        "extension": path.rlike(r"\.[A-Za-z0-9]{1,5}$").cast("double"),
    })


def suffix_rates(labelled: DataFrame) -> DataFrame:
    """``suffix, suffix_blocked``: smoothed share of blocked URLs under the last two host labels."""
    return labelled.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count(F.lit(1)) + 2)).alias("suffix_blocked"))


def judge(
    pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """``id, host, path, rule, verdict`` for every row."""
    host, path = parts(F.col(url_col))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    pages = pages.withColumn("by", ruled(F.col("host"), F.col("path"), rules)).select("id", "url", "host", "path", "by.*")
    pages = materialize(pages.withColumn("suffix", F.substring_index("host", ".", -2)), "ruled-urls")

    labelled = pages.where("verdict is not null").withColumn("label", (F.col("verdict") == "block").cast("double"))
    rates = materialize(suffix_rates(labelled), "suffix-rates")
    count, blocked = labelled.agg(F.count(F.lit(1)), F.sum("label")).first()
    usual = "block" if count and blocked * 2 > count else "allow"
    if not count or blocked in (0, count):
        return pages.select("id", "host", "path", "rule", F.coalesce("verdict", F.lit(usual)).alias("verdict"))

    def vectors(urls: DataFrame) -> DataFrame:
        known = lexical(urls).join(rates, "suffix", "left").fillna(blocked / count, ["suffix_blocked"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)

    chosen = labelled.orderBy(F.xxhash64("url"), "url", "id").limit(training_rows)
    training = materialize(vectors(chosen).select("features", "label"), "url-examples")
    trees = GBTClassifier(maxDepth=4, maxIter=12, seed=42, checkpointInterval=-1).fit(training)
    open_urls = trees.transform(vectors(pages.where("verdict is null"))).select(
        "id", "host", "path", "rule", F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("verdict")
    )
    return pages.where("verdict is not null").select("id", "host", "path", "rule", "verdict").unionByName(open_urls)
