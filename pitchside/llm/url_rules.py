"""Verdicts on URLs from a rule list and from token combinations mined from it.

The rule list decides the URLs it covers.  Those serve as labelled examples: frequent
combinations of their tokens are mined with FP-growth, and the combinations that
almost always go with one verdict judge the URLs that no rule covers.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.session import materialize

#: Share of the labelled URLs, and number of them, that hold a combination at least.
MIN_SUPPORT = 0.002
MIN_URLS = 5
MIN_CONFIDENCE = 0.8
BLOCK, ALLOW = "block", "allow"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty for null and for text without ``://``."""
    mark = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, CAPITALS, CAPITALS.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def first_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.  A rule is a host, which
    stands for its subdomains too, and the start of a path: ``example.net/en/``."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda x: (len(x), x)):
        own, _, rest = text.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{rest}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens in order: labels of the host, folders of the path and names of
    the parameters, without those that are only digits."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), "\\?([^#]*)", 1)
    named = lambda kind, parts: F.transform(F.filter(parts, lambda x: ~x.rlike("^[0-9]*$")), lambda x: F.concat(F.lit(f"{kind} "), x))
    parameters = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    return F.array_sort(F.array_distinct(F.concat(named("host", F.split(host, "\\.")), named("path", F.split(path, "/")), named("name", parameters))))


def mine_rules(examples: DataFrame) -> DataFrame:
    """Combinations of tokens that go with one verdict: ``combination``, ``verdict``,
    ``confidence``, ``support`` and ``key``, the combination's rarest token.

    ``examples`` has ``tokens`` and ``verdict``.  A combination is dropped if one of
    its single tokens does as well alone.
    """
    marked = examples.select(F.array_append("tokens", F.concat(F.lit("verdict "), F.col("verdict"))).alias("items"))
    n = marked.count()
    empty = examples.sparkSession.createDataFrame([], "combination array<string>, verdict string, confidence double, support double, key string")
    if n < MIN_URLS:
        return empty
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, max(MIN_SUPPORT, MIN_URLS / n)), minConfidence=MIN_CONFIDENCE).fit(marked)
    found = model.associationRules.filter(F.col("consequent")[0].startswith("verdict ")).select(
        F.array_sort("antecedent").alias("combination"), F.substring(F.col("consequent")[0], 9, 100).alias("verdict"), "confidence", "support")
    found = materialize(found, "url-rules")
    often = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("key"), "freq")
    single = found.filter(F.size("combination") == 1).select(F.col("combination")[0].alias("key"), F.col("verdict").alias("same"), F.col("confidence").alias("alone"))
    parts = found.select("*", F.explode("combination").alias("key")).join(often, "key").join(single, "key", "left")
    as_good = (F.size("combination") > 1) & (F.col("same") == F.col("verdict")) & (F.col("alone") >= F.col("confidence"))
    return (parts.groupBy("combination", "verdict", "confidence", "support")
            .agg(F.min(F.struct("freq", "key")).alias("rarest"), F.max(F.coalesce(as_good, F.lit(False))).alias("needless"))
            .filter(~F.col("needless")).select("combination", "verdict", "confidence", "support", "rarest.key"))


def merge_tokens(urls: DataFrame, examples: DataFrame) -> DataFrame:
    """``urls`` with one token for all that always stand together in ``examples``.

    Mining looks at every subset of the tokens that URLs share, and these would double
    it each.  A rule with such a token holds for a URL with any of them, as the rules
    with each one would.
    """
    where = F.xxhash64("tokens").cast("decimal(20,0)"), F.hash("tokens").cast("long")
    places = examples.select(F.explode("tokens").alias("token"), *[x.alias(f"at{i}") for i, x in enumerate(where)])
    places = places.groupBy("token").agg(F.count("*").alias("n"), F.sum("at0").alias("at0"), F.sum("at1").alias("at1"))
    alike = places.groupBy("n", "at0", "at1").agg(F.min("token").alias("first"), F.count("*").alias("tokens")).filter("tokens > 1").drop("tokens")
    first = materialize(places.join(alike, ["n", "at0", "at1"]).select("token", "first"), "url-tokens")
    each = urls.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(first, "token", "left")
    merged = each.groupBy("tokens").agg(F.array_sort(F.collect_set(F.coalesce("first", "token"))).alias("merged"))
    return urls.join(merged, "tokens", "left").withColumn("tokens", F.coalesce("merged", "tokens")).drop("merged")


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = ALLOW) -> DataFrame:
    """page_id, host, path, ``rule`` (null where none fits) and ``verdict``.

    Where no rule fits, the most confident mined combination decides, then the better
    supported one, then a block; without any, ``default`` does, as for null URLs.
    Repeated rows and null page_ids stay, other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, ruled = first_rule(F.col("host"), F.col("path"), rules)
    parsed = parsed.select("page_id", "host", "path", rule.alias("rule"), ruled.alias("ruled"), url_tokens(F.col("host"), F.col("path"), F.col("url")).alias("tokens"))
    parsed = materialize(parsed, "urls")
    parsed = materialize(merge_tokens(parsed, parsed.filter("rule is not null")), "urls")
    mined = materialize(mine_rules(parsed.filter("rule is not null").select("tokens", F.col("ruled").alias("verdict"))), "url-rules")

    # An inverted index: combinations are looked up by their rarest token.
    open_sets = parsed.filter("rule is null").select("tokens").distinct()
    matches = (open_sets.select("tokens", F.explode("tokens").alias("key")).join(mined, "key")
               .filter(F.size(F.array_except("combination", "tokens")) == 0)
               .groupBy("tokens").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best")).select("tokens", "best.verdict"))
    return parsed.join(matches, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "verdict", F.lit(default)).alias("verdict"))
