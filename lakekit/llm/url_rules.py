"""Judging URLs by given rules, and by association rules for URLs that no given rule fits.

A given rule names a host and the start of a path.  It fits its host and all subdomains;
the longest fitting rule decides.  The URLs decided this way are labelled examples: FP-growth
mines which combinations of URL tokens go with blocking.  Rules with enough support and
confidence judge the remaining URLs.  An inverted index finds them: each rule is listed
under one of its tokens, so a URL meets only rules that share a token with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.staging import stage
from lakekit.session import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


#: The rules in force: verdict, host, start of the path.
RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
BLOCKED = "verdict:block"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """Text and verdict of the longest fitting rule, or nulls; of equal lengths the longer host wins."""
    def fits(rule: UrlRule) -> Column:
        return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)

    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        text = F.when(fits(rule), F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits(rule), F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: host labels, path segments, the first digit of numbers, query keys."""
    names = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.filter(F.split(path, "/"), lambda x: x != "")
    folders = F.transform(segments, lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"^(\d)\d*", "$1*")))
    keys = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), 1), lambda x: F.concat(F.lit("query:"), x))
    return F.array_distinct(F.concat(names, folders, F.coalesce(keys, F.array().cast("array<string>"))))


def token_groups(examples: DataFrame, min_support: float) -> DataFrame:
    """``(alike, rows, blocked)``: tokens that stand in the same examples, for those frequent in blocked ones.

    Each example has few tokens, so only some hundreds of them can reach the support.
    """
    sets = examples.groupBy("tokens", "verdict").agg(F.count(F.lit(1)).alias("rows"))
    blocked = F.sum(F.when(F.col("verdict") == "block", F.col("rows")).otherwise(0))
    least = min_support * examples.count()
    tokens = (sets.select("verdict", "rows", F.xxhash64("tokens", "verdict").alias("place"), F.explode("tokens").alias("token"))
              .groupBy("token").agg(F.sum("rows").alias("rows"), blocked.alias("blocked"), F.bit_xor("place").alias("places"))
              .where((F.col("blocked") >= least) & (F.col("blocked") > 0)))
    return tokens.groupBy("places", "rows", "blocked").agg(F.sort_array(F.collect_list("token")).alias("alike")).drop("places")


def mine_block_rules(spark: SparkSession, examples: DataFrame, min_support: float = MIN_SUPPORT,
                     min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(rule_tokens, confidence)``: token combinations that go with blocking in ``examples`` (``tokens, verdict``).

    ``rule_tokens`` is an array of groups; a URL meets the rule if it holds a token of each.
    Tokens that always occur together are mined as one item, and a token that is enough
    for a rule is not combined further.  Both would only add rules that block the same
    URLs, and their number doubles with each such token.
    """
    groups = stage(spark, token_groups(examples, min_support), "url-tokens")
    confidence = F.col("blocked") / F.col("rows")
    single = groups.where(confidence >= min_confidence).select(F.array("alike").alias("rule_tokens"), confidence.alias("confidence"))
    unsure = groups.where(confidence < min_confidence).select(F.element_at("alike", 1).alias("item"), "alike")
    items = [r["item"] for r in unsure.select("item").collect()]  # frequent tokens only
    if len(items) < 2:
        return single
    baskets = examples.select(F.concat(F.array_intersect("tokens", F.lit(items)), F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.array_contains("consequent", BLOCKED)).select("antecedent", "confidence")
    combined = (rules.withColumn("item", F.explode("antecedent")).join(unsure, "item").groupBy("antecedent", "confidence")
                .agg(F.sort_array(F.collect_list("alike")).alias("rule_tokens")))
    return single.unionByName(combined.select("rule_tokens", "confidence"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, confidence)`` for each of ``urls`` (``url, tokens``) that meets some rule."""
    index = rules.withColumn("token", F.explode(F.element_at("rule_tokens", -1)))  # paths and queries sort last and are rarer than hosts
    met = urls.select("url", "tokens", F.explode("tokens").alias("token")).join(index, "token")
    whole = met.where(F.forall("rule_tokens", lambda alike: F.arrays_overlap(alike, F.col("tokens"))))
    return whole.groupBy("url").agg(F.max("confidence").alias("confidence"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[UrlRule] = RULES, id_col: str = "page_id",
               url_col: str = "url", min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(page_id, host, path, rule, verdict, confidence)`` for every page.

    ``rule`` is the given rule that decided, or null; then ``confidence`` is that of the
    mined rule that blocks the URL, or null where none does and the URL is allowed.  A
    null URL, or one without ``://``, has an empty host and path and fits no given rule.
    Repeated rows are judged alike.  If the given rules fit no URL, nothing is mined.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    host, path = url_parts(F.col("url"))
    rows = rows.withColumn("host", host).withColumn("path", path)
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = rows.withColumn("rule", rule).withColumn("given", verdict)
    tokens = judged.withColumn("tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))
    examples = tokens.where(F.col("rule").isNotNull()).select("tokens", F.col("given").alias("verdict"))
    mined = mine_block_rules(spark, examples, min_support, min_confidence)
    rest = tokens.where(F.col("rule").isNull() & F.col("url").isNotNull()).select("url", "tokens").distinct()
    blocked = match_rules(rest, mined).withColumnRenamed("url", "met_url")
    return judged.join(blocked, F.col("rule").isNull() & (F.col("url") == F.col("met_url")), "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("given", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"), "confidence")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL with its verdict."""
    return judge_urls(spark, read_table(spark, data_dir, "pages"))
