"""URL filters: fixed host and path rules, then association rules mined from labelled pages.

URL tokens that often occur together on bad pages become rules by FP-growth.
Rules are kept by support and confidence and matched through an inverted index:
each rule waits under its rarest token, so a page meets only rules that share it.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD = "=bad="

#: (host, path, verdict); a rule covers the host and its subdomains.
FIXED_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a missing url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels (``h:``) and path words (``p:``), without numbers, which name single pages."""
    def marked(text: Column, mark: str) -> Column:
        return F.transform(F.split(text, r"[^\p{L}\p{N}_-]+"), lambda word: F.concat(F.lit(mark), word))
    words = F.concat(marked(host, "h:"), marked(F.lower(path), "p:"))
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: ~w.rlike(r"^..[\p{N}_-]*$"))))


def fixed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or nulls."""
    name = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name, verdict = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name), F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def mine_rules(marked: DataFrame, min_support: float, min_confidence: float, min_pages: int) -> DataFrame:
    """(token, tokens): combinations that mark bad pages, each under its rarest token.

    ``marked`` has tokens (array) and bad (boolean). A rule needs ``min_pages`` bad
    pages however few are labelled, so that no page makes a rule of its own.
    """
    min_support = min(1.0, max(min_support, min_pages / max(marked.count(), 1)))
    baskets = marked.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.filter(F.col("consequent")[0] == BAD).select(F.array_sort("antecedent").alias("tokens"))
    single = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (rules.withColumn("token", F.explode("tokens")).join(single, "token")
            .groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("token")))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]] | None = None,
               min_support: float = 0.001, min_confidence: float = 0.6, min_pages: int = 3) -> DataFrame:
    """page_id, host, path, rule and verdict (``allow`` or ``block``) for every row of ``pages`` (page_id, url).

    The longest fixed rule decides; elsewhere a page is blocked if it has all
    tokens of a mined rule. ``labels`` (doc_id, quality, toxic) marks pages as
    bad if their quality is 0 or they are toxic. Missing urls have no tokens and
    are allowed; repeated rows are judged alike.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("_tokens", url_tokens(F.col("host"), F.col("path")))
    bad = labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("bad"))
    marked = parts.join(bad, "page_id").select(F.col("_tokens").alias("tokens"), "bad")
    index = mine_rules(marked, min_support, min_confidence, min_pages)
    kinds = parts.select("_tokens").distinct()
    hits = (kinds.withColumn("token", F.explode("_tokens")).join(index, "token")
            .filter(F.size(F.array_except("tokens", "_tokens")) == 0).select("_tokens").distinct().withColumn("_hit", F.lit(True)))
    name, says = fixed_rule(F.col("host"), F.col("path"), FIXED_RULES if rules is None else rules)
    mined = F.when(F.col("_hit"), F.lit("block")).otherwise(F.lit("allow"))
    return parts.join(hits, "_tokens", "left").select("page_id", "host", "path", name.alias("rule"), F.coalesce(says, mined).alias("verdict"))
