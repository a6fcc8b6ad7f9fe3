"""Resolver rules applied to query logs: allowed ranges, block and rewrite
matching, verdicts and their dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.net import cidr_bounds, ipv4_to_long
from reelhouse.functions.text import domain_name
from reelhouse.operators.reports import local_day, ranked

# Address ranges the second resolver accepts queries from.
ALLOWED_RANGES = ["127.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "10.0.0.0/8", "100.64.0.0/10"]
BLOCK_ANSWER = "0.0.0.0"


def longest_range(ip: Column, ranges: list[str]) -> Column:
    """The matching range with the longest prefix, as written, or null.

    The ranges are a parameter list, so the lookup compiles to one CASE over
    integer bounds (longest prefix first) with no join at all.
    """
    value = ipv4_to_long(ip)
    ordered = sorted(ranges, key=lambda r: -cidr_bounds(r)[2])
    expr = None
    for r in ordered:
        lo, hi, _ = cidr_bounds(r)
        cond = value.between(lo, hi)
        expr = F.when(cond, r) if expr is None else expr.when(cond, r)
    return expr if expr is not None else F.lit(None).cast("string")


def match_client_ranges(queries: DataFrame, ranges: list[str] | None = None) -> DataFrame:
    rng = longest_range(F.col("client_ip"), ranges or ALLOWED_RANGES)
    return queries.select("query_id", "client_ip", rng.alias("range"), rng.isNotNull().alias("allowed"))


def _suffixes(name: Column) -> Column:
    """Array of (pos, suffix, labels): every dot-boundary suffix of the name, longest first."""
    labels = F.split(name, r"\.")
    k = F.size(labels)
    return F.transform(F.sequence(F.lit(1), k),
                       lambda i: F.struct(i.alias("pos"),
                                          F.array_join(F.slice(labels, i, k - i + 1), ".").alias("suffix"),
                                          (k - i + 1).alias("labels")))


def match_names(names: DataFrame, blocklist: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Best block and rewrite rule for each distinct normalized ``name`` that matches any rule.

    Names are expanded to their suffixes and equi-joined once with both rule
    sets (stacked into one table), and one grouped pass picks the most
    specific rule of each kind, so parent-domain matching needs no scan of the
    rule list per name and the names are read once.
    """
    sfx = names.select("name", F.explode(_suffixes(F.col("name"))).alias("_s")).select(
        "name", "_s.pos", "_s.suffix", "_s.labels")
    rules = (blocklist.select(F.col("domain").alias("suffix"), F.lit(True).alias("_block"),
                              F.lit(False).alias("_wild"), F.col("domain").alias("_rule"),
                              F.lit(None).cast("string").alias("answer"), F.lit(0).alias("line_no"))
             .unionByName(rewrites.select(
                 F.regexp_replace("pattern", r"^\*\.", "").alias("suffix"), F.lit(False).alias("_block"),
                 F.col("pattern").startswith("*.").alias("_wild"), F.col("pattern").alias("_rule"),
                 "answer", "line_no")))
    hits = (sfx.join(rules, "suffix")
            .filter(F.col("_block") | (~F.col("_wild") & (F.col("pos") == 1)) | (F.col("_wild") & (F.col("pos") >= 2))))
    rank = [F.col("labels"), F.length("suffix").alias("_len"), (-F.col("line_no")).alias("_first")]
    best = hits.groupBy("name").agg(
        F.max(F.when(F.col("_block"), F.struct(*rank, F.col("_rule").alias("rule")))).alias("_b"),
        F.max(F.when(~F.col("_block"), F.struct(*rank, F.col("_rule").alias("rule"), "answer"))).alias("_r"))
    return best.select("name", F.col("_b.rule").alias("block_rule"), F.col("_r.rule").alias("rewrite_rule"),
                       F.col("_r.answer").alias("rewrite_answer"))


def match_domains(queries: DataFrame, blocklist: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Per query: the normalized name and its most specific block and rewrite rules.

    Matching runs once per distinct name; only names that matched something
    are joined back to the queries.
    """
    q = queries.withColumn("name", domain_name(F.col("qname")))
    names = q.select("name").filter(F.col("name").isNotNull()).distinct()
    return q.join(match_names(names, blocklist, rewrites), "name", "left")


def dns_verdicts(queries: DataFrame, blocklist: DataFrame, rewrites: DataFrame,
                 ranges: list[str] | None = None, keep: tuple[str, ...] = ("query_id", "ts")) -> DataFrame:
    """refused, rewritten, blocked or forwarded per query, with the answer and deciding rule (``keep`` columns pass through)."""
    m = match_domains(queries, blocklist, rewrites)
    allowed = longest_range(F.col("client_ip"), ranges or ALLOWED_RANGES).isNotNull()
    verdict = (F.when(~allowed, "refused").when(F.col("rewrite_rule").isNotNull(), "rewritten")
               .when(F.col("block_rule").isNotNull(), "blocked").otherwise("forwarded"))
    answer = (F.when(verdict == "rewritten", F.col("rewrite_answer"))
              .when(verdict == "blocked", F.lit(BLOCK_ANSWER)))
    rule = (F.when(verdict == "rewritten", F.col("rewrite_rule"))
            .when(verdict == "blocked", F.col("block_rule")))
    return m.select(*keep, "client_ip", "name", verdict.alias("verdict"), answer.alias("answer"),
                    rule.alias("rule"))


def dns_client_daily(verdicts: DataFrame, tz: str = "UTC") -> DataFrame:
    return (verdicts.groupBy("client_ip", local_day(F.col("ts"), tz).alias("day"))
            .agg(F.count(F.lit(1)).alias("queries"), F.count_if(F.col("verdict") == "blocked").alias("blocked"),
                 F.count_if(F.col("verdict") == "refused").alias("refused"))
            .withColumn("blocked_share", F.col("blocked").cast("double") / F.col("queries")))


def top_blocked_domains(queries: DataFrame, blocklist: DataFrame, rewrites: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` block rules that caught most queries; queries are counted per name and client before any rule is matched."""
    asked = queries.groupBy(domain_name(F.col("qname")).alias("qname"), "client_ip").agg(F.count(F.lit(1)).alias("n"))
    per_rule = (dns_verdicts(asked, blocklist, rewrites, keep=("n",)).filter(F.col("verdict") == "blocked").groupBy("rule")
                .agg(F.sum("n").alias("blocked"), F.count_distinct("client_ip").alias("clients")))
    return ranked(per_rule, [F.col("blocked").desc(), F.col("rule").asc()], k).select(
        "rank", "rule", "blocked", "clients")


def match_range_table(rows: DataFrame, key: str, ip_col: str, ranges: DataFrame, max_prefixes: int = 33) -> DataFrame:
    """Add ``range``: the longest matching CIDR from a table of ranges (column ``cidr``), or null.

    ``key`` must identify a row of ``rows`` (the matches are joined back on it).

    For a range table of any size: each address is keyed by its masked value
    at every prefix length used in the table (at most 33 of them) and
    equi-joined, so there is no nested-loop range join; the longest match per
    row wins. The prefix lengths are a bounded list read from the table.
    """
    cidr = F.col("cidr")
    net = ipv4_to_long(F.split(cidr, "/").getItem(0))
    plen = F.split(cidr, "/").getItem(1).try_cast("int")
    table = (ranges.select("cidr", net.alias("_net"), plen.alias("_p"))
             .filter(F.col("_net").isNotNull() & F.col("_p").between(0, 32))
             .select("cidr", "_p", F.expr("shiftright(_net, 32 - _p)").alias("_key")))
    prefixes = sorted(r["_p"] for r in table.select("_p").distinct().limit(max_prefixes + 1).collect())
    if len(prefixes) > max_prefixes:
        raise ValueError("more prefix lengths than an IPv4 range can have")
    keyed = rows.withColumn("_ip", ipv4_to_long(F.col(ip_col)))
    lengths = [F.lit(p) for p in prefixes] or [F.lit(None).cast("int")]
    probes = keyed.select(F.col(key).alias("_row"), "_ip", F.explode(F.array(*lengths)).alias("_p"))
    probes = probes.filter(F.col("_ip").isNotNull()).withColumn("_key", F.expr("shiftright(_ip, 32 - _p)"))
    best = (probes.join(table, ["_p", "_key"]).groupBy("_row")
            .agg(F.max(F.struct("_p", "cidr")).alias("_b")).select("_row", F.col("_b.cidr").alias("range")))
    return keyed.join(best.withColumnRenamed("_row", key), key, "left").drop("_ip")
