"""Resolver block lists and rewrite rules from their raw text lines.

Input rows are ``(list_name, line_no, line)``: hosts files (``0.0.0.0 name``),
plain domain lists, adblock-style ``||name^`` lists and a ``rewrites`` list
of ``pattern address`` lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.net import IPV4_PATTERN
from reelhouse.functions.text import domain_name, strip_ws

REWRITES = "rewrites"
IPV6_PATTERN = r"^[0-9A-Fa-f]*:[0-9A-Fa-f:.]*$"


def _fields(line_col) -> tuple:
    text = strip_ws(F.regexp_replace(line_col, "#.*$", ""))
    fields = F.filter(F.split(text, r"\s+"), lambda f: f != "")
    return text, fields


def blocked_domains(lines: DataFrame) -> DataFrame:
    """One row per distinct blocked domain: the sorted lists it came from and lines yielding it."""
    text, fields = _fields(F.col("line"))
    n = F.size(fields)
    first, second = F.get(fields, 0), F.get(fields, 1)
    is_ip = first.rlike(IPV4_PATTERN) | first.rlike(IPV6_PATTERN)
    adblock = F.regexp_extract(first, r"^\|\|(.+)\^$", 1)
    raw = (F.when((n == 2) & is_ip, second)
           .when((n == 1) & (adblock != ""), adblock)
           .when(n == 1, first))
    names = (lines.filter(F.col("list_name") != REWRITES)
             .select("list_name", domain_name(raw).alias("domain"))
             .filter(F.col("domain").isNotNull() & (F.col("domain") != "") & (F.col("domain") != "localhost")))
    return (names.groupBy("domain")
            .agg(F.array_sort(F.collect_set("list_name")).alias("lists"), F.count(F.lit(1)).alias("lines")))


def rewrite_rules(lines: DataFrame) -> DataFrame:
    """(pattern, answer, line_no) from the rewrites list; comments and one-field lines skipped."""
    text, fields = _fields(F.col("line"))
    return (lines.filter(F.col("list_name") == REWRITES)
            .select(domain_name(F.get(fields, 0)).alias("pattern"), F.get(fields, 1).alias("answer"),
                    "line_no", F.size(fields).alias("_n"))
            .filter((F.col("_n") >= 2) & (F.col("pattern") != "") & (F.col("pattern") != "*."))
            .drop("_n"))
