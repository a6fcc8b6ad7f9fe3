"""Resolver jobs over the query log and the raw filter lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import dns as N
from reelhouse.session import scratch_path
from reelhouse.sources import filter_lists as FLS
from reelhouse.sources.tables_io import read_by_day, write_by_day
from reelhouse.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "filter_lists", "list_name", "line_no", "line")


def queries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dns_queries", "query_id", "ts", "client_ip", "qname")


def parse_filter_lists(spark: SparkSession, root: str) -> DataFrame:
    return FLS.blocked_domains(_lines(spark, root))


def match_domains(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    return N.match_domains(queries(spark, root), FLS.blocked_domains(lines), FLS.rewrite_rules(lines)).select(
        "query_id", "name", "block_rule", "rewrite_rule", "rewrite_answer")


def match_client_ranges(spark: SparkSession, root: str) -> DataFrame:
    return N.match_client_ranges(queries(spark, root))


def verdicts(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    return N.dns_verdicts(queries(spark, root), FLS.blocked_domains(lines), FLS.rewrite_rules(lines))


def dns_verdicts(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Write the verdicts by UTC day (to a fresh table unless one is named) and return what the table holds."""
    table_path = table_path or scratch_path(spark, "dns-verdicts")
    write_verdicts(spark, root, table_path)
    return read_by_day(spark, table_path, verdicts(spark, root))


def dns_client_daily(spark: SparkSession, root: str) -> DataFrame:
    return N.dns_client_daily(verdicts(spark, root))


def top_blocked_domains(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    return N.top_blocked_domains(queries(spark, root), FLS.blocked_domains(lines), FLS.rewrite_rules(lines))


def write_verdicts(spark: SparkSession, root: str, table_path: str) -> None:
    """Persist the verdicts partitioned by UTC day; rerunning replaces only the days written."""
    write_by_day(verdicts(spark, root), table_path, "ts")
