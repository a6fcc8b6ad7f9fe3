"""Physical plans stay JVM-side, prune columns at the scan and avoid unbounded cartesian products."""

import pytest

from reelhouse.plans import conversions, health, network, playback


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(conversions.conversion_summary(spark, sf))
    assert "file_path" not in plan and "error_message" not in plan


def test_policies_are_replayed_without_copying_plays(spark, sf):
    plan = _plan(playback.threshold_sweep(spark, sf))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan and "Expand" not in plan


def _scans(plan: str, table: str) -> int:
    return plan.count(f"/{table}.parquet]")


@pytest.mark.parametrize("job,table,most", [
    (playback.download_decisions_for, "playback_events", 1),
    (playback.resolve_watch_counts, "playback_events", 1),
    (playback.never_rewatched, "playback_events", 1),
    (network.verdicts, "dns_queries", 2),
    (network.top_blocked_domains, "dns_queries", 2),
    (health.probe_failure_streaks, "health_probes", 1),
])
def test_large_tables_are_read_at_most_as_planned(spark, sf, job, table, most):
    plan = _plan(job(spark, sf))
    assert 1 <= _scans(plan, table) <= most
