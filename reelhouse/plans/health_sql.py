"""DuckDB statements stating what the probe jobs return (used by the tests)."""

STREAKS = """
WITH p AS (SELECT target, ts, probe_id, ({flag}) AS f, {value} AS v FROM health_probes WHERE ({flag}) IS NOT NULL),
l AS (SELECT *, lag(f) OVER (PARTITION BY target ORDER BY ts, probe_id) AS pf FROM p),
r AS (SELECT *, sum(CASE WHEN pf IS DISTINCT FROM f THEN 1 ELSE 0 END)
                  OVER (PARTITION BY target ORDER BY ts, probe_id) AS run FROM l)
SELECT target, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n, max(v) AS peak FROM r WHERE f
GROUP BY target, run HAVING count(*) >= 5"""
PROBE_FAILURE_STREAKS = ("SELECT target, run_start, run_end, n AS failures FROM ("
                         + STREAKS.format(flag="NOT ok", value="NULL::DOUBLE") + ")")
CPU_BUSY_STREAKS = ("SELECT target, run_start, run_end, n AS samples, peak AS peak_cpu_pct FROM ("
                    + STREAKS.format(flag="cpu_pct > 10", value="cpu_pct") + ")")

ORACLE = {
    "probe_failure_streaks": PROBE_FAILURE_STREAKS,
    "cpu_busy_streaks": CPU_BUSY_STREAKS,
}
