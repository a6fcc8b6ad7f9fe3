"""DuckDB statements stating what the conversion jobs return (used by the tests)."""

CONV = "WITH c AS (SELECT DISTINCT * FROM conversion_events) "

CONVERSION_SUMMARY = CONV + """
SELECT count(*) AS total, count(*) FILTER (WHERE succeeded) AS succeeded, count(*) FILTER (WHERE NOT succeeded) AS failed,
       round(100.0 * count(*) FILTER (WHERE succeeded) / nullif(count(*), 0), 2) AS succeeded_pct,
       round(100.0 * count(*) FILTER (WHERE NOT succeeded) / nullif(count(*), 0), 2) AS failed_pct,
       avg(input_bytes::DOUBLE) AS avg_input_bytes, avg(duration_s / 60.0) AS avg_duration_min FROM c"""
SUCCESS_SUMMARY = CONV + """
SELECT count(*) AS conversions, sum(input_bytes) AS input_bytes, sum(output_bytes) AS output_bytes,
       60.0 * sum(elapsed_s) FILTER (WHERE elapsed_s IS NOT NULL AND duration_s IS NOT NULL)
         / nullif(sum(duration_s) FILTER (WHERE elapsed_s IS NOT NULL AND duration_s IS NOT NULL), 0) AS minutes_per_video_hour
FROM c WHERE succeeded"""
HDR_RELIABILITY = CONV + """
SELECT CASE WHEN grouping(hdr_type) = 1 THEN 'all' WHEN grouping(release_group) = 1 THEN 'hdr' ELSE 'hdr_group' END AS level,
       hdr_type, release_group, count(*) AS files, count(*) FILTER (WHERE NOT succeeded) AS failed,
       round(100.0 * count(*) FILTER (WHERE NOT succeeded) / count(*), 2) AS failed_pct
FROM c GROUP BY ROLLUP (hdr_type, release_group)"""
RELEASE_GROUP_COUNTS = CONV + "SELECT release_group, count(*) AS total FROM c GROUP BY release_group"
RELEASE_GROUP_SCORES = CONV + """
, g AS (SELECT release_group, count(*) AS n, count(*) FILTER (WHERE succeeded) AS s FROM c
        WHERE release_group IS NOT NULL GROUP BY 1)
SELECT release_group, n AS files, s AS succeeded,
       100 * ((s / n + 1.96 * 1.96 / (2 * n) - 1.96 * sqrt((s / n) * (1 - s / n) / n + 1.96 * 1.96 / (4 * n * n)))
              / (1 + 1.96 * 1.96 / n)) AS score,
       100.0 * (n - s) / n AS failed_pct FROM g"""
CONVERSION_ACTIVITY = CONV + """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS files, count(*) FILTER (WHERE succeeded) AS succeeded,
       count(*) FILTER (WHERE NOT succeeded) AS failed FROM c GROUP BY 1"""
RECENT_CONVERSIONS = CONV + """
SELECT row_number() OVER (ORDER BY timestamp DESC, conversion_id) AS rank, conversion_id, timestamp, file_path,
       release_group, succeeded FROM c ORDER BY timestamp DESC, conversion_id LIMIT 5"""
PLAN_CONVERSIONS = CONV + """
SELECT conversion_id, CASE WHEN lower(trim(container)) = 'mp4' THEN 'skip' WHEN lower(trim(codec)) = 'av1' THEN 'replace'
       WHEN lower(trim(codec)) IN ('hevc', 'h264', 'h265') THEN 'remux' ELSE 'unsupported' END AS action FROM c"""
VERIFY_CONVERSIONS = CONV + """
, k AS (SELECT conversion_id, list_filter([
          CASE WHEN coalesce(succeeded, false) THEN NULL ELSE 'succeeded' END,
          CASE WHEN coalesce(output_exists, false) THEN NULL ELSE 'output_exists' END,
          CASE WHEN coalesce(integrity_ok, false) THEN NULL ELSE 'integrity_ok' END,
          CASE WHEN coalesce(input_bytes > 0 AND input_bytes::HUGEINT * 90 <= output_bytes::HUGEINT * 100
                             AND output_bytes::HUGEINT * 100 <= input_bytes::HUGEINT * 105, false) THEN NULL
               ELSE 'size_ratio' END], lambda x: x IS NOT NULL) AS failed_checks FROM c)
SELECT conversion_id, len(failed_checks) = 0 AS may_delete, failed_checks FROM k"""

ORACLE = {
    "conversion_summary": CONVERSION_SUMMARY,
    "success_summary": SUCCESS_SUMMARY,
    "hdr_reliability": HDR_RELIABILITY,
    "release_group_counts": RELEASE_GROUP_COUNTS,
    "release_group_scores": RELEASE_GROUP_SCORES,
    "conversion_activity": CONVERSION_ACTIVITY,
    "recent_conversions": RECENT_CONVERSIONS,
    "plan_conversions": PLAN_CONVERSIONS,
    "verify_conversions": VERIFY_CONVERSIONS,
    "upsert_conversion_events": CONV + "SELECT * FROM c",
}

RECOMMEND_RELEASE_GROUPS = "WITH s AS (" + RELEASE_GROUP_SCORES + """)
SELECT release_group, files, score,
       CASE WHEN files >= 5 AND failed_pct <= 5 THEN 'prefer' WHEN files >= 5 AND failed_pct >= 15 THEN 'avoid'
            ELSE 'neutral' END AS label,
       dense_rank() OVER (ORDER BY score DESC) AS rank FROM s"""
ORACLE["recommend_release_groups"] = RECOMMEND_RELEASE_GROUPS

CONVERSION_ERROR_BREAKDOWN = CONV + """
, f AS (SELECT coalesce(trim(regexp_replace(split_part(error_message, ' | ', 1), '[0-9]+', '#', 'g')), '(no message)')
               AS error_kind, release_group, timestamp FROM c WHERE NOT succeeded)
SELECT error_kind, count(*) AS failures, count(DISTINCT release_group) AS release_groups,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS share_pct, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen FROM f GROUP BY 1"""
ORACLE["conversion_error_breakdown"] = CONVERSION_ERROR_BREAKDOWN
