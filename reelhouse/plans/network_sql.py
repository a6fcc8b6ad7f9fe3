"""DuckDB statements stating what the resolver jobs return (used by the tests)."""

MATCH_CLIENT_RANGES = """
WITH q AS (SELECT query_id, client_ip,
  CASE WHEN regexp_full_match(client_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
       THEN (string_split(client_ip, '.')[1]::BIGINT << 24) + (string_split(client_ip, '.')[2]::BIGINT << 16)
            + (string_split(client_ip, '.')[3]::BIGINT << 8) + string_split(client_ip, '.')[4]::BIGINT END AS v
  FROM dns_queries)
SELECT query_id, client_ip,
  CASE WHEN v BETWEEN 1681915904 AND 1686110207 THEN '100.64.0.0/10'
       WHEN v BETWEEN 3232235520 AND 3232301055 THEN '192.168.0.0/16'
       WHEN v BETWEEN 2886729728 AND 2887778303 THEN '172.16.0.0/12'
       WHEN v BETWEEN 2130706432 AND 2147483647 THEN '127.0.0.0/8'
       WHEN v BETWEEN 167772160 AND 184549375 THEN '10.0.0.0/8' END AS range,
  range IS NOT NULL AS allowed FROM q"""
PARSE_FILTER_LISTS = """
WITH l AS (SELECT list_name, trim(regexp_replace(line, '#.*$', ''), ' ' || chr(9) || chr(10) || chr(13)) AS t
           FROM filter_lists WHERE list_name <> 'rewrites'),
f AS (SELECT list_name, list_filter(regexp_split_to_array(t, '\\s+'), lambda x: x <> '') AS fs FROM l),
n AS (SELECT list_name, CASE
         WHEN len(fs) = 2 AND (regexp_full_match(fs[1], '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
                               OR regexp_full_match(fs[1], '[0-9A-Fa-f]*:[0-9A-Fa-f:.]*')) THEN fs[2]
         WHEN len(fs) = 1 AND regexp_full_match(fs[1], '\\|\\|.+\\^') THEN fs[1][3:-2]
         WHEN len(fs) = 1 THEN fs[1] END AS raw FROM f),
d AS (SELECT list_name, regexp_replace(lower(raw), '\\.$', '') AS domain FROM n WHERE raw IS NOT NULL)
SELECT domain, list_sort(list_distinct(list(list_name))) AS lists, count(*) AS lines FROM d
WHERE domain <> '' AND domain <> 'localhost' GROUP BY domain"""

ORACLE = {
    "match_client_ranges": MATCH_CLIENT_RANGES,
    "parse_filter_lists": PARSE_FILTER_LISTS,
}

_RULES = "WITH bl AS (" + PARSE_FILTER_LISTS + """),
rl AS (SELECT list_filter(regexp_split_to_array(trim(regexp_replace(line, '#.*$', ''), ' ' || chr(9) || chr(10) || chr(13)), '\\s+'),
                          lambda x: x <> '') AS fs, line_no FROM filter_lists WHERE list_name = 'rewrites'),
rw AS (SELECT regexp_replace(lower(fs[1]), '\\.$', '') AS pattern, fs[2] AS answer, line_no FROM rl WHERE len(fs) >= 2),
q AS (SELECT query_id, ts, client_ip, regexp_replace(lower(qname), '\\.$', '') AS name FROM dns_queries),
bm AS (SELECT q.query_id, arg_max(bl.domain, (len(string_split(bl.domain, '.')), length(bl.domain))) AS block_rule
       FROM q JOIN bl ON q.name = bl.domain OR ends_with(q.name, '.' || bl.domain) GROUP BY 1),
rm AS (SELECT q.query_id, arg_max({'p': rw.pattern, 'a': rw.answer},
                (len(string_split(replace(rw.pattern, '*.', ''), '.')), length(replace(rw.pattern, '*.', '')), -rw.line_no)) AS r
       FROM q JOIN rw ON (NOT starts_with(rw.pattern, '*.') AND q.name = rw.pattern)
                      OR (starts_with(rw.pattern, '*.') AND ends_with(q.name, substr(rw.pattern, 2)))
       GROUP BY 1),
m AS (SELECT q.*, bm.block_rule, rm.r.p AS rewrite_rule, rm.r.a AS rewrite_answer
      FROM q LEFT JOIN bm USING (query_id) LEFT JOIN rm USING (query_id)),
ranges AS (SELECT query_id, range FROM (""" + MATCH_CLIENT_RANGES + """)),
v AS (SELECT m.*, CASE WHEN r.range IS NULL THEN 'refused' WHEN rewrite_rule IS NOT NULL THEN 'rewritten'
                       WHEN block_rule IS NOT NULL THEN 'blocked' ELSE 'forwarded' END AS verdict
      FROM m JOIN ranges r USING (query_id))
"""
MATCH_DOMAINS = _RULES + "SELECT query_id, name, block_rule, rewrite_rule, rewrite_answer FROM m"
DNS_VERDICTS = _RULES + """
SELECT query_id, ts, client_ip, name, verdict,
       CASE verdict WHEN 'rewritten' THEN rewrite_answer WHEN 'blocked' THEN '0.0.0.0' END AS answer,
       CASE verdict WHEN 'rewritten' THEN rewrite_rule WHEN 'blocked' THEN block_rule END AS rule FROM v"""
DNS_CLIENT_DAILY = _RULES + """
SELECT client_ip, CAST(ts AS DATE) AS day, count(*) AS queries, count(*) FILTER (WHERE verdict = 'blocked') AS blocked,
       count(*) FILTER (WHERE verdict = 'refused') AS refused,
       (count(*) FILTER (WHERE verdict = 'blocked'))::DOUBLE / count(*) AS blocked_share FROM v GROUP BY 1, 2"""
TOP_BLOCKED_DOMAINS = _RULES + """
SELECT row_number() OVER (ORDER BY count(*) DESC, block_rule) AS rank, block_rule AS rule, count(*) AS blocked,
       count(DISTINCT client_ip) AS clients
FROM v WHERE verdict = 'blocked' GROUP BY block_rule ORDER BY blocked DESC, rule LIMIT 10"""

ORACLE.update({
    "match_domains": MATCH_DOMAINS,
    "dns_verdicts": DNS_VERDICTS,
    "dns_client_daily": DNS_CLIENT_DAILY,
    "top_blocked_domains": TOP_BLOCKED_DOMAINS,
})
