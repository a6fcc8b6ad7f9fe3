"""DuckDB statements stating what the playback jobs return, over the tables as views.

They are written independently of the Spark code (self-joins instead of
windows, JSON functions instead of a fixed schema) and are used by the tests.
"""

EVENTS = """
WITH parsed AS (
  SELECT event_id, received_at, ingested_at, payload, TRY_CAST(payload AS JSON) AS j FROM playback_events
), valid AS (
  SELECT * FROM parsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.Event') = 'VARCHAR' AND json_type(j, '$.UserId') = 'VARCHAR'
    AND json_type(j, '$.ItemId') = 'VARCHAR'
), events AS (
  SELECT event_id,
         arg_min(received_at, (ingested_at, received_at, payload)) AS received_at,
         min(ingested_at) AS first_ingested_at,
         arg_min(j, (ingested_at, received_at, payload)) AS j
  FROM valid GROUP BY event_id
), ev AS (
  SELECT event_id, received_at, first_ingested_at,
         json_extract_string(j, '$.UserId') AS user_id,
         json_extract_string(j, '$.User.Name') AS user_name,
         json_extract_string(j, '$.ItemId') AS item_id,
         json_extract_string(j, '$.Event') AS event,
         TRY_CAST(json_extract(j, '$.Item.RunTimeTicks') AS BIGINT) AS run_time_ticks,
         TRY_CAST(json_extract(j, '$.PlaybackInfo.PositionTicks') AS BIGINT) AS position_ticks,
         json_extract_string(j, '$.Session.RemoteEndPoint') AS remote_ip
  FROM events
), done AS (
  SELECT *, 100.0 * position_ticks / run_time_ticks AS pct_watched FROM ev
  WHERE event = 'PlaybackStop' AND run_time_ticks > 0
    AND CAST(position_ticks AS HUGEINT) * 100 > CAST(run_time_ticks AS HUGEINT) * 90
), rolling AS (
  SELECT p.event_id, p.received_at, p.user_id, p.user_name, p.item_id,
         count(*) FILTER (WHERE q.received_at >= p.received_at - INTERVAL 90 DAY) AS watch_count,
         count(*) AS all_time_count
  FROM done p JOIN done q ON q.user_id = p.user_id AND q.item_id = p.item_id AND q.received_at <= p.received_at
  GROUP BY ALL
), flags AS (
  SELECT item_id, name, item_type, production_year, community_rating, genres, is_favorite, size_bytes,
         coalesce(
           contains(lower(replace(name, '’', '''')), 'criterion') OR contains(lower(replace(name, '’', '''')), 'director''s cut')
           OR contains(lower(replace(name, '’', '''')), 'restored') OR contains(lower(replace(name, '’', '''')), 'remastered')
           OR contains(lower(replace(name, '’', '''')), 'limited edition') OR contains(lower(replace(name, '’', '''')), 'uncut')
           OR contains(lower(replace(name, '’', '''')), 'extended') OR contains(lower(replace(name, '’', '''')), 'collector''s edition')
           OR contains(lower(replace(name, '’', '''')), 'special edition'), false)
         OR coalesce(production_year < 1990 AND lower(trim(language, ' ' || chr(9) || chr(10) || chr(13))) <> 'en', false)
         OR coalesce(community_rating >= 8.0 AND votes < 50000, false)
         OR coalesce(list_has_any(genres, ['Foreign', 'World Cinema', 'Silent']), false) AS rare,
         coalesce(list_has_any(genres, ['Animation', 'Family']), false) AS is_family
  FROM titles
), decisions AS (
  SELECT r.event_id, r.received_at, r.user_id, r.item_id, coalesce(r.user_name = 'admin', false) AS is_tracked,
         r.watch_count,
         CASE WHEN f.community_rating >= 8.5 THEN 'classic'
              WHEN f.rare THEN 'rare'
              WHEN f.is_family THEN 'family'
              WHEN coalesce(r.user_name = 'admin', false) AND r.watch_count >= 2 THEN 'rewatch'
              ELSE 'stream_only' END AS reason_code,
         f.item_type, f.community_rating, f.rare, f.is_family, f.is_favorite, f.size_bytes
  FROM rolling r LEFT JOIN flags f USING (item_id)
), dec AS (
  SELECT *, reason_code <> 'stream_only' AS download,
         CASE reason_code WHEN 'classic' THEN 'IMDb ≥8.5 (classic)' WHEN 'rare' THEN 'Rare/special content'
              WHEN 'family' THEN 'Family/kids content' WHEN 'rewatch' THEN 'Rewatched ' || watch_count || ' times'
              ELSE 'One-time watch' END AS reason
  FROM decisions
), trig AS (
  SELECT item_id, b.event_id, b.received_at, b.user_id, b.reason_code, b.reason FROM (
    SELECT item_id, arg_min({'event_id': event_id, 'received_at': received_at, 'user_id': user_id,
                             'reason_code': reason_code, 'reason': reason}, (received_at, event_id)) AS b
    FROM dec WHERE download GROUP BY item_id)
)
"""

INGEST_PLAYBACK = EVENTS + "SELECT event_id, received_at, first_ingested_at, user_id, item_id, event FROM ev"
COMPLETED_PLAYS = EVENTS + "SELECT event_id, received_at, user_id, user_name, item_id, pct_watched FROM done"
ROLLING_WATCH_COUNT = EVENTS + """
SELECT event_id, user_id, item_id, received_at, watch_count, all_time_count FROM rolling"""
DOWNLOAD_DECISIONS = EVENTS + """
SELECT event_id, received_at, user_id, item_id, is_tracked, watch_count, download, reason_code, reason FROM dec"""
FIRST_TRIGGER = EVENTS + "SELECT item_id, event_id, received_at, user_id, reason_code, reason FROM trig"
ACTIONABLE_DOWNLOADS = EVENTS + """
, lib AS (
  SELECT k, year, m.movie_id, m.has_file, m.path FROM (
    SELECT lower(regexp_replace(trim(title), '\\s+', ' ', 'g')) AS k, year,
           arg_min({'movie_id': movie_id, 'has_file': has_file, 'path': path}, movie_id) AS m
    FROM movie_library WHERE year IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2)
)
SELECT t.item_id, l.movie_id,
       CASE WHEN l.movie_id IS NULL THEN 'not_in_library'
            WHEN coalesce(l.has_file AND starts_with(l.path, '/storage/media/movies/'), false) THEN 'already_local'
            ELSE 'queue' END AS status
FROM trig t LEFT JOIN titles ti USING (item_id)
LEFT JOIN lib l ON l.k = lower(regexp_replace(trim(ti.name), '\\s+', ' ', 'g')) AND l.year = ti.production_year"""
RETENTION_TIERS = EVENTS + """
SELECT event_id, user_id, item_id,
  CASE WHEN NOT is_tracked THEN 3 WHEN coalesce(item_type = 'Movie', false) = false THEN 3
       WHEN community_rating >= 8.5 OR rare OR coalesce(is_favorite, false) OR is_family THEN 1
       WHEN watch_count >= 2 AND community_rating >= 7.0 THEN 2 ELSE 3 END AS tier,
  CASE WHEN NOT is_tracked THEN 'guest' WHEN coalesce(item_type = 'Movie', false) = false THEN 'not_movie'
       WHEN community_rating >= 8.5 THEN 'classic' WHEN rare THEN 'rare'
       WHEN coalesce(is_favorite, false) THEN 'favorite' WHEN is_family THEN 'family'
       WHEN watch_count >= 2 AND community_rating >= 7.0 THEN 'rewatch' ELSE 'one_time' END AS tier_reason
FROM dec"""
NEVER_REWATCHED = EVENTS + """
SELECT t.item_id, t.received_at AS downloaded_at FROM trig t
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.item_id = t.item_id AND d.received_at > t.received_at)"""
WATCH_COUNTS = EVENTS + """
SELECT user_id, item_id, count(*) AS plays, min(received_at) AS first_play, max(received_at) AS last_play
FROM done GROUP BY ALL"""
DAILY_DECISIONS = EVENTS + """
SELECT CAST(received_at AS DATE) AS day, count(*) FILTER (WHERE download) AS triggered,
       count(*) FILTER (WHERE NOT download) AS rejected, count(*) AS total,
       (count(*) FILTER (WHERE download))::DOUBLE / count(*) AS trigger_rate
FROM dec GROUP BY 1"""
REASON_BREAKDOWN = EVENTS + "SELECT reason, count(*) AS decisions FROM dec WHERE download GROUP BY 1"
STORAGE_SAVINGS = EVENTS + """
, per AS (SELECT d.item_id, bool_or(d.download) AS kept, any_value(t.size_bytes) AS size_bytes
          FROM dec d JOIN titles t USING (item_id) WHERE t.size_bytes IS NOT NULL GROUP BY 1)
SELECT count(*) AS titles_watched, count(*) FILTER (WHERE kept) AS titles_kept,
       coalesce(sum(size_bytes), 0)::BIGINT AS bytes_all,
       coalesce(sum(size_bytes) FILTER (WHERE kept), 0)::BIGINT AS bytes_kept,
       (coalesce(sum(size_bytes), 0) - coalesce(sum(size_bytes) FILTER (WHERE kept), 0))::BIGINT AS saved_bytes,
       CASE WHEN coalesce(sum(size_bytes), 0) = 0 THEN NULL
            ELSE 100.0 * (sum(size_bytes) - coalesce(sum(size_bytes) FILTER (WHERE kept), 0)) / sum(size_bytes) END AS saved_pct
FROM per"""
TOP_REWATCHED = EVENTS + """
, pairs AS (SELECT item_id, user_id, count(*) AS n FROM done GROUP BY 1, 2),
per AS (SELECT item_id, sum(n - 1) AS repeats, count(*) AS viewers FROM pairs GROUP BY 1 HAVING sum(n - 1) > 0)
SELECT row_number() OVER (ORDER BY repeats DESC, item_id) AS rank, p.item_id, t.name, p.repeats, p.viewers
FROM per p LEFT JOIN titles t USING (item_id) ORDER BY repeats DESC, item_id LIMIT 20"""
RECENT_PLAYS = EVENTS + """
SELECT row_number() OVER (ORDER BY received_at DESC, event_id) AS rank, event_id, received_at, user_id, item_id, pct_watched
FROM done ORDER BY received_at DESC, event_id LIMIT 5"""
PLAYBACK_LOOPS = EVENTS + """
, s AS (SELECT user_id, item_id, received_at, event_id,
               lag(item_id) OVER w AS pi, lag(received_at) OVER w AS pt
        FROM ev WHERE event = 'PlaybackStop' WINDOW w AS (PARTITION BY user_id ORDER BY received_at, event_id)),
r AS (SELECT *, sum(CASE WHEN pi IS NULL OR pi <> item_id OR received_at - pt > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY received_at, event_id) AS run FROM s)
SELECT user_id, any_value(item_id) AS item_id, min(received_at) AS run_start, max(received_at) AS run_end, count(*) AS stops
FROM r GROUP BY user_id, run HAVING count(*) >= 3"""
STALE_TITLES = EVENTS + """
, last AS (SELECT item_id, max(received_at) AS lp FROM done GROUP BY 1),
lib AS (SELECT movie_id, added_at, lower(regexp_replace(trim(title), '\\s+', ' ', 'g')) AS k, year FROM movie_library
        WHERE coalesce(has_file AND starts_with(path, '/storage/media/movies/'), false)),
m AS (SELECT l.movie_id, l.added_at, max(la.lp) AS last_play, coalesce(bool_or(t.community_rating >= 8.5), false) AS keep
      FROM lib l LEFT JOIN titles t ON t.production_year = l.year
           AND lower(regexp_replace(trim(t.name), '\\s+', ' ', 'g')) = l.k
      LEFT JOIN last la ON la.item_id = t.item_id GROUP BY 1, 2)
SELECT movie_id, last_play,
       CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(coalesce(last_play, added_at))) / 86400000000) AS INTEGER) AS idle_days
FROM m WHERE NOT keep AND coalesce(last_play, added_at) <= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 180 DAY"""
TUNE_WATCH_THRESHOLDS = EVENTS + """
, d AS (SELECT r.user_id, r.item_id, k.k, min(r.received_at) AS at FROM rolling r, generate_series(1, 5) k(k) WHERE r.watch_count >= k.k GROUP BY ALL),
o AS (SELECT d.*, EXISTS (SELECT 1 FROM done p WHERE p.user_id = d.user_id AND p.item_id = d.item_id AND p.received_at > d.at
                          AND p.received_at <= d.at + INTERVAL 90 DAY) AS again
      FROM d WHERE d.at <= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 90 DAY),
u AS (SELECT DISTINCT user_id FROM o WHERE k = 1),
t AS (SELECT u.user_id, k.k, count(o.at) AS n, count(*) FILTER (WHERE o.again) AS w
      FROM u CROSS JOIN generate_series(1, 5) k(k) LEFT JOIN o ON o.user_id = u.user_id AND o.k = k.k GROUP BY ALL)
SELECT user_id, CAST(k AS INTEGER) AS threshold, n AS downloads, w AS watched_again,
       coalesce(k = min(k) FILTER (WHERE n > 0 AND 2 * w >= n) OVER (PARTITION BY user_id), false) AS chosen FROM t"""
APPLY_KEEP_POLICY = EVENTS + """
, played AS (SELECT item_id, max(received_at) AS lp FROM done GROUP BY 1),
wanted AS (SELECT DISTINCT d.item_id FROM dec d JOIN titles t USING (item_id)
           WHERE d.is_tracked AND t.item_type = 'Movie' AND NOT coalesce(list_contains(t.genres, 'Documentary'), false)
             AND (t.community_rating >= 8.5 OR d.rare OR t.is_favorite OR d.is_family OR (d.watch_count >= 2 AND t.community_rating >= 7.0))),
lib AS (SELECT movie_id, added_at, lower(regexp_replace(trim(title), '\\s+', ' ', 'g')) AS k, year,
               coalesce(has_file AND starts_with(path, '/storage/media/movies/'), false) AS here FROM movie_library),
m AS (SELECT l.movie_id, l.added_at, l.k, l.year, l.here, max(p.lp) AS last_play, max(t.size_bytes) AS bytes,
             coalesce(bool_or(t.community_rating >= 8.5), false) AS rated, coalesce(bool_or(w.item_id IS NOT NULL), false) AS wanted
      FROM lib l LEFT JOIN titles t ON t.production_year = l.year AND lower(regexp_replace(trim(t.name), '\\s+', ' ', 'g')) = l.k
           LEFT JOIN played p ON p.item_id = t.item_id LEFT JOIN wanted w ON w.item_id = t.item_id GROUP BY ALL),
f AS (SELECT *, rated OR coalesce(last_play, added_at) > TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 180 DAY AS fresh FROM m)
SELECT movie_id, last_play, bytes, CASE WHEN here AND fresh THEN 'keep' WHEN here THEN 'delete'
  WHEN fresh AND wanted AND NOT EXISTS (SELECT 1 FROM lib o WHERE o.k = f.k AND o.year = f.year AND (o.here OR o.movie_id < f.movie_id)) THEN 'fetch'
  ELSE 'none' END AS action FROM f"""
RESOLVE_WATCH_COUNTS = EVENTS + """
, pairs AS (SELECT user_id, item_id FROM ev UNION SELECT user_id, item_id FROM user_item_data),
h AS (SELECT user_id, item_id, count(*) AS c FROM done GROUP BY 1, 2),
s AS (SELECT user_id, item_id, max(play_count) AS pc FROM user_item_data GROUP BY 1, 2)
SELECT p.user_id, p.item_id, h.c AS history_count, coalesce(h.c, s.pc, 0) AS watch_count,
       CASE WHEN h.c IS NOT NULL THEN 'history' WHEN s.pc IS NOT NULL THEN 'server' ELSE 'none' END AS source
FROM pairs p LEFT JOIN h USING (user_id, item_id) LEFT JOIN s USING (user_id, item_id)"""

ORACLE = {
    "ingest_playback": INGEST_PLAYBACK,
    "completed_plays": COMPLETED_PLAYS,
    "rolling_watch_count": ROLLING_WATCH_COUNT,
    "download_decisions": DOWNLOAD_DECISIONS,
    "first_trigger": FIRST_TRIGGER,
    "actionable_downloads": ACTIONABLE_DOWNLOADS,
    "retention_tiers": RETENTION_TIERS,
    "never_rewatched": NEVER_REWATCHED,
    "watch_counts": WATCH_COUNTS,
    "daily_decisions": DAILY_DECISIONS,
    "reason_breakdown": REASON_BREAKDOWN,
    "storage_savings": STORAGE_SAVINGS,
    "top_rewatched": TOP_REWATCHED,
    "recent_plays": RECENT_PLAYS,
    "playback_loops": PLAYBACK_LOOPS,
    "stale_titles": STALE_TITLES,
    "apply_keep_policy": APPLY_KEEP_POLICY,
    "tune_watch_thresholds": TUNE_WATCH_THRESHOLDS,
    "resolve_watch_counts": RESOLVE_WATCH_COUNTS,
}

TAG_TRACKED_USERS = EVENTS + """
SELECT e.event_id, e.user_id, e.user_name, coalesce(e.user_name = 'admin', false) AS is_tracked FROM ev e"""
CLASSIFY_CLIENT_NETWORK = EVENTS + """
SELECT event_id, remote_ip, CASE WHEN starts_with(remote_ip, '192.168.') THEN 'local'
  WHEN starts_with(remote_ip, '100.64.') THEN 'vpn' WHEN remote_ip IS NOT NULL THEN 'remote' END AS network FROM ev"""
RARE_TITLE_FLAGS = """
WITH t AS (SELECT *, lower(replace(name, '’', '''')) AS n FROM titles)
SELECT item_id,
  coalesce(contains(n, 'criterion') OR contains(n, 'director''s cut') OR contains(n, 'restored')
    OR contains(n, 'remastered') OR contains(n, 'limited edition') OR contains(n, 'uncut') OR contains(n, 'extended')
    OR contains(n, 'collector''s edition') OR contains(n, 'special edition'), false) AS kw_rare,
  coalesce(production_year < 1990 AND lower(trim(language, ' ' || chr(9) || chr(10) || chr(13))) <> 'en', false) AS old_foreign,
  coalesce(community_rating >= 8.0 AND votes < 50000, false) AS hidden_gem,
  coalesce(list_has_any(genres, ['Foreign', 'World Cinema', 'Silent']), false) AS genre_rare,
  coalesce(seeders < 10, false) AS low_seeders,
  kw_rare OR old_foreign OR hidden_gem OR genre_rare AS rare
FROM t"""
ENRICH_PLAYS = EVENTS + """
SELECT d.event_id, d.user_id, d.item_id, d.received_at, t.name, t.item_type, t.production_year, t.community_rating,
       t.votes, t.language, t.genres, t.is_favorite, t.size_bytes
FROM done d LEFT JOIN titles t USING (item_id)"""
WATCH_COUNT_HISTOGRAM = EVENTS + "SELECT watch_count, count(*) AS decisions FROM dec GROUP BY 1"
USER_WATCH_PATTERNS = EVENTS + """
, p AS (SELECT d.user_id, d.item_id, e.client, e.play_method, d.position_ticks, isodow(d.received_at) AS weekday
        FROM done d JOIN (SELECT event_id, json_extract_string(j, '$.Session.Client') AS client,
                                 json_extract_string(j, '$.PlaybackInfo.PlayMethod') AS play_method FROM events) e
        USING (event_id))
SELECT CASE WHEN grouping(weekday) = 0 THEN 'weekday' WHEN grouping(client) = 0 THEN 'client'
            WHEN grouping(play_method) = 0 THEN 'method' ELSE 'user' END AS level,
       user_id, weekday, client, play_method, count(*) AS plays, count(DISTINCT item_id) AS titles,
       sum(position_ticks::DOUBLE) / 36e9 AS hours
FROM p GROUP BY GROUPING SETS ((user_id), (user_id, weekday), (user_id, client), (user_id, play_method))"""
WEEKLY_DOWNLOAD_SUMMARY = EVENTS + """
, w AS (SELECT CAST(date_trunc('week', t.received_at) AS DATE) AS week_start, count(*) AS downloads,
               coalesce(sum(coalesce(ti.size_bytes, 0)), 0)::BIGINT AS bytes
        FROM trig t LEFT JOIN titles ti USING (item_id) GROUP BY 1)
SELECT week_start, downloads, bytes, sum(bytes) OVER (ORDER BY week_start)::BIGINT AS cumulative_bytes FROM w"""
THRESHOLD_SWEEP = EVENTS + """
, grid AS (SELECT w AS watch_threshold, c AS classic_rating FROM (VALUES (1), (2), (3)) a(w), (VALUES (8.0), (8.5), (9.0)) b(c)),
k AS (SELECT g.watch_threshold, g.classic_rating, d.item_id, d.size_bytes FROM dec d, grid g
      WHERE coalesce(d.community_rating >= g.classic_rating, false) OR coalesce(d.rare, false)
         OR coalesce(d.is_family, false) OR (d.is_tracked AND d.watch_count >= g.watch_threshold)),
pt AS (SELECT watch_threshold, classic_rating, item_id, count(*) AS n, max(coalesce(size_bytes, 0)) AS b FROM k GROUP BY 1, 2, 3)
SELECT g.watch_threshold, g.classic_rating, coalesce(sum(pt.n), 0)::BIGINT AS plays_kept,
       count(pt.item_id) AS titles_kept, coalesce(sum(pt.b), 0)::BIGINT AS bytes_kept
FROM grid g LEFT JOIN pt USING (watch_threshold, classic_rating) GROUP BY 1, 2"""
PLAYBACK_QUARANTINE = """
WITH p AS (SELECT event_id, ingested_at, payload, TRY_CAST(payload AS JSON) AS j FROM playback_events)
SELECT event_id, ingested_at, payload,
  CASE WHEN payload IS NULL THEN 'null_payload'
       WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
       ELSE 'missing_field' END AS reason
FROM p WHERE payload IS NULL OR j IS NULL OR json_type(j) <> 'OBJECT'
   OR coalesce(json_type(j, '$.Event'), '') <> 'VARCHAR' OR coalesce(json_type(j, '$.UserId'), '') <> 'VARCHAR'
   OR coalesce(json_type(j, '$.ItemId'), '') <> 'VARCHAR'"""
PLAYBACK_SESSIONS = EVENTS + """
, s AS (SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                         OR received_at - lag(received_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
        FROM ev WHERE event IN ('PlaybackStart', 'PlaybackProgress', 'PlaybackStop')
        WINDOW w AS (PARTITION BY user_id, item_id ORDER BY received_at, event_id)),
r AS (SELECT *, sum(brk) OVER (PARTITION BY user_id, item_id ORDER BY received_at, event_id) AS sid FROM s)
SELECT user_id, item_id, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS events,
       max(position_ticks) AS max_position_ticks,
       bool_or(coalesce(event = 'PlaybackStop' AND run_time_ticks > 0
               AND position_ticks::HUGEINT * 100 > run_time_ticks::HUGEINT * 90, false)) AS completed
FROM r GROUP BY user_id, item_id, sid"""
MISSING_MEDIA = """
WITH f AS (SELECT DISTINCT regexp_extract(path, '^movies/([^/]*)/', 1) AS folder FROM storage_files
           WHERE upstream IN ('local', 'cloud_a', 'cloud_b') AND regexp_matches(path, '^movies/[^/]*/')),
l AS (SELECT movie_id, has_file, path, regexp_extract(path, '([^/]*)$', 1) AS folder FROM movie_library)
SELECT movie_id, CASE WHEN NOT coalesce(has_file, false) THEN 'no_file' ELSE 'not_in_inventory' END AS reason
FROM l WHERE NOT coalesce(has_file, false) OR path IS NULL OR folder NOT IN (SELECT folder FROM f)"""

ORACLE.update({
    "tag_tracked_users": TAG_TRACKED_USERS,
    "classify_client_network": CLASSIFY_CLIENT_NETWORK,
    "rare_title_flags": RARE_TITLE_FLAGS,
    "enrich_plays": ENRICH_PLAYS,
    "watch_count_histogram": WATCH_COUNT_HISTOGRAM,
    "user_watch_patterns": USER_WATCH_PATTERNS,
    "weekly_download_summary": WEEKLY_DOWNLOAD_SUMMARY,
    "threshold_sweep": THRESHOLD_SWEEP,
    "playback_quarantine": PLAYBACK_QUARANTINE,
    "playback_sessions": PLAYBACK_SESSIONS,
    "missing_media": MISSING_MEDIA,
})

COMPARE_POLICIES = EVENTS + """
, g AS (SELECT d.item_id, d.is_tracked, d.watch_count, d.community_rating AS r, coalesce(d.rare, false) AS rare,
               coalesce(d.is_family, false) AS fam, coalesce(list_contains(t.genres, 'Documentary'), false) AS doc, d.size_bytes
        FROM dec d LEFT JOIN titles t USING (item_id)),
p(policy, watch, use_rare, no_doc, rating) AS (VALUES ('current', 2, true, false, 8.5), ('watch_3', 3, true, false, 8.5),
  ('no_rare', 2, false, false, 8.5), ('no_documentary', 2, true, true, 8.5), ('rating_9', 2, true, false, 9.0),
  ('all', 3, false, true, 9.0)),
k AS (SELECT p.policy, g.item_id, count(*) AS n, max(coalesce(g.size_bytes, 0)) AS b FROM g, p
      WHERE NOT (p.no_doc AND g.doc) AND (coalesce(g.r >= p.rating, false) OR (p.use_rare AND g.rare) OR g.fam
            OR (g.is_tracked AND g.watch_count >= p.watch)) GROUP BY 1, 2),
s AS (SELECT p.policy, coalesce(sum(n), 0)::BIGINT AS plays_kept, count(k.item_id) AS titles_kept,
             coalesce(sum(b), 0)::BIGINT AS bytes_kept FROM p LEFT JOIN k USING (policy) GROUP BY 1)
SELECT *, (SELECT bytes_kept FROM s WHERE policy = 'current') - bytes_kept AS bytes_saved FROM s"""
REBUILD_WATCH_HISTORY = EVENTS + """
, e AS (SELECT * FROM ev WHERE event IN ('PlaybackStart', 'PlaybackProgress', 'PlaybackStop')),
spot AS (SELECT user_id, item_id, position_ticks AS p, run_time_ticks AS r,
              row_number() OVER (PARTITION BY user_id, item_id ORDER BY received_at DESC, event_id DESC) AS n
       FROM e WHERE event <> 'PlaybackStart' AND position_ticks IS NOT NULL),
plays AS (SELECT user_id, item_id, count(*) AS c FROM done GROUP BY 1, 2),
pairs AS (SELECT user_id, item_id, max(received_at) AS last_played_at FROM e GROUP BY 1, 2)
SELECT user_id, item_id, coalesce(c, 0) AS play_count, last_played_at,
       CASE WHEN spot.r > 0 AND spot.p::HUGEINT * 100 > spot.r::HUGEINT * 90 THEN 0 ELSE coalesce(spot.p, 0) END AS resume_ticks
FROM pairs LEFT JOIN plays USING (user_id, item_id) LEFT JOIN (SELECT * FROM spot WHERE n = 1) spot USING (user_id, item_id)"""
FILM_OVERVIEW = EVENTS + """
, l AS (SELECT movie_id, string_split(path, '/')[-1] AS folder, year,
               lower(regexp_replace(trim(title), '\\s+', ' ', 'g')) AS k FROM movie_library),
f AS (SELECT l.movie_id, count(DISTINCT s.path) FILTER (upstream = 'local') AS local_files,
             count(DISTINCT s.path) FILTER (upstream IN ('cloud_a', 'cloud_b')) AS cloud_files,
             count(DISTINCT s.path) FILTER (upstream = 'backup') AS backup_files
      FROM l JOIN storage_files s ON s.link_target IS NULL AND split_part(s.path, '/', 1) = 'movies'
        AND split_part(s.path, '/', 2) = l.folder AND starts_with(s.path, 'movies/' || l.folder || '/') GROUP BY 1),
c AS (SELECT l.movie_id, arg_max(succeeded, (timestamp, conversion_id)) AS converted FROM l JOIN conversion_events e
        ON split_part(e.file_path, '/', 5) = l.folder AND starts_with(e.file_path, '/data/media/movies/' || l.folder || '/') GROUP BY 1),
p AS (SELECT l.movie_id, max(d.received_at) AS last_play FROM l JOIN titles t ON t.production_year = l.year
        AND lower(regexp_replace(trim(t.name), '\\s+', ' ', 'g')) = l.k JOIN done d USING (item_id) GROUP BY 1)
SELECT movie_id, coalesce(local_files, 0) AS local_files, coalesce(cloud_files, 0) AS cloud_files,
       coalesce(backup_files, 0) AS backup_files, converted, last_play
FROM l LEFT JOIN f USING (movie_id) LEFT JOIN c USING (movie_id) LEFT JOIN p USING (movie_id)"""
ORACLE.update({
    "compare_policies": COMPARE_POLICIES,
    "rebuild_watch_history": REBUILD_WATCH_HISTORY,
    "film_overview": FILM_OVERVIEW,
})
