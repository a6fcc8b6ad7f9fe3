"""DuckDB statements stating what the storage jobs return (used by the tests)."""

UNION_LISTINGS = """
WITH l AS (SELECT *, CASE upstream WHEN 'cloud_a' THEN 1 ELSE 2 END AS prio FROM storage_files
           WHERE upstream IN ('cloud_a', 'cloud_b'))
SELECT path, b.upstream, b.file_id, b.size_bytes, b.mtime, shadowed FROM (
  SELECT path, arg_min({'upstream': upstream, 'file_id': file_id, 'size_bytes': size_bytes, 'mtime': mtime},
                       (prio, file_id)) AS b, count(*) - 1 AS shadowed FROM l GROUP BY path)"""
SELECT_BACKUP = """
SELECT file_id, path, size_bytes FROM storage_files
WHERE upstream = 'local' AND (starts_with(path, 'srv/') OR starts_with(path, 'backups/'))
  AND NOT (path LIKE '%.log' OR path LIKE '%/cache/%' OR path LIKE '.%')"""
SCAN_SECRETS = """
WITH f AS (SELECT file_id, path, content FROM storage_files WHERE content IS NOT NULL AND NOT ends_with(path, '.example')),
h AS (SELECT file_id, path,
        (length(content) - length(replace(content, 'api_key', ''))) // 7
        + (length(content) - length(replace(content, 'API_KEY', ''))) // 7
        + (length(content) - length(replace(content, 'password', ''))) // 8
        + (length(content) - length(replace(content, 'secret', ''))) // 6 AS hits,
        list_filter(['api_key', 'API_KEY', 'password', 'secret'], lambda p: contains(content, p)) AS patterns FROM f)
SELECT file_id, path, hits, patterns FROM h WHERE len(patterns) > 0"""
DANGLING_LINKS = """
SELECT file_id, path, link_target FROM storage_files l WHERE link_target IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM storage_files c WHERE c.upstream IN ('cloud_a', 'cloud_b') AND '/mnt/cloud/' || c.path = l.link_target)"""
STORAGE_USAGE = """
WITH x AS (SELECT upstream, size_bytes, string_split(path, '/') AS parts FROM storage_files),
d AS (SELECT upstream, size_bytes, unnest(range(1, least(2, len(parts) - 1) + 1)) AS depth, parts FROM x)
SELECT upstream, array_to_string(parts[1:depth], '/') AS directory, depth, count(*) AS files, sum(size_bytes) AS bytes
FROM d GROUP BY ALL"""
KEEP_LAST_BACKUPS = """
WITH a AS (SELECT file_id, regexp_extract(path, '^backups/([^/]+)/[^/]+\\.tar\\.gz$', 1) AS backup_set, path, mtime
           FROM storage_files WHERE upstream = 'local' AND regexp_matches(path, '^backups/([^/]+)/[^/]+\\.tar\\.gz$'))
SELECT *, row_number() OVER (PARTITION BY backup_set ORDER BY mtime DESC, path, file_id) AS rank,
       row_number() OVER (PARTITION BY backup_set ORDER BY mtime DESC, path, file_id) <= 7 AS keep FROM a"""
CACHE_RETENTION = """
WITH c AS (SELECT file_id, path, size_bytes, coalesce(atime, mtime) AS last_used FROM storage_files WHERE upstream = 'cache'),
live AS (SELECT *, sum(size_bytes) OVER (ORDER BY last_used DESC, path, file_id ROWS UNBOUNDED PRECEDING) AS run FROM c
         WHERE last_used >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 72 HOUR)
SELECT file_id, path, last_used, 'expired' AS action FROM c WHERE last_used < TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 72 HOUR
UNION ALL
SELECT file_id, path, last_used, CASE WHEN run > 500e9 THEN 'over_budget' ELSE 'kept' END FROM live"""
SYNC_DIFF = """
WITH s AS (SELECT path, x.sz, x.mt FROM (SELECT path, arg_min({'sz': size_bytes, 'mt': mtime}, file_id) AS x
           FROM storage_files WHERE upstream = 'local' AND link_target IS NULL GROUP BY path)),
b AS (SELECT path, x.sz, x.mt FROM (SELECT path, arg_min({'sz': size_bytes, 'mt': mtime}, file_id) AS x
      FROM storage_files WHERE upstream = 'backup' GROUP BY path))
SELECT coalesce(s.path, b.path) AS path,
       CASE WHEN b.path IS NULL THEN 'new' WHEN s.path IS NULL THEN 'only_in_backup'
            WHEN s.sz IS DISTINCT FROM b.sz OR s.mt IS DISTINCT FROM b.mt THEN 'changed' ELSE 'unchanged' END AS status,
       s.sz AS source_size, b.sz AS backup_size
FROM s FULL OUTER JOIN b ON s.path = b.path"""

PLAN_DISK_RESTORE = """
WITH lost AS (SELECT * FROM storage_files WHERE upstream = 'local' AND link_target IS NULL QUALIFY row_number() OVER (PARTITION BY path ORDER BY file_id) = 1),
c AS (SELECT l.path, l.size_bytes, f.upstream, f.file_id, f.mtime, f.size_bytes = l.size_bytes AND (f.upstream <> 'backup' OR f.mtime = l.mtime) AS exact
      FROM lost l LEFT JOIN storage_files f ON f.path = l.path AND f.upstream IN ('backup', 'cloud_a', 'cloud_b') AND f.link_target IS NULL)
SELECT path, size_bytes, upstream AS source, file_id AS source_file_id, exact FROM c
QUALIFY row_number() OVER (PARTITION BY path ORDER BY exact DESC, upstream, mtime DESC, file_id) = 1"""

ORACLE = {
}

NIGHTLY_BACKUP_PLAN = ("WITH sel AS (" + SELECT_BACKUP + "), diff AS (" + SYNC_DIFF + "), arch AS ("
                       + KEEP_LAST_BACKUPS + """)
SELECT 'copy' AS action, s.file_id, s.path FROM sel s JOIN diff d USING (path) WHERE d.status IN ('new', 'changed')
UNION ALL
SELECT 'prune', file_id, path FROM arch WHERE NOT keep""")
