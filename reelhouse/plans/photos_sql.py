"""DuckDB statements stating what the photo jobs return (used by the tests)."""

SIDECARS = """
WITH s AS (SELECT DISTINCT sidecar_path, body FROM photo_sidecars),
p AS (SELECT sidecar_path, TRY_CAST(body AS JSON) AS j FROM s),
ok AS (SELECT sidecar_path, TRY_CAST(json_extract_string(j, '$.photoTakenTime.timestamp') AS BIGINT) AS ts,
              TRY_CAST(json_extract(j, '$.geoData.latitude') AS DOUBLE) AS glat,
              TRY_CAST(json_extract(j, '$.geoData.longitude') AS DOUBLE) AS glon
       FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
best AS (SELECT sidecar_path, arg_min({'ts': ts, 'glat': glat, 'glon': glon}, (ts IS NULL, coalesce(ts, 0))) AS b
         FROM ok GROUP BY 1),
att AS (
  SELECT a.asset_id, a.path, coalesce(a.taken_at, make_timestamptz(b.b.ts * 1000000)) AS taken_at,
         coalesce(a.lat, CASE WHEN NOT coalesce(b.b.glat = 0.0 AND b.b.glon = 0.0, false) THEN b.b.glat END) AS lat,
         coalesce(a.lon, CASE WHEN NOT coalesce(b.b.glat = 0.0 AND b.b.glon = 0.0, false) THEN b.b.glon END) AS lon,
         CASE WHEN a.taken_at IS NOT NULL THEN 'asset' WHEN b.b.ts IS NOT NULL THEN 'sidecar' END AS source_time
  FROM photo_assets a LEFT JOIN best b ON b.sidecar_path = a.path || '.json')
"""
ATTACH_SIDECARS = SIDECARS + "SELECT asset_id, taken_at, lat, lon, source_time FROM att"
IMPORT_PHOTO_CATALOG = SIDECARS + """
, w AS (SELECT checksum, arg_min(asset_id, (account, path, asset_id)) AS asset_id FROM photo_assets GROUP BY 1)
SELECT w.asset_id, w.checksum, a.account, t.taken_at, t.lat, t.lon
FROM w JOIN photo_assets a USING (asset_id) JOIN att t USING (asset_id)"""
SEARCH_ASSETS = """
SELECT * FROM (SELECT asset_id, taken_at, list_filter(['dog', 'beach'], lambda x: list_contains(labels, x)) AS matched
               FROM photo_assets
               WHERE taken_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND taken_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
                 AND lat BETWEEN 30 AND 60 AND lon BETWEEN -20 AND 40) WHERE len(matched) > 0"""
ASSET_TIMELINE = """
SELECT 'time' AS level, CAST(date_trunc('month', taken_at) AS DATE) AS month, NULL::DOUBLE AS cell_lat,
       NULL::DOUBLE AS cell_lon, count(*) AS assets FROM photo_assets WHERE taken_at IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'map', NULL, floor(lat)::DOUBLE, floor(lon)::DOUBLE, count(*) FROM photo_assets
WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 3, 4"""
BUILD_ALBUMS = """
WITH m AS (SELECT 'folder' AS kind, account, folder AS name, asset_id, taken_at FROM photo_assets
           UNION ALL
           SELECT 'label', NULL, l, asset_id, taken_at FROM (SELECT asset_id, taken_at, unnest(list_distinct(labels)) AS l
                                                            FROM photo_assets))
SELECT kind, account, name, count(*) AS assets, arg_min(asset_id, (taken_at IS NULL, taken_at, asset_id)) AS cover,
       min(taken_at) AS first_taken, max(taken_at) AS last_taken FROM m GROUP BY 1, 2, 3"""
NEAR_DUPLICATE_ASSETS = """
WITH v AS (SELECT asset_id, CAST(embedding AS DOUBLE[]) AS e FROM photo_assets
           WHERE embedding IS NOT NULL AND len(embedding) > 0
             AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
             AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0),
p AS (SELECT a.asset_id AS asset_a, b.asset_id AS asset_b,
             list_dot_product(a.e, b.e) / sqrt(list_dot_product(a.e, a.e) * list_dot_product(b.e, b.e)) AS cosine
      FROM v a JOIN v b ON a.asset_id < b.asset_id AND len(a.e) = len(b.e))
SELECT asset_a, asset_b, cosine FROM p WHERE cosine >= 0.95"""

ORACLE = {
}
