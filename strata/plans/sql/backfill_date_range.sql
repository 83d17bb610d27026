WITH s AS (
  SELECT * FROM telemetry_raw WHERE logical_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
), f AS (
  SELECT s.*,
    (coalesce(device_id, '') = '' OR coalesce(event_timestamp, '') = '' OR coalesce(event_date, '') = '') AS crit,
    (coalesce(device_id, '') <> '' AND NOT EXISTS (SELECT 1 FROM device_master m WHERE m.device_id = s.device_id)) AS orph
  FROM s
), bad AS (
  SELECT DISTINCT logical_date, device_id, event_timestamp, event_type FROM f WHERE crit OR orph
), c AS (
  SELECT f.*, (crit OR orph) AS rej,
    (NOT (crit OR orph) AND EXISTS (
      SELECT 1 FROM bad b WHERE b.logical_date = f.logical_date
        AND b.device_id IS NOT DISTINCT FROM f.device_id
        AND b.event_timestamp IS NOT DISTINCT FROM f.event_timestamp
        AND b.event_type IS NOT DISTINCT FROM f.event_type)) AS supp
  FROM f
), t AS (
  SELECT c.*,
    CASE WHEN regexp_full_match(trim(event_timestamp), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?')
      THEN try_cast(replace(substr(trim(event_timestamp), 1, 19), 'T', ' ')
        || coalesce('.' || nullif(substr(regexp_extract(trim(event_timestamp), '^.{19}\.(\d+)', 1), 1, 6), ''), '') AS TIMESTAMP)
    END AS ts_t,
    CASE WHEN regexp_full_match(trim(event_date), '\d{4}-\d{2}-\d{2}') THEN try_cast(trim(event_date) AS DATE) END AS date_t,
    CASE WHEN regexp_full_match(trim(metric_value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      THEN try_cast(trim(metric_value) AS DECIMAL(38,9)) END AS metric_t
  FROM c
), t2 AS (
  SELECT t.*,
    (metric_value IS NOT NULL AND trim(metric_value) <> '' AND metric_t IS NULL) AS metric_bad,
    (event_timestamp IS NOT NULL AND ts_t IS NULL) AS ts_bad,
    (event_date IS NOT NULL AND date_t IS NULL) AS date_bad
  FROM t
), l AS (
  SELECT t2.*, (ts_t IS NULL OR date_t IS NULL OR metric_bad OR event_type IS NULL) AS inval
  FROM t2 WHERE NOT rej AND NOT supp
), w AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (
      PARTITION BY device_id, ts_t, event_type
      ORDER BY logical_date DESC, ingestion_ts DESC, source_row DESC, source_file DESC,
               event_timestamp DESC, event_date DESC, metric_value DESC) AS rn
    FROM l WHERE NOT inval AND logical_date IN (
      SELECT logical_date FROM f GROUP BY logical_date HAVING NOT (count(*) FILTER (WHERE crit)::DOUBLE / count(*) > 0.05))) WHERE rn = 1
)
, after AS (
  SELECT device_id, event_timestamp, event_date, event_type, metric_value, logical_date, updated_at FROM core_telemetry k
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.device_id = k.device_id AND w.ts_t = k.event_timestamp AND w.event_type = k.event_type)
  UNION ALL
  SELECT device_id, ts_t, date_t, event_type, metric_t, logical_date, NULL::TIMESTAMP FROM w
)
SELECT * FROM after
