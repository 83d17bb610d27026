WITH n AS (
  SELECT 'staging' AS layer, max(ingestion_ts) AS newest FROM telemetry_raw
  UNION ALL SELECT 'core', max(updated_at) FROM core_telemetry
)
SELECT layer, newest,
  CAST(trunc(epoch_us(TIMESTAMP '2026-07-01 06:00:00' - newest) / 60000000.0) AS BIGINT) AS lag_minutes,
  (newest IS NULL OR TIMESTAMP '2026-07-01 06:00:00' - newest > INTERVAL 26 HOUR) AS stale
FROM n
