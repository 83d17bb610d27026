WITH changes AS (
  SELECT device_id, changed_at, max_by(struct_pack(n := device_name, s := status), change_seq) AS v
  FROM device_feed WHERE coalesce(device_id, '') <> '' GROUP BY device_id, changed_at
), steps AS (
  SELECT device_id, NULL::TIMESTAMP AS valid_from, device_name, status FROM device_master
  UNION ALL SELECT device_id, changed_at, v.n, v.s FROM changes
), numbered AS (
  SELECT *, row_number() OVER w AS k, lag(device_name) OVER w AS n0, lag(status) OVER w AS s0
  FROM steps WINDOW w AS (PARTITION BY device_id ORDER BY valid_from NULLS FIRST)
), kept AS (
  SELECT * FROM numbered WHERE k = 1 OR device_name IS DISTINCT FROM n0 OR status IS DISTINCT FROM s0
), periods AS (
  SELECT *, row_number() OVER w AS version, lead(valid_from) OVER w AS valid_to
  FROM kept WINDOW w AS (PARTITION BY device_id ORDER BY valid_from NULLS FIRST)
)
SELECT c.device_id, c.event_timestamp, c.event_type, c.event_date, c.metric_value, p.version AS device_version,
  p.device_name, p.status AS status_at_reading, coalesce(p.status = 'ACTIVE', false) AS was_active
FROM core_telemetry c LEFT JOIN periods p ON p.device_id = c.device_id
  AND (p.valid_from IS NULL OR p.valid_from <= c.event_timestamp) AND (p.valid_to IS NULL OR p.valid_to > c.event_timestamp)
