SELECT m.device_id, m.device_name,
  (SELECT max(event_timestamp) FROM core_telemetry c WHERE c.device_id = m.device_id AND c.event_timestamp < TIMESTAMP '2026-06-01 00:00:00') AS last_reading
FROM device_master m
WHERE m.status = 'ACTIVE' AND NOT EXISTS (
  SELECT 1 FROM core_telemetry c WHERE c.device_id = m.device_id
    AND c.event_timestamp >= TIMESTAMP '2026-05-25 00:00:00' AND c.event_timestamp < TIMESTAMP '2026-06-01 00:00:00')
