SELECT m.status, count(DISTINCT t.device_id)::BIGINT AS devices, count(*)::BIGINT AS rows
FROM telemetry_raw t JOIN device_master m ON m.device_id = t.device_id GROUP BY m.status
