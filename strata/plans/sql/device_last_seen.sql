SELECT m.device_id, m.device_name, m.status, max(c.event_timestamp) AS last_reading, max(c.logical_date) AS last_load,
  count(c.device_id)::BIGINT AS readings
FROM device_master m LEFT JOIN core_telemetry c ON c.device_id = m.device_id GROUP BY m.device_id, m.device_name, m.status
