SELECT c.event_date, c.device_id, c.event_type, any_value(m.device_name) AS device_name, count(*)::BIGINT AS readings,
  count(c.metric_value)::BIGINT AS metric_count, sum(c.metric_value)::DECIMAL(38,9) AS metric_sum,
  min(c.metric_value) AS metric_min, max(c.metric_value) AS metric_max, sum(c.metric_value)::DOUBLE / count(c.metric_value) AS metric_avg
FROM core_telemetry c LEFT JOIN device_master m ON m.device_id = c.device_id
GROUP BY c.event_date, c.device_id, c.event_type
