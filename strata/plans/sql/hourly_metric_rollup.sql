SELECT device_id, event_type, date_trunc('hour', event_timestamp) AS hour, count(*)::BIGINT AS readings,
  count(metric_value)::BIGINT AS metric_count, sum(metric_value)::DOUBLE / count(metric_value) AS metric_avg
FROM core_telemetry GROUP BY ALL
