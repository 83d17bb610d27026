SELECT device_id, event_date, count(*)::BIGINT AS readings, count(DISTINCT event_type)::BIGINT AS event_types,
  min(event_timestamp) AS first_reading, max(event_timestamp) AS last_reading,
  count(*) FILTER (WHERE metric_value IS NULL)::BIGINT AS null_metrics
FROM core_telemetry GROUP BY ALL
