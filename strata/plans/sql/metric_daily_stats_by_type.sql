SELECT event_date, event_type, count(*)::BIGINT AS readings, count(DISTINCT device_id)::BIGINT AS devices,
  count(metric_value)::BIGINT AS metric_count, (sum(metric_value)::DOUBLE / count(metric_value)) AS metric_avg,
  min(metric_value)::DOUBLE AS metric_min, max(metric_value)::DOUBLE AS metric_max, stddev_samp(metric_value::DOUBLE) AS metric_stddev
FROM core_telemetry GROUP BY ALL
