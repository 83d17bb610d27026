SELECT regexp_extract(source_file, 'landing/([^/]*)/telemetry_', 1) AS collector, logical_date,
  count(*)::BIGINT AS rows, count(DISTINCT source_row)::BIGINT AS lines,
  count(DISTINCT CASE WHEN coalesce(device_id, '') <> '' THEN device_id END)::BIGINT AS devices
FROM telemetry_raw GROUP BY ALL
