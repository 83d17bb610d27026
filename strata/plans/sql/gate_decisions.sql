SELECT logical_date,
  100.0 * count(*) FILTER (WHERE coalesce(device_id, '') = '' OR coalesce(event_timestamp, '') = '' OR coalesce(event_date, '') = '') / count(*) AS null_pct,
  5.0::DOUBLE AS threshold_pct,
  NOT (100.0 * count(*) FILTER (WHERE coalesce(device_id, '') = '' OR coalesce(event_timestamp, '') = '' OR coalesce(event_date, '') = '') / count(*) > 5.0::DOUBLE) AS passed
FROM telemetry_raw GROUP BY logical_date
