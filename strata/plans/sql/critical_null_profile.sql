SELECT logical_date,
  coalesce(device_id, '') = '' AS device_blank,
  coalesce(event_timestamp, '') = '' AS timestamp_blank,
  coalesce(event_date, '') = '' AS date_blank,
  count(*)::BIGINT AS rows
FROM telemetry_raw
WHERE coalesce(device_id, '') = '' OR coalesce(event_timestamp, '') = '' OR coalesce(event_date, '') = ''
GROUP BY ALL
