SELECT logical_date, 'firmware' AS column_name, count(*)::BIGINT AS rows, count(firmware)::BIGINT AS present,
  count(*) FILTER (WHERE firmware <> '')::BIGINT AS filled FROM telemetry_raw GROUP BY logical_date
UNION ALL
SELECT logical_date, 'rssi', count(*)::BIGINT, count(rssi)::BIGINT, count(*) FILTER (WHERE rssi <> '')::BIGINT
FROM telemetry_raw GROUP BY logical_date
