SELECT logical_date, concat_ws(chr(9),
  coalesce(replace(replace(replace(replace(device_id, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N'),
  coalesce(strftime(event_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '\N'),
  coalesce(event_date::VARCHAR, '\N'),
  coalesce(replace(replace(replace(replace(event_type, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N'),
  coalesce(metric_value::DECIMAL(38, 9)::VARCHAR, '\N'),
  coalesce(logical_date::VARCHAR, '\N'),
  coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '\N')) AS line
FROM core_telemetry
