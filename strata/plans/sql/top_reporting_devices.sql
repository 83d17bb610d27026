SELECT logical_date, rank::INTEGER AS rank, device_id, rows FROM (
  SELECT logical_date, device_id, count(*)::BIGINT AS rows,
    row_number() OVER (PARTITION BY logical_date ORDER BY count(*) DESC, device_id ASC) AS rank
  FROM telemetry_raw WHERE coalesce(device_id, '') <> '' GROUP BY logical_date, device_id
) WHERE rank <= 5
