WITH d AS (
  SELECT logical_date, count(*) AS n,
    count(*) FILTER (WHERE coalesce(device_id, '') = '' OR coalesce(event_timestamp, '') = '' OR coalesce(event_date, '') = '') AS b
  FROM telemetry_raw GROUP BY logical_date
), th AS (SELECT unnest([0.01, 0.02, 0.05, 0.10]::DOUBLE[]) AS threshold)
SELECT threshold,
  count(d.logical_date)::BIGINT AS failed_days,
  coalesce(sum(d.n), 0)::BIGINT AS blocked_rows,
  coalesce(list_sort(list(d.logical_date) FILTER (WHERE d.logical_date IS NOT NULL)), []::DATE[]) AS failed_dates
FROM th LEFT JOIN d ON d.b::DOUBLE / d.n > th.threshold
GROUP BY threshold
