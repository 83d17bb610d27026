SELECT logical_date, (logical_date - try_cast(trim(event_date) AS DATE))::INTEGER AS lag_days, count(*)::BIGINT AS rows
FROM telemetry_raw
WHERE regexp_full_match(trim(event_date), '\d{4}-\d{2}-\d{2}') AND try_cast(trim(event_date) AS DATE) IS NOT NULL
GROUP BY ALL
