WITH d AS (SELECT *, count(*) AS n FROM telemetry_raw GROUP BY ALL)
SELECT logical_date, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, (sum(n) - count(*))::BIGINT AS duplicate_rows
FROM d GROUP BY logical_date
