WITH per AS (
  SELECT source_file, source_row, min(logical_date) AS logical_date, count(*) AS copies FROM telemetry_raw GROUP BY ALL
)
SELECT source_file, min(logical_date) AS logical_date, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS lines,
  max(copies)::BIGINT AS max_copies, (sum(copies) - count(*))::BIGINT AS extra_rows
FROM per GROUP BY source_file HAVING max(copies) > 1
