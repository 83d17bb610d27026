WITH d AS (SELECT change_seq, device_id, device_name, status, changed_at, count(*) AS n FROM device_feed GROUP BY ALL),
i AS (SELECT *, CASE WHEN device_id IS NULL THEN 'null_id' WHEN device_id = '' THEN 'empty_id'
  WHEN device_id <> trim(device_id) THEN 'padded_id' WHEN regexp_matches(device_id, '[a-z]') THEN 'lowercase_id' END AS issue FROM d),
r AS (SELECT issue, n AS rows FROM i WHERE issue IS NOT NULL
      UNION ALL SELECT 'ok', 1 FROM i WHERE issue IS NULL
      UNION ALL SELECT 'repeated_row', n - 1 FROM i WHERE issue IS NULL)
SELECT issue, sum(rows)::BIGINT AS rows FROM r GROUP BY issue HAVING sum(rows) > 0
