WITH d AS (SELECT DISTINCT change_seq, device_id, device_name, status, changed_at FROM device_feed WHERE coalesce(device_id, '') <> '')
SELECT device_id, changed_at, count(DISTINCT (device_name, status))::BIGINT AS variants, max(change_seq) AS winning_seq
FROM d GROUP BY device_id, changed_at HAVING count(DISTINCT (device_name, status)) >= 2
