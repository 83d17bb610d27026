WITH f AS (SELECT DISTINCT * FROM device_feed WHERE coalesce(device_id, '') <> ''),
latest AS (SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY device_id ORDER BY changed_at DESC, change_seq DESC) AS rn FROM f) WHERE rn = 1)
SELECT device_id, device_name, status, updated_at FROM device_master WHERE device_id NOT IN (SELECT device_id FROM latest)
UNION ALL SELECT device_id, device_name, status, NULL::TIMESTAMP FROM latest
