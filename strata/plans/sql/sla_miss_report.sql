WITH days AS (SELECT unnest(generate_series(DATE '2026-06-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS logical_date),
done AS (SELECT logical_date, min(ended_at) AS finished_at FROM task_runs
         WHERE task_id = 'upsert_core' AND state = 'success' AND ended_at IS NOT NULL GROUP BY logical_date),
x AS (SELECT d.logical_date, (d.logical_date + INTERVAL 1 DAY + INTERVAL 6 HOUR)::TIMESTAMP AS deadline, done.finished_at
      FROM days d LEFT JOIN done USING (logical_date))
SELECT logical_date, deadline, finished_at,
  CAST(floor(epoch_us(finished_at - deadline) / 60000000.0) AS BIGINT) AS minutes_late,
  CASE WHEN finished_at IS NULL THEN 'MISSED' ELSE 'LATE' END AS status
FROM x WHERE finished_at IS NULL OR finished_at > deadline
