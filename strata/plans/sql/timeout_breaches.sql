SELECT a.try_id, a.run_id, a.task_id, a.logical_date, a.try_number, a.state,
  CAST(floor(epoch_us(a.ended_at - a.started_at) / 1e6) AS BIGINT) AS seconds, b.state AS next_state
FROM task_runs a LEFT JOIN task_runs b ON b.run_id = a.run_id AND b.task_id = a.task_id AND b.try_number = a.try_number + 1
WHERE a.started_at IS NOT NULL AND a.ended_at IS NOT NULL AND a.ended_at - a.started_at >= INTERVAL 45 MINUTE
