SELECT task_id, count(*)::BIGINT AS tries, avg(epoch_us(ended_at - started_at) / 1e6) AS avg_seconds,
  min(epoch_us(ended_at - started_at) / 1e6) AS min_seconds, max(epoch_us(ended_at - started_at) / 1e6) AS max_seconds,
  count(*) FILTER (WHERE ended_at - started_at >= INTERVAL 45 MINUTE)::BIGINT AS over_timeout
FROM task_runs WHERE started_at IS NOT NULL AND ended_at IS NOT NULL GROUP BY task_id
