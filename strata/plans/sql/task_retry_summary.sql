SELECT run_id, task_id, min(logical_date) AS logical_date, min(run_type) AS run_type, count(*)::BIGINT AS tries,
  arg_max(state, try_number) AS final_state, min(queued_at) AS first_queued, max(ended_at) AS last_ended
FROM (SELECT *, coalesce(state, NULL) AS s FROM task_runs) GROUP BY run_id, task_id
