SELECT CAST(date_trunc('month', start_ts) AS DATE) AS month_start_date, from_plan, plan AS to_plan,
       count(*) AS transitions, count(DISTINCT user_id) AS users
FROM (SELECT user_id, start_ts, plan, lag(plan) OVER (PARTITION BY user_id ORDER BY start_ts, plan_id ASC NULLS LAST, id) AS from_plan
      FROM (SELECT DISTINCT id, user_id, plan_id, start_time, end_time, _extracted_at, start_ts,
                   coalesce(plan_id, 'unknown_plan') AS plan FROM valid_subscriptions))
WHERE from_plan IS NOT NULL AND from_plan <> plan GROUP BY 1, 2, 3
