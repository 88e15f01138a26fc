SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start_date, CASE WHEN start_ts IS NULL THEN 'no_plan' ELSE plan END AS plan_id,
       count(*) AS messages, count(DISTINCT user_sk) AS users, CAST(sum(total_cost) AS DECIMAL(30,8)) AS total_cost
FROM (SELECT f.message_id, f.user_sk, f.created_at, f.total_cost, coalesce(p.plan_id, 'unknown_plan') AS plan,
             p.start_ts, p.plan_id AS raw_plan, p.id AS pid,
             row_number() OVER (PARTITION BY f.message_id ORDER BY p.start_ts DESC NULLS LAST, p.plan_id DESC NULLS FIRST, p.id DESC NULLS LAST) AS rn
      FROM fct f LEFT JOIN valid_subscriptions p
        ON md5(p.user_id) = f.user_sk AND p.start_ts <= f.created_at AND (p.end_time IS NULL OR f.created_at < p.end_time))
WHERE rn = 1 GROUP BY 1, 2
