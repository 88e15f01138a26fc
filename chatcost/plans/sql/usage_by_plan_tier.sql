SELECT CAST(date_trunc('month', f.created_at) AS DATE) AS month_start_date, u.newest_plan_type AS plan_type,
       count(*) AS messages, count(DISTINCT f.user_sk) AS active_users, CAST(sum(f.total_tokens) AS BIGINT) AS total_tokens,
       CAST(sum(f.total_cost) AS DECIMAL(30,8)) AS total_cost
FROM fct f LEFT JOIN dim_users u ON f.user_sk = u.user_sk GROUP BY 1, 2
