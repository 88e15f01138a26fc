SELECT month_start_date, u.newest_plan_type AS plan_type, count(*) AS active_users
FROM (SELECT DISTINCT user_sk, CAST(date_trunc('month', created_at) AS DATE) AS month_start_date FROM fct
      WHERE user_sk IS NOT NULL AND user_sk <> md5('unknown_user')) a
LEFT JOIN dim_users u USING (user_sk) GROUP BY 1, 2
