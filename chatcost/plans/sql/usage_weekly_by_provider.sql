SELECT CAST(date_trunc('week', f.created_at) AS DATE) AS week_start_date,
       CASE WHEN f.model_sk = md5('unknown_model') THEN 'unknown_provider' ELSE d.provider END AS provider,
       count(*) AS messages, count(*) FILTER (WHERE f.is_error) AS error_messages,
       CAST(sum(f.total_tokens) AS BIGINT) AS total_tokens, CAST(sum(f.total_cost) AS DECIMAL(30,8)) AS total_cost
FROM fct f LEFT JOIN dim_models d ON f.model_sk = d.model_sk GROUP BY 1, 2
