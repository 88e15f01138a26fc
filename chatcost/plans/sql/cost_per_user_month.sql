SELECT user_sk, CAST(date_trunc('month', created_at) AS DATE) AS month_start_date, count(*) AS messages,
       count(DISTINCT conversation_sk) AS conversations, CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
       CAST(sum(total_cost) AS DECIMAL(30,8)) AS total_cost
FROM fct WHERE user_sk IS NOT NULL GROUP BY 1, 2
