SELECT CAST(year(created_at) AS INTEGER) AS year_number, CAST(quarter(created_at) AS INTEGER) AS quarter_of_year,
       model_id, count(*) AS messages, count(DISTINCT conversation_sk) AS conversations,
       CAST(sum(total_tokens) AS BIGINT) AS total_tokens, CAST(sum(total_cost) AS DECIMAL(30,8)) AS total_cost
FROM fct GROUP BY 1, 2, 3
