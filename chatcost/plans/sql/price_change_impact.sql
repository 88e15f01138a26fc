SELECT f.model_id, count(*) AS messages, CAST(sum(f.total_cost) AS DECIMAL(30,8)) AS actual_cost,
       CAST(CASE WHEN max(c.model_id) IS NULL THEN NULL ELSE sum(CAST(f.prompt_tokens * c.prompt_price_per_1k * 0.001 AS DECIMAL(20,8))
            + CAST(f.completion_tokens * c.completion_price_per_1k * 0.001 AS DECIMAL(20,8))) END AS DECIMAL(38,8)) AS current_price_cost,
       CAST(current_price_cost - actual_cost AS DECIMAL(38,8)) AS difference
FROM fct f LEFT JOIN (SELECT * FROM dim_models WHERE is_current) c ON f.model_id = c.model_id
WHERE f.model_id <> 'unknown_model' GROUP BY f.model_id
