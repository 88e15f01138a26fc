SELECT f.model_id, d.model_id AS alternative_model_id, count(*) AS messages, CAST(sum(f.total_cost) AS DECIMAL(30,8)) AS actual_cost,
       CAST(sum((f.prompt_tokens * d.prompt_price_per_1k + f.completion_tokens * d.completion_price_per_1k) * 0.001) AS DECIMAL(38,8)) AS alternative_cost,
       CAST(sum(f.total_cost) - sum((f.prompt_tokens * d.prompt_price_per_1k + f.completion_tokens * d.completion_price_per_1k) * 0.001) AS DECIMAL(38,8)) AS saving
FROM fct f JOIN dim_models d ON d.model_id <> f.model_id AND d.is_model_active AND d.valid_from <= f.created_at AND f.created_at < d.valid_to
WHERE f.model_id <> 'unknown_model' GROUP BY 1, 2
