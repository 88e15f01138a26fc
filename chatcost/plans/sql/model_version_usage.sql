SELECT d.model_sk, d.model_id, d.valid_from, d.valid_to, count(f.message_id) AS messages,
       CAST(coalesce(sum(f.total_tokens), 0) AS BIGINT) AS total_tokens, CAST(coalesce(sum(f.total_cost), 0) AS DECIMAL(30,8)) AS total_cost
FROM dim_models d LEFT JOIN fct f ON f.model_sk = d.model_sk GROUP BY 1, 2, 3, 4
