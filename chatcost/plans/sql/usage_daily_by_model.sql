SELECT date_key, model_id, count(*) AS messages, CAST(sum(prompt_tokens) AS BIGINT) AS prompt_tokens,
       CAST(sum(completion_tokens) AS BIGINT) AS completion_tokens, CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
       CAST(sum(total_cost) AS DECIMAL(30,8)) AS total_cost
FROM fct GROUP BY date_key, model_id
