SELECT f.date_key, s.model_id AS source_model_id, count(*) AS messages, CAST(sum(f.total_tokens) AS BIGINT) AS tokens
FROM fct f LEFT JOIN stg_messages s ON f.message_id = s.id WHERE f.model_sk = md5('unknown_model') GROUP BY 1, 2
