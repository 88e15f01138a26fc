SELECT message_id, 'conversation_sk' AS key_name, conversation_sk AS key_value, CASE WHEN conversation_sk IS NULL THEN 'null' ELSE 'missing' END AS reason
FROM fct WHERE conversation_sk IS NULL OR conversation_sk NOT IN (SELECT conversation_sk FROM stg_conversations)
UNION ALL SELECT message_id, 'user_sk', user_sk, CASE WHEN user_sk IS NULL THEN 'null' ELSE 'missing' END
FROM fct WHERE user_sk IS NULL OR user_sk NOT IN (SELECT user_sk FROM dim_users)
UNION ALL SELECT message_id, 'model_sk', model_sk, CASE WHEN model_sk IS NULL THEN 'null' ELSE 'missing' END
FROM fct WHERE model_sk IS NULL OR model_sk NOT IN (SELECT model_sk FROM dim_models)
UNION ALL SELECT message_id, 'date_key', CAST(date_key AS VARCHAR), CASE WHEN date_key IS NULL THEN 'null' ELSE 'missing' END
FROM fct WHERE date_key IS NULL OR date_key NOT IN (SELECT date_key FROM dim_date)
