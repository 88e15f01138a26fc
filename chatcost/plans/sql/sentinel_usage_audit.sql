SELECT 'unknown_conversation' AS sentinel, count(*) FILTER (WHERE conversation_sk = md5('unknown_conversation')) AS messages,
       CAST(coalesce(sum(total_tokens) FILTER (WHERE conversation_sk = md5('unknown_conversation')), 0) AS BIGINT) AS total_tokens FROM fct
UNION ALL SELECT 'unknown_user', count(*) FILTER (WHERE user_sk = md5('unknown_user')),
       CAST(coalesce(sum(total_tokens) FILTER (WHERE user_sk = md5('unknown_user')), 0) AS BIGINT) FROM fct
UNION ALL SELECT 'unknown_model', count(*) FILTER (WHERE model_sk = md5('unknown_model')),
       CAST(coalesce(sum(total_tokens) FILTER (WHERE model_sk = md5('unknown_model')), 0) AS BIGINT) FROM fct
UNION ALL SELECT 'no_user', count(*) FILTER (WHERE user_sk IS NULL),
       CAST(coalesce(sum(total_tokens) FILTER (WHERE user_sk IS NULL), 0) AS BIGINT) FROM fct
