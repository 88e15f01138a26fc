SELECT conversation_sk, any_value(user_sk) AS user_sk, count(*) AS messages, min(created_at) AS first_message_at,
       max(created_at) AS last_message_at, CAST(floor((epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1000000) AS BIGINT) AS duration_seconds,
       CAST(sum(total_tokens) AS BIGINT) AS total_tokens, CAST(sum(total_cost) AS DECIMAL(30,8)) AS total_cost,
       count(*) FILTER (WHERE is_error) AS error_messages, count(message_rating) AS reviewed_messages
FROM fct GROUP BY conversation_sk
