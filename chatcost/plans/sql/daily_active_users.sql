SELECT date_key, count(DISTINCT user_sk) FILTER (WHERE user_sk <> md5('unknown_user')) AS active_users,
       count(*) AS messages, count(DISTINCT conversation_sk) AS conversations
FROM fct GROUP BY date_key
