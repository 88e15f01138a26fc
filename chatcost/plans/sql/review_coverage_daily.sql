SELECT date_key, count(*) AS messages, count(message_rating) AS reviewed_messages,
       CAST(count(message_rating) AS DOUBLE) / count(*) AS coverage
FROM fct GROUP BY date_key
