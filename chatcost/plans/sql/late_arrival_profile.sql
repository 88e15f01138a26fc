SELECT table_name, lag_days, count(*) AS rows, CAST(sum(CASE WHEN lag_days >= 3 THEN count(*) ELSE 0 END) OVER (PARTITION BY table_name) AS BIGINT) AS rows_over_3_days
FROM (SELECT 'raw_user_subscriptions' AS table_name, start_time AS t, _extracted_at FROM raw_user_subscriptions
      UNION ALL SELECT 'raw_conversations', created_at, _extracted_at FROM raw_conversations
      UNION ALL SELECT 'raw_messages', created_at, _extracted_at FROM raw_messages
      UNION ALL SELECT 'raw_app_reviews', created_at, _extracted_at FROM raw_app_reviews
      UNION ALL SELECT 'raw_message_reviews', created_at, _extracted_at FROM raw_message_reviews) x,
     LATERAL (SELECT CAST(floor((epoch_us(x._extracted_at) - epoch_us(x.t)) / 86400000000) AS INTEGER) AS lag_days)
WHERE t IS NOT NULL GROUP BY 1, 2
