SELECT table_name, max_loaded_at, (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(max_loaded_at)) / 3600000000.0 AS age_hours,
       warn_after_hours, error_after_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(max_loaded_at)) / 3600000000.0 > error_after_hours THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(max_loaded_at)) / 3600000000.0 > warn_after_hours THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT 'raw_users' AS table_name, max(_extracted_at) AS max_loaded_at, 96 AS warn_after_hours, 192 AS error_after_hours FROM raw_users
      UNION ALL SELECT 'raw_user_subscriptions', max(_extracted_at), 24, 48 FROM raw_user_subscriptions
      UNION ALL SELECT 'raw_conversations', max(_extracted_at), 24, 48 FROM raw_conversations
      UNION ALL SELECT 'raw_messages', max(_extracted_at), 24, 48 FROM raw_messages
      UNION ALL SELECT 'raw_app_reviews', max(_extracted_at), 96, 192 FROM raw_app_reviews
      UNION ALL SELECT 'raw_message_reviews', max(_extracted_at), 96, 192 FROM raw_message_reviews)
