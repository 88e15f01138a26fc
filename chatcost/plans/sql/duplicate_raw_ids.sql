SELECT 'raw_users' AS table_name, CAST(id AS VARCHAR) AS id, count(*) AS n_rows FROM raw_users WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_plans', CAST(id AS VARCHAR), count(*) FROM raw_plans WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_user_subscriptions', CAST(id AS VARCHAR), count(*) FROM raw_user_subscriptions WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_models', CAST(id AS VARCHAR), count(*) FROM newest_models WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_conversations', CAST(id AS VARCHAR), count(*) FROM raw_conversations WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_messages', CAST(id AS VARCHAR), count(*) FROM raw_messages WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_app_reviews', CAST(id AS VARCHAR), count(*) FROM raw_app_reviews WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_message_reviews', CAST(id AS VARCHAR), count(*) FROM raw_message_reviews WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
