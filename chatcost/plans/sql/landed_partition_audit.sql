SELECT table_name, event_date_key, CAST(sum(synced) AS BIGINT) AS synced_rows, CAST(sum(kept) AS BIGINT) AS landed_rows,
       CAST(count(id) AS BIGINT) AS landed_ids, CAST(sum(CASE WHEN kept = 1 AND id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS landed_without_id,
       max(ext) AS newest_sync
FROM (
    SELECT 'raw_messages' AS table_name, CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS event_date_key, 1 AS synced, 0 AS kept, CAST(NULL AS VARCHAR) AS id, CAST(NULL AS TIMESTAMP) AS ext FROM raw_messages
    UNION ALL SELECT 'raw_conversations', CAST(strftime(created_at, '%Y%m%d') AS INTEGER), 1, 0, NULL, NULL FROM raw_conversations
    UNION ALL SELECT 'raw_message_reviews', CAST(strftime(created_at, '%Y%m%d') AS INTEGER), 1, 0, NULL, NULL FROM raw_message_reviews
    UNION ALL SELECT 'raw_messages', CAST(strftime(created_at, '%Y%m%d') AS INTEGER), 0, 1, CAST(id AS VARCHAR), _extracted_at FROM landed_messages
    UNION ALL SELECT 'raw_conversations', CAST(strftime(created_at, '%Y%m%d') AS INTEGER), 0, 1, CAST(id AS VARCHAR), _extracted_at FROM landed_conversations
    UNION ALL SELECT 'raw_message_reviews', CAST(strftime(created_at, '%Y%m%d') AS INTEGER), 0, 1, CAST(id AS VARCHAR), _extracted_at FROM landed_message_reviews
) x
GROUP BY 1, 2
