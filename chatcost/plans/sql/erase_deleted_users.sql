, deleted AS (
    SELECT DISTINCT user_id FROM landed_conversations
    WHERE _extracted_at < (SELECT max(_extracted_at) FROM raw_users)
      AND user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_users u WHERE u.id = user_id)
), erased AS (
    SELECT id FROM landed_conversations c WHERE EXISTS (SELECT 1 FROM deleted d WHERE d.user_id = c.user_id)
)
SELECT * FROM landed_messages m WHERE NOT EXISTS (SELECT 1 FROM erased e WHERE e.id = m.conversation_id)
