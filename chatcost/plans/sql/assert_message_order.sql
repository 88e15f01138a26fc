SELECT m.id AS message_id, m.created_at, m._extracted_at FROM stg_messages m JOIN stg_conversations c ON m.conversation_sk = c.conversation_sk
WHERE m.created_at < c.created_at AND c.id <> 'unknown_conversation'
