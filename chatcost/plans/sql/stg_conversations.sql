SELECT * FROM stg_conversations
