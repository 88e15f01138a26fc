SELECT * FROM landed_conversations
