SELECT * FROM landed_messages
