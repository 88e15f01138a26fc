SELECT * FROM stg_messages
