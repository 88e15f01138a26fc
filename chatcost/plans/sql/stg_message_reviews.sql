SELECT * FROM stg_message_reviews
