SELECT * FROM landed_message_reviews
