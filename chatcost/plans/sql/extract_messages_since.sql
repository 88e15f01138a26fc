SELECT * REPLACE (TIMESTAMP '2024-07-01 00:00:00' AS _extracted_at) FROM raw_messages WHERE created_at > TIMESTAMP '2024-06-27 00:00:00'
