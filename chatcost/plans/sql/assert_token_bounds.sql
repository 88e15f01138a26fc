SELECT id, prompt_tokens, completion_tokens, _extracted_at FROM raw_messages
WHERE _extracted_at >= TIMESTAMP '2024-06-30 00:00:00' AND prompt_tokens IS NOT NULL AND completion_tokens IS NOT NULL AND (prompt_tokens <= 0 OR completion_tokens < 0)
