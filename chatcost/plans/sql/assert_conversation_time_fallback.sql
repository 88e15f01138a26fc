SELECT id, created_at, _extracted_at FROM stg_conversations WHERE created_at = _extracted_at AND _extracted_at >= TIMESTAMP '2024-06-30 00:00:00'
