SELECT id, updated_at, _extracted_at FROM stg_models WHERE updated_at = _extracted_at AND _extracted_at >= TIMESTAMP '2024-06-30 00:00:00'
