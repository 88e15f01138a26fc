SELECT id, prompt_price_per_1k, completion_price_per_1k, _extracted_at FROM stg_models
WHERE _extracted_at >= TIMESTAMP '2024-06-30 00:00:00' AND (prompt_price_per_1k < 0 OR prompt_price_per_1k > 1 OR completion_price_per_1k < 0 OR completion_price_per_1k > 1)
