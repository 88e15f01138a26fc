SELECT id, _extracted_at FROM stg_models WHERE id = 'unknown_model' AND (is_active OR provider <> 'unknown_provider')
