SELECT user_id, start_of_newest_plan, _extracted_at FROM stg_users WHERE start_of_newest_plan = _extracted_at AND _extracted_at >= TIMESTAMP '2024-06-30 00:00:00'
