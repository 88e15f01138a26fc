SELECT message_id, total_tokens, prompt_tokens, completion_tokens FROM fct WHERE abs(total_tokens - (prompt_tokens + completion_tokens)) > 1
