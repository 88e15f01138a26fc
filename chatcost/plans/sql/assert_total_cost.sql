SELECT message_id, total_cost, prompt_cost, completion_cost FROM fct WHERE abs(total_cost - (prompt_cost + completion_cost)) > 0.00001
