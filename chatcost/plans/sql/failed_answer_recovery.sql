SELECT min_by(message_id, (created_at, message_id)) AS first_message_id, conversation_sk, min(created_at) AS failed_at, count(*) AS failed_messages,
       arg_max_null(next_at, (created_at, message_id)) AS recovered_at, arg_max_null(next_model <> model_id, (created_at, message_id)) AS switched_model,
       arg_max_null(CASE WHEN next_at IS NOT NULL THEN coalesce(next_question = question, false) END, (created_at, message_id)) AS same_question
FROM (SELECT *, sum(CASE WHEN is_error THEN 0 ELSE 1 END) OVER w AS block, lead(created_at) OVER w AS next_at, lead(model_id) OVER w AS next_model,
             lead(question) OVER w AS next_question
      FROM (SELECT f.*, trim(m.user_prompt, E' \t\r\n') AS question FROM fct f JOIN landed_messages m ON m.id = f.message_id
            WHERE conversation_sk <> md5('unknown_conversation'))
      WINDOW w AS (PARTITION BY conversation_sk ORDER BY created_at, message_id))
WHERE is_error GROUP BY conversation_sk, block
