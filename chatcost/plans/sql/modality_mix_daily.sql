SELECT date_key, count(*) AS messages, count(*) FILTER (WHERE is_user_prompt) AS with_prompt_text,
       count(*) FILTER (WHERE is_user_uploaded_file) AS with_uploaded_file, count(*) FILTER (WHERE is_model_answer_file) AS with_answer_file,
       count(*) FILTER (WHERE is_model_answer_text) AS with_answer_text,
       count(*) FILTER (WHERE is_user_uploaded_file AND NOT is_user_prompt) AS file_only_prompts
FROM fct GROUP BY date_key
