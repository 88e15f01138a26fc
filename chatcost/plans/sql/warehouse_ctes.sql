-- Landing, staging, the type-2 price history, the marts and the message fact,
-- restated in DuckDB SQL over the raw tables. Landing breaks ties between
-- rows of one id that share both times by every column, descending; a
-- message's prompt and answer texts are compared by their MD5.
WITH
landed_messages AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, _extracted_at DESC,
                                     id DESC NULLS LAST, conversation_id DESC NULLS LAST, model_id DESC NULLS LAST, prompt_tokens DESC NULLS LAST, completion_tokens DESC NULLS LAST, is_error DESC NULLS LAST, md5(user_prompt) DESC NULLS LAST, user_file_url DESC NULLS LAST, md5(model_answer_text) DESC NULLS LAST, model_answer_file_url DESC NULLS LAST, created_at DESC NULLS LAST, _extracted_at DESC NULLS LAST) AS rn
        FROM raw_messages WHERE id IS NOT NULL) WHERE rn = 1
    UNION ALL
    SELECT * FROM raw_messages WHERE id IS NULL
),
landed_conversations AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, _extracted_at DESC,
                                     id DESC NULLS LAST, user_id DESC NULLS LAST, title DESC NULLS LAST, created_at DESC NULLS LAST, _extracted_at DESC NULLS LAST) AS rn
        FROM raw_conversations WHERE id IS NOT NULL) WHERE rn = 1
    UNION ALL
    SELECT * FROM raw_conversations WHERE id IS NULL
),
landed_message_reviews AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, _extracted_at DESC,
                                     id DESC NULLS LAST, message_id DESC NULLS LAST, rating DESC NULLS LAST, category DESC NULLS LAST, comment DESC NULLS LAST, created_at DESC NULLS LAST, _extracted_at DESC NULLS LAST) AS rn
        FROM raw_message_reviews WHERE id IS NOT NULL) WHERE rn = 1
    UNION ALL
    SELECT * FROM raw_message_reviews WHERE id IS NULL
),
valid_subscriptions AS (
    SELECT *, coalesce(start_time, _extracted_at) AS start_ts
    FROM raw_user_subscriptions
    WHERE user_id IS NOT NULL AND (end_time IS NULL OR end_time >= coalesce(start_time, _extracted_at))
),
stg_users AS (
    SELECT user_id, md5(user_id) AS user_sk, coalesce(plan_id, 'unknown_plan') AS newest_plan_id,
           start_ts AS start_of_newest_plan, end_time AS end_of_newest_plan, _extracted_at
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                       ORDER BY start_ts DESC, plan_id DESC NULLS FIRST, id DESC) AS rn
          FROM valid_subscriptions) WHERE rn = 1
    UNION ALL
    SELECT 'unknown_user', md5('unknown_user'), 'unknown_plan', TIMESTAMP '1900-01-01 00:00:00',
           TIMESTAMP '9999-12-31 23:59:59', TIMESTAMP '1900-01-01 00:00:01'
),
stg_plans AS (
    SELECT id, plan_type FROM raw_plans WHERE plan_type IN ('Free', 'Basic', 'Ultra')
    UNION ALL SELECT 'unknown_plan', 'unknown_plan_type'
),
newest_models AS (
    SELECT * FROM raw_models WHERE _extracted_at = (SELECT max(_extracted_at) FROM raw_models)
),
stg_models AS (
    SELECT id,
           md5(id || ' - ' || strftime(coalesce(updated_at, _extracted_at), '%Y-%m-%d %H:%M:%S.%f')) AS model_sk,
           coalesce(provider, id) AS provider, coalesce(is_active, false) AS is_active,
           coalesce(updated_at, _extracted_at) AS updated_at,
           CAST(coalesce(prompt_price_per_1k, 0) AS DECIMAL(10,5)) AS prompt_price_per_1k,
           CAST(coalesce(completion_price_per_1k, 0) AS DECIMAL(10,5)) AS completion_price_per_1k,
           _extracted_at
    FROM newest_models
    UNION ALL
    SELECT 'unknown_model', md5('unknown_model'), 'unknown_provider', false, TIMESTAMP '1900-01-01 00:00:00',
           CAST(0 AS DECIMAL(10,5)), CAST(0 AS DECIMAL(10,5)), TIMESTAMP '1900-01-01 00:00:01'
),
stg_conversations AS (
    SELECT id, md5(id) AS conversation_sk, coalesce(md5(user_id), md5('unknown_user')) AS user_sk,
           coalesce(created_at, _extracted_at) AS created_at, _extracted_at
    FROM landed_conversations WHERE id IS NOT NULL
    UNION ALL
    SELECT 'unknown_conversation', md5('unknown_conversation'), md5('unknown_user'),
           TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '1900-01-01 00:00:01'
),
stg_messages AS (
    SELECT id, coalesce(md5(conversation_id), md5('unknown_conversation')) AS conversation_sk,
           coalesce(model_id, 'unknown_model') AS model_id, prompt_tokens, completion_tokens, is_error,
           user_prompt IS NOT NULL AS is_user_prompt, user_file_url IS NOT NULL AS is_user_uploaded_file,
           model_answer_file_url IS NOT NULL AS is_model_answer_file,
           model_answer_text IS NOT NULL AS is_model_answer_text,
           coalesce(created_at, _extracted_at) AS created_at, _extracted_at
    FROM landed_messages
    WHERE id IS NOT NULL AND is_error IS NOT NULL AND prompt_tokens > 0 AND completion_tokens >= 0
      AND ((NOT is_error AND (model_answer_text IS NOT NULL OR model_answer_file_url IS NOT NULL))
           OR (is_error AND model_answer_text IS NULL AND model_answer_file_url IS NULL))
),
stg_app_reviews AS (
    SELECT coalesce(md5(user_id), md5('unknown_user')) AS user_sk, CAST(coalesce(rating, 3) AS INTEGER) AS latest_rating
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                       ORDER BY coalesce(created_at, _extracted_at) DESC, id DESC) AS rn
          FROM raw_app_reviews WHERE rating IN (1, 2, 3, 4, 5) OR rating IS NULL) WHERE rn = 1
),
latest_message_reviews AS (
    SELECT *, coalesce(created_at, _extracted_at) AS review_time
    FROM (SELECT *, row_number() OVER (PARTITION BY message_id
                                       ORDER BY coalesce(created_at, _extracted_at) DESC, id DESC) AS rn
          FROM raw_message_reviews
          WHERE message_id IS NOT NULL AND rating IN ('like', 'dislike', '1_star', '5_star')
            AND category IN ('Speed', 'Relevance', 'Formatting', 'Accuracy')) WHERE rn = 1
),
stg_message_reviews AS (
    SELECT id, message_id, rating, category AS review_category FROM latest_message_reviews
),
model_syncs AS (
    SELECT sync_at, row_number() OVER (ORDER BY sync_at) AS seq
    FROM (SELECT DISTINCT _extracted_at AS sync_at FROM raw_models)
),
staged_model_syncs AS (
    SELECT m.id,
           md5(m.id || ' - ' || strftime(coalesce(m.updated_at, m._extracted_at), '%Y-%m-%d %H:%M:%S.%f')) AS model_sk,
           coalesce(m.provider, m.id) AS provider, coalesce(m.is_active, false) AS is_active,
           coalesce(m.updated_at, m._extracted_at) AS updated_at,
           CAST(coalesce(m.prompt_price_per_1k, 0) AS DECIMAL(10,5)) AS prompt_price_per_1k,
           CAST(coalesce(m.completion_price_per_1k, 0) AS DECIMAL(10,5)) AS completion_price_per_1k,
           m._extracted_at, s.seq
    FROM raw_models m JOIN model_syncs s ON m._extracted_at = s.sync_at
    UNION ALL
    SELECT 'unknown_model', md5('unknown_model'), 'unknown_provider', false, TIMESTAMP '1900-01-01 00:00:00',
           CAST(0 AS DECIMAL(10,5)), CAST(0 AS DECIMAL(10,5)), TIMESTAMP '1900-01-01 00:00:01', seq
    FROM model_syncs
),
model_runs_1 AS (
    SELECT *, lag(seq) OVER w AS prev_seq, lead(seq) OVER w AS next_seq
    FROM staged_model_syncs WINDOW w AS (PARTITION BY id ORDER BY seq)
),
model_runs_2 AS (
    SELECT *, sum(CASE WHEN prev_seq IS NULL OR prev_seq <> seq - 1 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id,
           (prev_seq IS NULL OR prev_seq <> seq - 1) AS run_start,
           (next_seq IS NULL OR next_seq <> seq + 1) AS run_end
    FROM model_runs_1
),
model_runs_3 AS (
    SELECT r.*, coalesce(r.run_start OR r.updated_at > max(r.updated_at) OVER (
               PARTITION BY r.id, r.run_id ORDER BY r.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS opens,
           CASE WHEN r.run_end THEN nx.sync_at END AS close_at
    FROM model_runs_2 r LEFT JOIN model_syncs nx ON nx.seq = r.seq + 1
),
model_run_stats AS (
    SELECT id, run_id, max(updated_at) AS run_top, max(close_at) AS run_close
    FROM model_runs_3 GROUP BY id, run_id
),
model_run_base AS (
    SELECT id, run_id, run_close,
           max(greatest(run_close, run_top)) OVER (PARTITION BY id ORDER BY run_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS base
    FROM model_run_stats
),
model_versions AS (
    SELECT r.*, b.base, b.run_close, greatest(r.updated_at, b.base) AS vf
    FROM model_runs_3 r JOIN model_run_base b USING (id, run_id) WHERE r.opens
),
model_history AS (
    SELECT id,
           CASE WHEN row_number() OVER w = 1 AND base IS NOT NULL
                THEN md5(id || ' - ' || strftime(vf, '%Y-%m-%d %H:%M:%S.%f')) ELSE model_sk END AS model_sk,
           provider, is_active, updated_at, prompt_price_per_1k, completion_price_per_1k, _extracted_at,
           vf AS valid_from,
           coalesce(lead(vf) OVER w, CASE WHEN run_close IS NOT NULL THEN greatest(run_close, vf) END) AS valid_to
    FROM model_versions WINDOW w AS (PARTITION BY id, run_id ORDER BY seq)
),
dim_models AS (
    SELECT model_sk, id AS model_id, provider, is_active AS is_model_active, updated_at,
           prompt_price_per_1k, completion_price_per_1k, valid_from,
           coalesce(valid_to, TIMESTAMP '2100-12-31 23:59:59') AS valid_to, valid_to IS NULL AS is_current
    FROM model_history
),
dim_users AS (
    SELECT u.user_id, u.user_sk, u.newest_plan_id, p.plan_type AS newest_plan_type,
           u.start_of_newest_plan, u.end_of_newest_plan, a.latest_rating
    FROM stg_users u LEFT JOIN stg_plans p ON u.newest_plan_id = p.id
    LEFT JOIN stg_app_reviews a ON u.user_sk = a.user_sk
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date_day,
           CAST(dayofmonth(d) AS INTEGER) AS day_of_month, strftime(d, '%a') AS day_of_week_name_short,
           CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(date_trunc('week', d) AS DATE) AS week_start_date,
           CAST(month(d) AS INTEGER) AS month_of_year, strftime(d, '%b') AS month_name_short,
           CAST(date_trunc('month', d) AS DATE) AS month_start_date, CAST(last_day(d) AS DATE) AS month_end_date,
           CAST(quarter(d) AS INTEGER) AS quarter_of_year, CAST(year(d) AS INTEGER) AS year_number
    FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS d)
),
fact_costs AS (
    SELECT m.*, c.user_sk, d.model_id AS v_model_id, d.model_sk AS v_model_sk,
           CAST(m.prompt_tokens * coalesce(d.prompt_price_per_1k, 0) * 0.001 AS DECIMAL(20,8)) AS prompt_cost,
           CAST(m.completion_tokens * coalesce(d.completion_price_per_1k, 0) * 0.001 AS DECIMAL(20,8)) AS completion_cost,
           r.rating AS message_rating, r.review_category AS message_review_category
    FROM stg_messages m
    LEFT JOIN stg_conversations c ON m.conversation_sk = c.conversation_sk
    LEFT JOIN dim_models d ON m.model_id = d.model_id AND d.valid_from <= m.created_at AND m.created_at < d.valid_to
    LEFT JOIN stg_message_reviews r ON m.id = r.message_id
),
fct AS (
    SELECT id AS message_id, CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS date_key, conversation_sk, user_sk,
           coalesce(v_model_id, 'unknown_model') AS model_id, coalesce(v_model_sk, md5('unknown_model')) AS model_sk,
           is_error, is_user_prompt, is_user_uploaded_file, is_model_answer_file, is_model_answer_text,
           prompt_tokens, prompt_cost, completion_tokens, completion_cost,
           CAST(prompt_tokens + completion_tokens AS BIGINT) AS total_tokens,
           CAST(prompt_cost + completion_cost AS DECIMAL(20,8)) AS total_cost,
           message_rating, message_review_category, created_at
    FROM fact_costs
),
daily_costs AS (
    SELECT model_id, CAST(created_at AS DATE) AS day, sum(total_cost) AS cost FROM fct GROUP BY 1, 2
),
daily_series AS (
    SELECT s.model_id, s.day, s.first_day, s.last_day, CAST(datediff('day', s.first_day, s.day) AS INTEGER) AS t,
           coalesce(CAST(c.cost AS DOUBLE), 0.0) AS daily_cost
    FROM (SELECT model_id, first_day, last_day,
                 CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
          FROM (SELECT model_id, min(day) AS first_day, max(day) AS last_day FROM daily_costs GROUP BY 1)) s
    LEFT JOIN daily_costs c ON c.model_id = s.model_id AND c.day = s.day
)
