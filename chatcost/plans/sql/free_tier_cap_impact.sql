SELECT CAST(month AS DATE) AS month_start_date, CAST(cap AS BIGINT) AS cap_tokens, count(DISTINCT user_sk) AS learners, count(DISTINCT CASE WHEN used >= cap THEN user_sk END) AS capped_learners,
       count(*) FILTER (used >= cap) AS blocked_messages, CAST(coalesce(sum(total_tokens) FILTER (used >= cap), 0) AS BIGINT) AS blocked_tokens,
       CAST(coalesce(sum(total_cost) FILTER (used >= cap), 0) AS DECIMAL(30,8)) AS blocked_cost
FROM (SELECT *, coalesce(sum(total_tokens) OVER (PARTITION BY user_sk, month ORDER BY created_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS used
      FROM (SELECT f.*, date_trunc('month', f.created_at) AS month, p.plan_id,
                   row_number() OVER (PARTITION BY f.message_id ORDER BY p.start_ts DESC, p.plan_id DESC NULLS FIRST, p.id DESC) AS rn
            FROM fct f JOIN valid_subscriptions p ON md5(p.user_id) = f.user_sk AND p.start_ts <= f.created_at AND (p.end_time IS NULL OR f.created_at < p.end_time))
      WHERE rn = 1 AND plan_id = 'plan_free'), (VALUES (5000), (20000), (50000)) caps(cap)
GROUP BY ALL
