SELECT * FROM (
WITH s0 AS (SELECT *, CASE WHEN created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
            FROM fct WHERE user_sk <> md5('unknown_user') WINDOW w AS (PARTITION BY user_sk ORDER BY created_at)),
      s1 AS (SELECT *, sum(opens) OVER (PARTITION BY user_sk ORDER BY created_at) AS session FROM s0),
      sessions AS (SELECT user_sk, session, min(created_at) AS a, max(created_at) AS b FROM s1 GROUP BY ALL),
      days AS (SELECT CAST(unnest(generate_series(CAST(min(a) AS DATE), CAST(max(b) AS DATE), INTERVAL 1 DAY)) AS TIMESTAMP) AS day FROM sessions),
      instants AS (SELECT day, day AS t FROM days UNION SELECT date_trunc('day', a), a FROM sessions),
      opened AS (SELECT i.day, i.t, count(s.a) AS n FROM instants i LEFT JOIN sessions s ON s.a <= i.t AND s.b >= i.t GROUP BY ALL)
SELECT CAST(day AS DATE) AS activity_date, max(n) AS peak_learners, CASE WHEN max(n) > 0 THEN min_by(t, (-n, t)) END AS peak_at FROM opened GROUP BY day)
