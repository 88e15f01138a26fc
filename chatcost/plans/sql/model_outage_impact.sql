SELECT * FROM (
WITH s0 AS (SELECT *, CASE WHEN created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
            FROM fct WHERE user_sk <> md5('unknown_user') WINDOW w AS (PARTITION BY user_sk ORDER BY created_at)),
      s1 AS (SELECT *, sum(opens) OVER (PARTITION BY user_sk ORDER BY created_at) AS session FROM s0),
      sessions AS (SELECT user_sk, session, min(created_at) AS a, max(created_at) AS b FROM s1 GROUP BY ALL),
      runs AS (SELECT *, sum(CASE WHEN is_error THEN 0 ELSE 1 END) OVER (PARTITION BY model_id ORDER BY created_at, message_id) AS block FROM fct WHERE model_id <> 'unknown_model'),
      outages AS (SELECT model_id, block, min_by(message_id, (created_at, message_id)) AS first_message_id, min(created_at) AS began, max(created_at) AS ended, count(*) AS failed
                  FROM runs WHERE is_error GROUP BY ALL HAVING count(*) >= 2),
      hits AS (SELECT DISTINCT o.first_message_id, s.user_sk, s.session, s.b <= o.ended AS stopped FROM outages o JOIN runs r ON r.is_error AND r.model_id = o.model_id AND r.block = o.block
               JOIN sessions s ON s.user_sk = r.user_sk AND r.created_at BETWEEN s.a AND s.b)
SELECT first_message_id, model_id, began AS outage_started_at, ended AS outage_ended_at, failed AS failed_messages,
       (SELECT count(*) FROM sessions s WHERE s.a <= o.ended AND s.b >= o.began) AS open_sessions,
       (SELECT count(*) FROM hits h WHERE h.first_message_id = o.first_message_id) AS hit_sessions,
       (SELECT count(*) FROM hits h WHERE h.first_message_id = o.first_message_id AND stopped) AS ended_sessions
FROM outages o)
