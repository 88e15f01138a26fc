SELECT * FROM (
WITH users AS (SELECT user_sk, min(created_at) AS a, max(created_at) AS b FROM fct WHERE user_sk <> md5('unknown_user') GROUP BY 1),
     lives AS (SELECT CAST(floor((epoch_us(b) - epoch_us(a)) / 86400000000) AS INTEGER) AS days, b < (SELECT max(b) FROM users) - INTERVAL 720 HOUR AS stopped FROM users),
     risk AS (SELECT d.days, (SELECT count(*) FROM lives l WHERE l.days >= d.days) AS at_risk, d.n AS stopped FROM (SELECT days, count(*) AS n FROM lives WHERE stopped GROUP BY 1) d)
SELECT r.days AS lifetime_days, r.at_risk, r.stopped, (SELECT product(1 - q.stopped / q.at_risk) FROM risk q WHERE q.days <= r.days) AS still_active_rate FROM risk r)
