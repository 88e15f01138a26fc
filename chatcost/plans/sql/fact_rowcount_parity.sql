SELECT f.n AS fact_rows, s.n AS staged_rows, abs(f.n - s.n) AS difference, f.d AS distinct_fact_ids
FROM (SELECT count(*) AS n, count(DISTINCT message_id) AS d FROM fct) f, (SELECT count(*) AS n FROM stg_messages) s
