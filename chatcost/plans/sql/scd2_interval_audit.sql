SELECT model_id, model_sk, next_model_sk, valid_to AS prev_valid_to, next_valid_from,
       CASE WHEN next_valid_from < valid_to THEN 'overlap' ELSE 'gap' END AS problem
FROM (SELECT *, lead(model_sk) OVER w AS next_model_sk, lead(valid_from) OVER w AS next_valid_from
      FROM dim_models WINDOW w AS (PARTITION BY model_id ORDER BY valid_from, valid_to, model_sk))
WHERE next_model_sk IS NOT NULL AND next_valid_from <> valid_to
UNION ALL
SELECT model_id, min(model_sk), max(model_sk), NULL, NULL, 'many_current' FROM dim_models WHERE is_current GROUP BY model_id HAVING count(*) > 1
