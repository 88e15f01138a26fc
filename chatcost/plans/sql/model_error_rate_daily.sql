SELECT CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS date_key, model_id, count(*) AS messages,
       count(*) FILTER (WHERE is_error) AS errors, CAST(count(*) FILTER (WHERE is_error) AS DOUBLE) / count(*) AS error_rate
FROM stg_messages GROUP BY 1, 2
