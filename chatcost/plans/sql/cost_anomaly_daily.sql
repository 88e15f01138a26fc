SELECT model_id, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, daily_cost, baseline_mean, baseline_stddev,
       (daily_cost - baseline_mean) / baseline_stddev AS z_score
FROM (SELECT *, avg(daily_cost) OVER w AS baseline_mean, stddev_pop(daily_cost) OVER w AS baseline_stddev
      FROM daily_series WINDOW w AS (PARTITION BY model_id ORDER BY t ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
WHERE t >= 28 AND baseline_stddev <> 0 AND abs((daily_cost - baseline_mean) / baseline_stddev) > 3
