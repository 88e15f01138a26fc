SELECT model_id, CAST(strftime(last_day + INTERVAL (ahead) DAY, '%Y%m%d') AS INTEGER) AS date_key, intercept, slope,
       intercept + slope * (n - 1 + ahead) AS forecast_cost
FROM (SELECT model_id, last_day, n, slope, (sy - slope * st) / n AS intercept
      FROM (SELECT model_id, max(last_day) AS last_day, count(*) AS n, sum(t) AS st, sum(daily_cost) AS sy,
                   (count(*) * sum(t * daily_cost) - sum(t) * sum(daily_cost)) / (count(*) * sum(t * t) - sum(t) * sum(t)) AS slope
            FROM daily_series WHERE model_id <> 'unknown_model' GROUP BY model_id HAVING count(*) >= 28)),
     (SELECT unnest(range(1, 8)) AS ahead)
