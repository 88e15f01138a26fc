SELECT latency_days, count(*) AS reviews, latency_days >= 3 AS beyond_lookback
FROM (SELECT CAST(floor((epoch_us(r.review_time) - epoch_us(m.created_at)) / 86400000000) AS INTEGER) AS latency_days
      FROM latest_message_reviews r JOIN stg_messages m ON r.message_id = m.id) GROUP BY 1
