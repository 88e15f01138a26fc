SELECT model_id, message_review_category, count(*) AS reviews,
       count(*) FILTER (WHERE message_rating IN ('like', '5_star')) AS positive,
       count(*) FILTER (WHERE message_rating IN ('dislike', '1_star')) AS negative,
       CAST(count(*) FILTER (WHERE message_rating IN ('like', '5_star')) AS DOUBLE) / count(*) AS positive_share
FROM fct WHERE message_rating IS NOT NULL GROUP BY 1, 2
