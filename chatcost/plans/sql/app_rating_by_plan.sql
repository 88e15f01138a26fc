SELECT newest_plan_type, count(*) AS users, count(latest_rating) AS rated_users, avg(latest_rating) AS avg_rating
FROM dim_users GROUP BY 1
