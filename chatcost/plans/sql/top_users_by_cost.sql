SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, user_sk ASC) AS INTEGER) AS rank, user_sk, user_id, messages, total_cost
FROM (SELECT f.user_sk, u.user_id, count(*) AS messages, CAST(sum(f.total_cost) AS DECIMAL(30,8)) AS total_cost
      FROM fct f JOIN dim_users u ON f.user_sk = u.user_sk
      WHERE f.user_sk IS NOT NULL AND f.user_sk <> md5('unknown_user') GROUP BY 1, 2)
ORDER BY total_cost DESC, user_sk ASC LIMIT 100
