SELECT * FROM stg_app_reviews
