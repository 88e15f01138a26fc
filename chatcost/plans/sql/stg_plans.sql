SELECT * FROM stg_plans
