SELECT * FROM stg_models
