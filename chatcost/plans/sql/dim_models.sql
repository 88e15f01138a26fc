SELECT * FROM dim_models
