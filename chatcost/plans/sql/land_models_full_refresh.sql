SELECT * FROM newest_models
