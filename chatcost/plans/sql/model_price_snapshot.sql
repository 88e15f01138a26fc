SELECT * FROM model_history
