SELECT * FROM updated_observations
