"""Ready-made jobs over a data folder: each function takes (spark, data_dir) and returns a DataFrame."""
