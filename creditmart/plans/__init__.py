"""Complete jobs over one data folder; each takes (spark, data_dir) and returns a DataFrame."""
