"""Jobs: each takes (spark, data_dir) and returns the DataFrame it computes."""
