"""Named jobs over the workload's tables.  Each takes (spark, data_dir) and returns a DataFrame."""
