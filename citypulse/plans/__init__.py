"""End-to-end jobs over a folder of feed tables: each takes (spark, tables_dir) and returns the
job's result as a DataFrame."""
