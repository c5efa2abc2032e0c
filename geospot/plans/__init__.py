"""End-to-end jobs over a folder of raw tables, each taking (spark, data_dir)."""
