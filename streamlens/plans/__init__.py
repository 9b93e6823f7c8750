"""End-to-end batch jobs over stored topic captures: each takes (spark, data_dir)."""
