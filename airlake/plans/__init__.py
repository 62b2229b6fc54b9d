"""End-to-end jobs; each ``*_job(spark, data_dir)`` returns its published rows."""
