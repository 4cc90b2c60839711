"""The named batch jobs. Each takes ``(spark, data_dir)`` and returns a lazy DataFrame."""
