"""Named jobs: each takes ``(spark, tables_dir)``, reads the dataset's tables
and returns the result DataFrame (lazy unless the job must write)."""
