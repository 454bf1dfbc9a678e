"""Ready-made jobs, one module per workload. Each job has a DataFrame-level function
that does the work and a ``(spark, tables_dir)`` entry point that reads the stored
tables and runs it."""
