"""tidewater: PySpark analytics and ETL jobs.

Subpackages:

* ``functions``  - column expressions (text cleaning, calendar arithmetic, recoding)
* ``operators``  - DataFrame-to-DataFrame operators (ranking, statistics, series,
  vectors, merges, data-quality checks, skew handling)
* ``sources``    - readers and writers (CSV, JSON, Parquet, ORC, JDBC, tables)
* ``plans``      - the ready-made jobs, one module per workload
* ``streaming``  - file-triggered ingestion on Structured Streaming
"""

__version__ = "0.1.0"
