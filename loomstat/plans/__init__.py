"""End-to-end jobs, grouped by domain. Each takes a SparkSession and an input path and returns a DataFrame.

Jobs that take ``data_dir`` read the Parquet tables in that directory. Reports and models are written to
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A ``.sql`` file named after a job
contains the equivalent DuckDB query, and the tests compare the two results.
"""

from datetime import datetime

# Default as-of timestamp. Jobs never read the system clock, so reruns are reproducible.
DEFAULT_AS_OF = datetime(2024, 4, 1)
