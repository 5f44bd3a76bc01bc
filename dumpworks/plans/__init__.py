"""End-to-end jobs: each takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns its result as a DataFrame.

Where a job's result can be stated in plain SQL, the module defines that SQL
next to the job as a ``*_SQL`` constant (DuckDB dialect, over views named like
the tables). The tests run both and compare.
"""
