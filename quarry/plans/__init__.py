"""The jobs.

Each job module has two layers:

* functions over DataFrames (``incident_base(raw)``, ``count_incidents(base)``),
  for use inside larger pipelines; and
* job functions taking ``(spark, data_dir)`` that read the input tables from
  ``data_dir`` (one Parquet file per table, named after it) and return the
  result DataFrame.  Jobs that produce a table write it under the session's
  shared work folder and return the table read back.

Top-level ``*_SQL`` constants state, in DuckDB SQL over the same tables, what
a job returns; the test suite compares each job with its statement.
"""
