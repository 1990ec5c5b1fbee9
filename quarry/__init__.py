"""quarry: everyday ETL and tabular analytics as Spark DataFrame jobs.

The package is organised the way a data team reads a pipeline:

* ``sources``   -- readers and writers (files, JDBC, HTTP, landing zones, tables)
* ``functions`` -- column expressions (time parsing, padding, trimming, JSON paths)
* ``operators`` -- reusable DataFrame -> DataFrame steps (filters, joins,
  aggregations, top-k, validation, deduplication)
* ``plans``     -- the jobs themselves: incident analytics, station lookups,
  weather ETL, text tallies, passenger segments, database exchange, probes
* ``streaming`` -- incremental versions of jobs on Structured Streaming

Every job is declared with the DataFrame API so Catalyst can prune columns,
push filters into the scan and choose join strategies; no job collects data
to the driver.
"""

__version__ = "0.1.0"
