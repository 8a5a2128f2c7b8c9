"""shopflow: everyday retail and web-reporting jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``sources``   -- readers, writers and catalog helpers (CSV, JSON, Parquet, Avro, text, tables, JDBC)
* ``functions`` -- column expressions (dates, money, text, web logs, arrays and maps)
* ``operators`` -- DataFrame -> DataFrame building blocks (aggregates, windows, joins, cleaning, graphs)
* ``plans``     -- complete jobs over the shop's tables, one function per report
* ``streaming`` -- incremental versions of some reports on Structured Streaming

Every job leaves planning to Catalyst: operators never collect data to the driver, never
create sessions and never change session settings.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
