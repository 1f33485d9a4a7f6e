"""pedalcast: hourly bike-share demand analytics on Apache Spark.

Raw trip files and irregular weather reports become one complete, quality-checked
hourly table per bike-share system (the *master*), with calendar, holiday and weather
features.  Summaries, quality reports, chart statistics and demand models are all
computed from that table with Spark DataFrames, Spark SQL and MLlib.

Layout:

* ``functions``  -- column expressions (parsing, classification, calendar, rounding).
* ``sources``    -- readers of the raw tables and writers of CSV, JSON, JDBC and tables.
* ``operators``  -- DataFrame -> DataFrame steps (ingest, weather, master, reports, models).
* ``plans``      -- whole jobs that read a data folder and chain the operators.
* ``streaming``  -- the streaming variant of the hourly trip counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
