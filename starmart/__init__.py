"""starmart: a retail star-schema warehouse on Apache Spark.

The package loads staged sales into a partitioned sales fact, keeps type 2
customer history with an audit trail, checks data quality, maintains a daily
rollup and produces the warehouse reports, all as DataFrame plans that Spark
distributes.

Layout:

* ``sources``   -- reading the warehouse tables with their declared schemas
* ``functions`` -- Column-level building blocks (collation, dates, money, JSON, text)
* ``operators`` -- DataFrame -> DataFrame transformations, one per warehouse job
* ``plans``     -- runnable jobs: read tables, run operators, write results
* ``streaming`` -- Structured Streaming versions of the loads
"""

__all__ = ["session", "schemas", "sources", "functions", "operators", "plans", "streaming"]
