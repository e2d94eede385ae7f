"""Web traffic and conversion analytics on Spark.

The package answers questions about an online shop's visits from three tables:
sessions, pageviews and orders. Everything is written with the DataFrame API so
Catalyst prunes columns, pushes filters into the Parquet scan and picks join
strategies; Python only appears where a statistic has no JVM-side form.

Layout:

* ``sources``    table schemas, readers, loaders and idempotent appends
* ``functions``  column expressions: calendar grains, channels, exact ratios
* ``operators``  reusable DataFrame-to-DataFrame building blocks
* ``plans``      the named analyses, each a function of (spark, data_root)
* ``streaming``  Structured Streaming versions of the live monitors
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
