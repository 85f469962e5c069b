"""Motor-racing analytics on Spark.

Raw timing-feed and results-feed deliveries are turned into typed silver tables, joined and aggregated
gold tables, serving views and chart-ready analytics, all as DataFrame functions that Catalyst plans.

Layout:

* ``functions`` - column expressions (cleaning, parsing, labels, formatting).
* ``operators`` - domain-free DataFrame operators (latest-per-key, as-of join, upsert merge, ...).
* ``sources``   - readers of landed payloads and pages, and sinks (partition replace, JDBC refresh).
* ``plans``     - the silver, gold, view, analytics, calendar and pipeline jobs.
* ``streaming`` - incremental and Structured Streaming jobs over the feeds.
"""

from paddock.lake import RaceLake

__all__ = ["RaceLake"]
