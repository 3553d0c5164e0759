"""Spark-native analytics for multi-currency payment data.

Messages arrive on a topic as JSON envelopes, land in an append-only table,
are validated into typed staging rows (bad rows are quarantined with a
reason), loaded into a Data Vault of hubs, links and satellites, and
published as a daily mart converted into the reporting currency at as-of
exchange rates.  Every step is a DataFrame transformation, so Catalyst plans
it and the same code runs on a laptop or a large cluster.

Layout:

* ``functions`` - column expressions (keys, casts, money, time).
* ``operators`` - reusable relational building blocks (as-of rates, dedup,
  surrogate ids, sessions, sketches, graph labels, insert-only loads).
* ``sources``   - readers and writers (Parquet tables, topic, CSV, JDBC).
* ``plans``     - the jobs: staging, vault, mart, reports, checks, layout.
* ``streaming`` - Structured Streaming jobs over the message topic.
"""

from payvault.model import REPORTING_CURRENCY, LOAD_SRC

__all__ = ["REPORTING_CURRENCY", "LOAD_SRC"]
