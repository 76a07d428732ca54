"""quayside: a Spark-native change-capture warehouse for a wholesaler.

Operational tables arrive as hourly landing folders of change records. The
library lands them, upserts the latest version of every key into a raw zone,
publishes audited batches to a validated zone, maintains slowly changing
dimensions and builds fact tables with repeatable surrogate keys. Everything
is expressed with the public DataFrame, SQL and Structured Streaming APIs so
that Catalyst plans the work and it scales out with the cluster.

Layout:

* ``sources``   - readers and writers: landing tables, change envelopes,
  keyed upserts, partition overwrites, reports, full loads.
* ``functions`` - column expressions: decoding, tax measures, calendar
  attributes, fingerprints, text patterns.
* ``operators`` - DataFrame-to-DataFrame building blocks: latest version per
  key, join chains, SCD merge, key numbering, quality checks, hierarchy walks.
* ``plans``     - the warehouse jobs and reports built from those operators.
* ``streaming`` - Structured Streaming jobs over the same tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
