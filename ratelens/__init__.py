"""ratelens: batch and streaming analytics for movie ratings and hotel-review text on Spark.

The package is organised by role:

* ``sources``   -- readers for delimited text lines, the typed parsers with their bad-line
                   policies, and the text sinks.
* ``functions`` -- column expressions: field splitting and number parsing, tokenising,
                   age bands, calendar years and report number formats.
* ``operators`` -- reusable relational steps: latest row per key, checked lookups,
                   conditional means, top-k per group and exact global positions.
* ``plans``     -- the analyses (ratings and reviews) and the file-to-file report jobs.
* ``streaming`` -- incremental ingestion and tables that grow by batches.

Every analysis is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans the work and it runs unchanged on one core or a cluster.
"""

__version__ = "0.1.0"
