"""tillroll: sales and customer analytics for invoice-line exports, built on Spark.

The package turns raw invoice-line exports into a typed, deduplicated fact
table with an audit trail of every removed row, and derives the revenue,
product, country, customer (RFM) and funnel tables that reports read.

Layout:

* ``sources``    -- reading the raw tables and CSV exports, writing CSV and
                    catalog tables.
* ``functions``  -- column expressions (parsing, rounding, labels) and the
                    distributed ranking helper.
* ``operators``  -- DataFrame -> DataFrame transformations: cleaning,
                    rollups, RFM scoring, KPIs, reports, data-quality checks.
* ``plans``      -- whole runs that wire operators together and persist
                    their outputs, plus one job per query taking a tables
                    folder.
* ``streaming``  -- Structured Streaming versions of the ingest and the
                    running tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
