"""chatcost: a PySpark star-schema engine for AI chat usage and cost reporting.

Raw tables synced from a tutoring app's database are landed, cleansed, kept as
type-2 price history and joined into a message fact priced at the rate in force
when each message was sent. Quality and freshness checks grade every layer and
gate what is published.

Subpackages:
    functions  -- column expressions: keys, calendar parts, exact costs
    operators  -- DataFrame-to-DataFrame building blocks (filters, dedup, joins,
                  history, incremental merge, checks)
    sources    -- raw table scans, landing rules, cursor extracts, the table store
    plans      -- the models (staging, snapshot, marts), checks, reports, builds
    streaming  -- Structured Streaming jobs for landing and the daily fact load
"""

__version__ = "0.1.0"
