"""ledgerline: Spark-native jobs that turn raw policy-administration, point-of-sale and
lead tables into an attributed insurance policy extract, plus the audits, summaries,
streams and models built on the same tables.

Layout:
    sources    declared schemas, strict loading, table sinks
    functions  column expressions (codes, packed dates, contact cleaning)
    operators  reusable DataFrame -> DataFrame building blocks
    plans      the jobs: agency-code repair, sales attribution, policy extract, reports
    streaming  Structured Streaming jobs over the receipt, lead and proposal feeds
"""

__version__ = "0.1.0"
