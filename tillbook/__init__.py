"""tillbook: a layered retail sales warehouse built on Spark DataFrames.

Raw feeds (sales CSV, product and partner-order NDJSON, a Windows-1252 sales
history export) are loaded with file lineage, curated into typed and
deduplicated tables, rolled up into daily KPI tables, kept current by a
Structured Streaming upsert job, and filtered by role entitlements.

Subpackages:

* ``functions`` - column-level helpers (decoding, lenient and strict parsing,
  JSON field extraction).
* ``operators`` - reusable DataFrame -> DataFrame building blocks (latest row
  per key, size-checked broadcast joins, rule filters, KPI measures, role
  filters, top-k previews).
* ``sources`` - file readers and writers: CSV / NDJSON ingest with lineage,
  incremental append of newly arrived files, stage listing.
* ``plans`` - the warehouse datasets composed from the operators: curated
  tables, the daily sales fact, KPI tables, data-quality checks.
* ``streaming`` - the incremental partner-order refresh job.
* ``jobs`` - one function per warehouse dataset taking ``(spark, tables_dir)``.
* ``warehouse`` - builds every layer as stored Parquet tables and registers
  them as SQL views.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs", "warehouse"]
