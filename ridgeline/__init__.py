"""ridgeline: batch and streaming data jobs for an online retailer, written as
Spark DataFrame plans.

Subpackages:

* ``sources``   - reading raw tables and writing tables safely (partition
  overwrite, compaction, exports).
* ``functions`` - reusable Column expressions (hashing, URL and device parsing,
  channel rules, path transforms, geography, time helpers).
* ``operators`` - reusable DataFrame -> DataFrame building blocks (latest row
  per key, dense surrogate keys, skew-safe ordered scans, upserts, checks).
* ``plans``     - the business jobs: medallion tables, order facts, pricing,
  inventory, ledger reconciliation, web sessions, marketing attribution,
  supply-chain marts, rides, profiles, churn, documents.
* ``streaming`` - Structured Streaming jobs (supply-chain ingest, profile
  upserts, sentiment scoring).
"""

__version__ = "0.1.0"
