"""ticketflow: parking-ticket analytics on Spark.

Raw CSV export lines and JSON ticket messages become a typed, nested ticket
table; eight count summaries (by issue month, time of day, location, reason,
issuing squad, registration state, make and color) are kept as per-batch
partial tables by a batch backfill or a Structured Streaming job; compaction
merges them into nine one-row-per-key tables; and nine reports answer
monthly, peak-time, ranking and top-k questions from those tables.

Everything is built from DataFrame operations and built-in functions, so
the same code runs on batch and streaming input and scales with the cluster.
"""

__version__ = "0.1.0"
