"""viewtally: viewing-log analytics on Spark.

Reads daily set-top-box viewing logs (as landed JSON lines or as a parquet
table), classifies each record's app into a content category and reports
viewing time per contract and category, by day or over a period, together with
the audits, lookups, ingest bookkeeping and streaming jobs around those
reports. Every job is a composition of Spark DataFrame operations.
"""

__version__ = "0.1.0"
