"""sysvault: a Spark-native syslog warehouse loader.

Rolled-over syslog files are parsed with native Spark expressions, cleaned,
year-repaired per file, validated, and loaded into a day-partitioned Parquet
star schema with a file ledger, running daily counts and user-facing views.
"""

__version__ = "0.1.0"
