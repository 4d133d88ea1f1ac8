"""Spark-native star-schema warehouse and sales analytics for an invoice feed.

The package turns raw invoice lines into a customer / minute / product / invoice
star schema, loads it incrementally into a Parquet warehouse, checks its quality
and answers sales, RFM and customer-report questions over it.  Every step is a
DataFrame plan that Spark partitions, shuffles and optimises; nothing passes
through the driver except scalars and small control data.
"""

__all__ = ["schemas", "session"]
