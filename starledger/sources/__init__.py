"""Readers and writers: the landed feed, CSV deliveries, the Parquet warehouse
and an external relational database over JDBC."""
