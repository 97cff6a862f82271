"""Retail sales segmentation on Spark.

Sales lines arrive as broker records, CSV export lines or workbooks. The
library decodes and cleans them, routes them by market, segments the home
market with a decaying mini-batch k-means model, and writes the results to
idempotent file or JDBC tables, in batch or as a Structured Streaming job.
"""

__all__ = ["schema", "session"]
