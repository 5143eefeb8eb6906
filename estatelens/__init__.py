"""estatelens: real-estate analytics on Spark DataFrames.

Listings, customers, purchase requests, feedback and four document
collections (price history, market snapshots, reviews, site activity) are
read as typed DataFrames, checked against their keys, and combined into
consolidated views, facts, dimensions and OLAP reports.  Every report is a
function ``report(spark, source, **params) -> DataFrame`` where ``source`` is
a folder of Parquet tables or a :class:`estatelens.sources.tables.Tables`.
"""

from estatelens.sources.tables import Tables, as_tables

__all__ = ["Tables", "as_tables"]
