"""The named reports: customer-store queries and views, federation views,
facts and dimensions, OLAP summaries and document aggregations.

Every report is ``name(spark, source, **params) -> DataFrame``; ``source`` is
a folder of Parquet tables or a :class:`estatelens.sources.tables.Tables`.
Next to many reports sits ``NAME_SQL``: the same result stated as plain SQL
over tables registered under their own names (DuckDB dialect), which the
tests use as an independent statement of what the report returns.
"""
