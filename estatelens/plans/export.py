"""Export of the document aggregations as JSON documents.

Grouped results are written with their group key as ``_id``; results made
of whole documents carry their ObjectId back as ``_id.$oid``.  Each
aggregation becomes a folder of JSON Lines files below ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.plans import documents
from estatelens.plans.catalog import DOCUMENT_AGGREGATIONS
from estatelens.session import run_folder
from estatelens.sources.files import as_documents
from estatelens.sources.sinks import write_each
from estatelens.sources.tables import as_tables

#: Group key of each grouped aggregation; it is written as the document _id.
GROUP_KEYS = {
    "count_by_reason": "reason",
    "avg_diff_by_bracket": "bracket",
    "avg_price_by_city": "city",
    "price_range_classes": "range",
    "markets_by_listings": "city",
    "markets_by_growth": "city",
    "avg_rating_per_property": "property_id",
    "review_count_per_property": "property_id",
    "rating_distribution": "rating",
    "activity_by_day": "day",
    "most_active_users": "user_id",
}


def export_document_aggregations(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Write every document aggregation as JSON documents.

    Returns (aggregation, documents_written), counted while writing.
    """
    t = as_tables(spark, source)
    out_dir = out_dir or run_folder(spark, "document_exports")
    found = {name: as_documents(fn(spark, t), key=GROUP_KEYS.get(name)) for name, fn in DOCUMENT_AGGREGATIONS.items()}
    rows = write_each(spark, found, out_dir, fmt="json")
    return spark.createDataFrame(rows, "aggregation string, documents_written bigint")


#: Documents written per aggregation: the row count of each aggregation.
EXPORT_DOCUMENT_AGGREGATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS aggregation, (SELECT count(*) FROM ({getattr(documents, name.upper() + '_SQL')})) "
    "AS documents_written"
    for name in DOCUMENT_AGGREGATIONS
)
