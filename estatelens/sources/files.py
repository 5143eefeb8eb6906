"""File readers and writers: CSV exports, JSON document collections.

Readers never infer a schema.  CSV exports are read with the typed schema of
their table; document collections are read with every field as text plus
``_id.$oid``, then typed with ``try_cast`` so that a missing, empty or
mistyped field becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.sources.schemas import TABLE_SCHEMAS

#: CSV dialect of the exports: header line, RFC 4180 quoting (a quote inside
#: a quoted field is doubled), fields may span lines, white space is data.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Field names that differ between a stored document and its table column.
DOCUMENT_RENAMES = {"property_reviews": {"comment_text": "comment"}}


def empty_to_null(df: DataFrame) -> DataFrame:
    """Turn empty text fields into NULL; other values are left untouched."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == "", F.lit(None).cast("string")).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def read_csv(spark: SparkSession, name: str, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV export of table ``name`` with its fixed column types.

    Columns are found by their name in the header, in any order; all files at
    ``path`` must have the same header.  A missing or unknown name fails.
    With ``multi_line=False`` large files split across tasks, but fields must
    not hold line breaks.

    Empty fields, quoted or not, come back as NULL; a value that does not
    parse as its column type becomes NULL (permissive mode).
    """
    options = CSV_OPTIONS | {"multiLine": str(multi_line).lower()}
    schema = TABLE_SCHEMAS[name]
    header = spark.read.options(**options).csv(path).columns
    if not header:  # files without a single line
        return spark.createDataFrame([], schema)
    if set(header) != set(schema.names):
        raise ValueError(f"{name}: the header has {sorted(header)}, the table {sorted(schema.names)}")
    named = T.StructType([schema[column] for column in header])
    df = spark.read.schema(named).options(**options, enforceSchema="false").csv(path)
    return empty_to_null(df.select(*schema.names))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV export in the dialect :func:`read_csv` reads."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def raw_document_schema(name: str) -> T.StructType:
    """Schema of collection ``name`` as stored: every field text, ``_id.$oid``."""
    renames = DOCUMENT_RENAMES.get(name, {})
    fields = [T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())]))]
    for field in TABLE_SCHEMAS[name].fields:
        if field.name == "mongo_id":
            continue
        fields.append(T.StructField(renames.get(field.name, field.name), T.StringType()))
    return T.StructType(fields)


def typed_documents(raw: DataFrame, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten ``_id.$oid`` to ``mongo_id``, rename fields, type everything.

    Empty text becomes NULL, and all other text stays as stored; typed fields go
    through ``try_cast``.  Columns named in ``keep`` are carried along at the end.
    """
    renames = DOCUMENT_RENAMES.get(name, {})
    cols: list[Column] = []
    for field in TABLE_SCHEMAS[name].fields:
        if field.name == "mongo_id":
            cols.append(F.nullif(F.col("_id").getField("$oid"), F.lit("")).alias("mongo_id"))
            continue
        c = F.nullif(F.col(renames.get(field.name, field.name)), F.lit(""))
        if not isinstance(field.dataType, T.StringType):
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols, *keep)


def read_documents(spark: SparkSession, name: str, path: str, multi_line: bool = False) -> DataFrame:
    """Read collection ``name`` stored as JSON documents and type it.

    JSON Lines (one document per line) is the scalable layout: files split
    across tasks.  ``multi_line=True`` reads files holding one JSON array
    each, one task per file.
    """
    reader = spark.read.schema(raw_document_schema(name)).option("mode", "PERMISSIVE")
    if multi_line:
        reader = reader.option("multiLine", "true")
    return typed_documents(reader.json(path), name)


def as_documents(df: DataFrame, key: str | None = None) -> DataFrame:
    """Shape rows as documents: the group key as ``_id``, or ``mongo_id`` as ``_id.$oid``.

    With ``key`` that column becomes ``_id``; otherwise a ``mongo_id``
    column becomes the nested ObjectId.  Columns get back the field names that
    documents have, so :func:`read_documents` reads them unchanged.
    """
    for renames in DOCUMENT_RENAMES.values():
        df = df.withColumnsRenamed(renames)
    if key is not None:
        rest = [F.col(c) for c in df.columns if c != key]
        return df.select(F.col(key).alias("_id"), *rest)
    if "mongo_id" in df.columns:
        oid = F.when(F.col("mongo_id").isNotNull(), F.struct(F.col("mongo_id").alias("$oid")))
        rest = [F.col(c) for c in df.columns if c != "mongo_id"]
        return df.select(oid.alias("_id"), *rest)
    return df


def write_documents(df: DataFrame, path: str, key: str | None = None) -> None:
    """Write rows as JSON Lines documents (see :func:`as_documents`).

    Dates and timestamps become ISO text.  NULL fields are left out, but for
    grouped results, whose ``_id`` is null for the NULL group.
    """
    writer = as_documents(df, key).write.mode("overwrite")
    writer.json(path, ignoreNullFields=key is None)


def json_rows(
    df: DataFrame,
    column: str,
    fields: "dict[str, tuple[str, T.DataType | str | None]]",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per element of the JSON array held as text in ``column``.

    ``fields`` maps each output column to ``(json_path, type)``; the path is
    read with ``get_json_object`` (bracket form such as ``$['_id']['$oid']``
    reaches names with ``$``), empty text becomes NULL, and a type other than
    ``None`` is applied with ``try_cast``, so a missing or mistyped value is
    NULL.  An empty array or text that is not an array yields no rows.
    Columns named in ``keep`` are carried along.
    """
    docs = df.select(*keep, F.explode(F.from_json(F.col(column), "array<string>")).alias("_doc"))
    cols = []
    for name, (path, dtype) in fields.items():
        value = F.get_json_object(F.col("_doc"), path)
        value = F.when(value == "", F.lit(None).cast("string")).otherwise(value)
        if dtype is not None:
            value = value.try_cast(dtype)
        cols.append(value.alias(name))
    return docs.select(*keep, *cols)
