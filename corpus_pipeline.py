"""From raw documents to token ids, in five stages.

Each stage takes what the one before kept.  All but the last return the columns
of the documents they are given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.benchmark_overlap import find_passages
from estatelens.llm.bpe_chunks import encode_documents, read_definition
from estatelens.llm.near_duplicates import near_duplicates
from estatelens.llm.quality import score_quality, train_quality
from estatelens.llm.secret_scan import redact_secrets, scan_secrets
from estatelens.session import run_folder


def _free(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    while name in docs.columns:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  It learns from the labels beside the documents.

    Null and empty texts get the score of a text without features.
    """
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score, good = _free(docs, "score"), _free(docs, "good")
    return score_quality(docs, model, score_name=score, predicted_name=good).where(F.col(good) == 1).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that share an id, the one with the least text stays.  Rows without an id, and those
    without words, are all kept.
    """
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    rest, place = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti"), _free(docs, "place")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return rest.withColumn(place, first).where(F.col(place) == 1).select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark.  Texts without words have none."""
    leaks = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark.  Every document stays, and null and empty texts as they are."""
    return redact_secrets(docs, scan_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text; none for a null or empty one."""
    return encode_documents(docs, read_definition(spark))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("benchmark_leaks", drop_leaks),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.  Each result is written to the shared folder and read again."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        written = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
