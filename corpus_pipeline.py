"""From raw documents to token ids, in five stages.

Toxic documents go, one document of each near-duplicate group stays, documents
that contain benchmark items go, personal data is redacted, and what is left is
encoded. Each stage is written and read again before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.decontamination import find_leaks
from basketry.llm.near_duplicates import near_duplicates
from basketry.llm.personal_data import find_personal_data, redact, train_secrets
from basketry.llm.pieces import Pieces, default_model, encode_documents
from basketry.llm.tables import bound_batches, broadcast_if_small, read_texts, stored
from basketry.llm.toxicity import is_toxic, score_toxicity, train_toxicity
from basketry.session import scratch_path

ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number for each row, written so that it stays the same; a doc_id may be missing or repeated."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _without(numbered: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose number isn't among the rejected ones, which are written first, as their count decides how they are joined."""
    rejected = stored(rejected.select(ROW).distinct(), "rejected")
    return numbered.join(broadcast_if_small(rejected), ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that reach the toxicity threshold of their language."""
    bound_batches(spark)
    model = train_toxicity(docs, read_texts(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where(~is_toxic(model)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, on five-word shingles."""
    bound_batches(spark)
    numbered = _numbered(docs)
    found = near_duplicates(numbered.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    found = stored(found.join(numbered.select(ROW, "doc_id"), ROW), "components")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first")
    kept = found.groupBy("component_id").agg(first).select(f"first.{ROW}")
    return _without(numbered, found.join(kept, ROW, "left_anti"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    numbered = _numbered(docs)
    leaks = find_leaks(numbered.select(F.col(ROW).alias("doc_id"), "text"), read_texts(spark, sf_dir, "benchmark"))
    return _without(numbered, leaks.select(F.col("doc_id").alias(ROW)))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return redact(find_personal_data(docs, train_secrets(docs))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document that is left."""
    bound_batches(spark)
    return encode_documents(docs, Pieces.load(default_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("personal_data", redact_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
