"""The corpus pipeline: raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame. ``run`` stores each result
as Parquet and gives it to the next stage. All stages but the last keep the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.corpus_jobs import packed, toxicity_model
from paymart.llm.line_templates import drop_repeated_lines
from paymart.llm.near_copies import keep_one_of_each_class
from paymart.llm.tables import stored
from paymart.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the model of the folder's labels finds toxic."""
    scored = score_toxicity(docs, toxicity_model(spark, folder))
    return scored.where("score < 0.5").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier document already has."""
    cleaned = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-copies."""
    return keep_one_of_each_class(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 token ids."""
    return packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
