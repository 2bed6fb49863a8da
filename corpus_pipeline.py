"""Turn raw documents into a training corpus, stage by stage.

Toxic documents go, one document of each group of near duplicates stays, documents that contain
benchmark items go, secrets are masked, and sources are mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandgrid.llm.decontamination import contaminated_documents
from sandgrid.llm.mixing import mix_documents
from sandgrid.llm.near_duplicates import similar_documents
from sandgrid.llm.secrets import redact_documents
from sandgrid.llm.toxicity import fit_toxicity, reject_toxic
from sandgrid.session import materialise, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, doesn't reject."""
    return reject_toxic(docs, fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of similar documents."""
    copies = similar_documents(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(materialise(copies, "pipeline-copies"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = contaminated_documents(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(materialise(leaks.select("doc_id").distinct(), "pipeline-leaks"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, each with its number of ``copies``."""
    taken = mix_documents(docs).filter("copies > 0").select("doc_id", "copies")
    kept = [column for column in docs.columns if column.lower() != "copies"]
    return docs.select(*kept).join(taken, "doc_id").select(*kept, "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each writes a table that the next one reads."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), "corpus")
    return docs
