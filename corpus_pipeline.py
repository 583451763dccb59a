"""From raw documents to a training mix, in five stages.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet before the next stage reads it, so a stage that fails is
run again without those before it. The first four return the columns of the
documents; the last adds ``copies``, how often the mix takes each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.contamination import drop_contaminated
from marquee.llm.mixing import mix_sources
from marquee.llm.near_duplicates import drop_near_duplicates
from marquee.llm.quality import keep_good
from marquee.llm.secrets import redact_secrets
from marquee.session import job_dir
from marquee.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return keep_good(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets blanked out."""
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents taken by the mix of sources, and how often."""
    return mix_sources(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the training mix."""
    out = job_dir(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
