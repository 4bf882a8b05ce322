"""From raw documents to token files for training, in five stages.

Each stage reads what the one before it kept, written as Parquet between them:
documents that fail the quality rules go, one document of each group of near
duplicates stays, documents that hold benchmark passages go, the sources are
mixed to their target weights, and the mixture is written as token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinewire.llm.contamination import drop_contaminated
from cinewire.llm.divergence_rules import drop_low_quality
from cinewire.llm.jobs import write_and_verify
from cinewire.llm.simhash_groups import drop_near_duplicates
from cinewire.llm.source_mixing import mix_sources
from cinewire.sources.tables import read_table
from cinewire.workspace import join_path, new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture takes them."""
    return mix_sources(docs)


def token_output(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mixture, as read back: place, length and checksum of each document."""
    return write_and_verify(spark, docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mixture", source_mixture),
    ("token output", token_output),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs, work = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = join_path(work, f"stage-{place}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
