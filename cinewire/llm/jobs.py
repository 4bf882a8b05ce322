"""The operators over the tables of one folder, each returning a compact digest per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.llm import (
    contamination, contextual_identifiers, divergence_rules, hilbert_shards, kernel_quality, main_text,
    repeated_passages, simhash_groups, source_mixing, token_files, token_lengths)
from cinewire.sources.tables import read_table
from cinewire.workspace import new_run_dir

# Documents whose hash leaves this remainder are kept out of the quality fit.
FOLDS, HELD_OUT_FOLD = 4, 2
GOOD_SCORE = 0.7


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_lengths_job(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit keeps of the documents."""
    histogram = token_lengths.length_histogram(read_table(spark, folder, "documents"), default_tokenizer())
    return token_lengths.context_limits(histogram)


def identifiers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers per document: counts and a digest of the fixed forms, and the list of all spans."""
    found = contextual_identifiers.find_identifiers(read_table(spark, folder, "documents"))
    kinds = F.col("base.kind")
    return found.select(
        "doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, place))).cast("long").alias(f"n_{kind}")
                    for place, kind in enumerate(contextual_identifiers.KINDS)],
        F.sha2(contextual_identifiers.span_list(F.col("base")), 256).alias("base_sha256"),
        contextual_identifiers.span_list(F.col("spans")).alias("spans"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return what the files hold for each document."""
    return write_and_verify(spark, read_table(spark, folder, "documents"))


def write_and_verify(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in a new folder and read the files back."""
    files = token_files.write_token_files(docs, default_tokenizer(), new_run_dir(spark, "token-files"))
    return token_files.document_checksums(files, docs.schema["doc_id"].dataType.simpleString())


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document, learned from the labels of three of four folds."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    labels = (read_table(spark, folder, "labels").filter(~held_out)
              .select("doc_id", F.col("quality").alias("label")))
    scores = kernel_quality.quality_scores(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    marked = contamination.with_contamination(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    found = F.col("contamination")
    return marked.select("doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
                         F.size(found["items"]).cast("long").alias("n_items"),
                         F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
                         (found["n_hit"] > 0).alias("contaminated"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' counts and verdict for each document."""
    marked = divergence_rules.with_verdict(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return marked.select("doc_id", *[F.col("_quality")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mixture takes, beside its source's size and target."""
    mix = F.col("_mix")
    marked = source_mixing.with_copies(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return marked.select("doc_id", mix["size"].alias("size"), mix["source_size"].alias("source_size"),
                         mix["target"].alias("target"), (mix["size"] * mix["copies"]).alias("taken"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of each document."""
    groups = simhash_groups.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", simhash_groups.hex_fingerprint(F.col("fingerprint")))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated passages, and a digest of the rest."""
    cleaned = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def hilbert_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, along a curve through language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return hilbert_shards.with_shards(docs, ["lang", "source", "size"], "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
