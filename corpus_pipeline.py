"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from routeloom.llm import decontamination, language, mixing, near_duplicates, packing
from routeloom.llm.queries import mix_targets, production_vocabulary, read_table
from routeloom.llm.support.frames import stored
from routeloom.storage.scratch import Scratch


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an ambiguous language or no letters, using dictionaries fitted on labelled documents."""
    return language.drop_rejected(docs, language.fit_dictionaries(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix. Each document appears zero to two times, and repeats keep their id."""
    return mixing.resample(docs, mix_targets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the tokens into sequences."""
    return packing.pack_documents(docs, production_vocabulary(spark))


STAGES = [
    ("language_id", drop_unclear_language),
    ("near_dedup", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output in the shared scratch directory.

    Each output is released once the next is written, so at most two are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = nullcontext()
    for _, stage in STAGES:
        current_scratch = Scratch(spark)
        with previous_scratch:
            docs = stored(stage(spark, docs, sf_dir), current_scratch)
        previous_scratch = current_scratch
    return docs
