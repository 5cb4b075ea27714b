"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    repeats,
    sharding,
    url_filter,
)
from routeloom.llm.support.frames import create_local_dataframe, text_bytes
from routeloom.session import configure

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
# Host, path and verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
IDENTIFIER_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def mix_targets(docs: DataFrame) -> DataFrame:
    """Return production mix targets: 1.5x the corpus, weighted by `SOURCE_WEIGHTS` and capped at 2x per source."""
    return mixing.compute_source_targets(
        mixing.with_cyclic_weights(mixing.compute_source_sizes(docs), SOURCE_WEIGHTS)
    )


def production_vocabulary(
    spark: SparkSession, path: str | None = None
) -> packing.Vocabulary:
    """Read the vocabulary at `path`, defaulting to `VOCABULARY_FILE` in the local `TOKENIZER_DIR` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a vocabulary, or set TOKENIZER_DIR to a folder with {VOCABULARY_FILE}"
        )
    path = (
        path or f"file:{Path(os.environ['TOKENIZER_DIR'], VOCABULARY_FILE).absolute()}"
    )
    return packing.read_vocabulary(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    docs_with_size = docs.withColumns(
        {"size": mixing.word_count(), "row": F.monotonically_increasing_id()}
    )
    mixed = mixing.mix_sources(docs_with_size, mix_targets(docs), keep_unused=True)
    doc_columns = ["doc_id", "size", "source_size", "target"]
    copy_counts = mixed.groupBy("row", "source", *doc_columns).agg(
        F.count("copy").alias("copies")
    )
    return copy_counts.select(
        *doc_columns,
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on its own URL or those of its aliases."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_local_dataframe(pages, URL_RULES, url_filter.RULE_SCHEMA)
    verdicts = url_filter.apply_url_rules(
        pages, rules, url_filter.extract_page_links(pages)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_group")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted without the 25% holdout set."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = language.identify_languages(
        docs, language.fit_dictionaries(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and most similar item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    max_similarity = F.array_max("leaks.similarity")
    best_match = F.get(
        F.filter("leaks", lambda leak: leak.similarity == max_similarity), 0
    )
    return decontamination.mark_leaks(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        best_match.item_id.alias("item_id"),
        F.coalesce(max_similarity, F.lit(0.0)).alias("similarity"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 100 == 0),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's direct identifier spans, along with all its sanitised spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return personal_data.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_term"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 2,048 token ids."""
    vocabulary = production_vocabulary(spark, vocabulary_path)
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages of 100+ bytes, and hash the remaining text."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        (F.length(text_bytes()) - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts where they fit."""
    assignments = sharding.assign_shards(read_table(spark, data_dir, "documents"))
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )
