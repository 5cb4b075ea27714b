"""Group near-duplicate documents into equivalence classes.

1. Sketch every text without a shuffle, then collapse exact duplicates into one node.
2. Align each node with the leaders of its buckets. This connects a large group of near duplicates
   with only a few alignments per node.
3. Search buckets that still contain multiple classes for every pair that could merge two of them.

The result is identical to aligning all pairs in every bucket. Only candidate texts are ever
shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.near_duplicates.corpus import SketchedCorpus
from routeloom.llm.near_duplicates.leaders import get_bucket_members, find_leader_edges
from routeloom.llm.near_duplicates.sketches import OrderMinHash
from routeloom.llm.near_duplicates.strays import find_remaining_edges
from routeloom.llm.support.components import connected_components
from routeloom.llm.support.frames import (
    broadcast_if_small,
    stored,
    text_digest,
    temp_column_name,
)
from routeloom.storage.scratch import Scratch


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id in the class) and `class_size` for each row of `docs`.

    Two texts share an edge if the edit similarity of their word k-mers meets the threshold, and each
    class is a connected component. Words are split on whitespace and compared case-insensitively.
    A text shorter than one k-mer matches only texts with the same words, so null, empty and blank
    texts form one class. Duplicate rows count as ordinary copies. Rows are identified by their text,
    so ids may be duplicated or null; `class_id` is null only if every id in the class is null.
    """
    rows, classes = _classify(docs, method)
    return rows.join(broadcast_if_small(classes, 96), "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate `docs` to one row per class (see `near_duplicate_classes`), preserving all columns.

    Keeps the row with the smallest id, nulls last. Ties are broken by a hash of the row's content.
    """
    class_col = temp_column_name()
    row_col = temp_column_name()
    classes = broadcast_if_small(
        _classify(docs, method)[1].select(F.struct("*").alias(class_col)), 96
    )
    classified = docs.select(
        F.struct("*").alias(row_col), text_digest().alias("digest")
    ).join(classes, F.col("digest") == F.col(class_col).digest, "left")
    singletons = classified.filter(F.col(class_col).isNull())
    min_id_rows = classified.filter(
        F.col(class_col).is_first
        & F.col(row_col).doc_id.eqNullSafe(F.col(class_col).class_id)
    )
    deduplicated = min_id_rows.groupBy("digest").agg(
        F.min_by(row_col, F.xxhash64(F.to_json(row_col))).alias(row_col)
    )
    return singletons.select(f"{row_col}.*").union(deduplicated.select(f"{row_col}.*"))


def _classify(docs: DataFrame, method: OrderMinHash) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_id` and `digest`, and a digest-to-class mapping for classes with multiple rows."""
    with Scratch(docs.sparkSession) as scratch:
        corpus = SketchedCorpus(docs, method, scratch)
        members = get_bucket_members(corpus)
        initial_classes = connected_components(find_leader_edges(corpus, members))
        components = connected_components(
            initial_classes.union(
                find_remaining_edges(corpus, members, initial_classes)
            )
        )
        return stored(corpus.rows.select("doc_id", "digest")), stored(
            _summarize_classes(corpus, components)
        )


def _summarize_classes(corpus: SketchedCorpus, components: DataFrame) -> DataFrame:
    duplicates = corpus.nodes.join(components, "node", "left").filter(
        "component IS NOT NULL OR copies > 1"
    )
    duplicates = corpus.keep(
        duplicates.withColumn("component", F.coalesce("component", "node"))
    )
    first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias(
        "first"
    )
    classes = corpus.keep(
        duplicates.groupBy("component").agg(
            first_doc, F.sum("copies").alias("class_size")
        )
    )
    is_first = (F.col("digest") == F.col("first.digest")).alias("is_first")
    return duplicates.join(classes, "component").select(
        "digest", F.col("first.doc_id").alias("class_id"), "class_size", is_first
    )
