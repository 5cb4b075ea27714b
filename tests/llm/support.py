"""Helpers for building small test corpora. All words, addresses and numbers in these tests are synthetic."""

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.llm.support.batches import ddl_to_arrow_schema

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing tion".split(),
    "fr": "eau ou é ai le ment tre que oi è aux elle ier ç pa".split(),
    "de": "sch ein ung ch ver ge keit ü lich tz au ber ö pf st".split(),
}
# Names that operators use for their intermediate columns.
COLLIDING_COLUMN_NAMES = "digest node row key draw size rate weight component count start end doc twin part list rank".split()


def generate_text(seed: Hashable, num_words: int, language: str = "en") -> str:
    """Generate deterministic text from a seed. Different seeds share almost no word n-grams."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: Hashable) -> str:
    """Apply `num_edits` random word substitutions, insertions or deletions to the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + num_deleted] = [
            f"edit{rng.randrange(10**6)}"
        ] * num_inserted
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_struct_array(
            pa.array(list(rows), pa.struct(ddl_to_arrow_schema(schema)))
        )
    )


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in (*COLLIDING_COLUMN_NAMES, *extra_names, "with.dot")
        }
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
